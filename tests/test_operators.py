"""Tests comparing the generic operators with brute-force Python on generated input."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenuremart.operators import day_sets, running
from tenuremart.operators.as_of import find_next_match
from tenuremart.operators.components import connected_components
from tenuremart.operators.rows import find_differing_rows, anti_join_null_safe
from tenuremart.operators.running import RunningAggregate, with_running_aggregates
from tenuremart.operators.spans import (
    count_covering_spans,
    fill_missing_days,
    merge_spans,
)
from tenuremart.session import create_small_dataframe
from tests.bank import jan
from tests.compare import assert_rows_equal, collect_rows

# Every example runs Spark jobs, so use only a few examples with many rows each.
few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)

keys = st.sampled_from(["a", "b", "c", None])
days = st.dates(date(2023, 11, 25), date(2024, 4, 5))
key_days = st.lists(st.tuples(keys, days), min_size=60, max_size=120)
spans = st.lists(
    st.tuples(keys, days, st.integers(-2, 40)), min_size=15, max_size=30
).map(
    lambda rows: [
        (key, start, start + timedelta(length)) for key, start, length in rows
    ]
)
timestamps = st.none() | st.integers(-9, 9).map(
    lambda n: datetime(1970, 1, 1, tzinfo=UTC) + timedelta(minutes=20 * n)
)


def make_day_sets(spark, rows):
    return day_sets.from_days(
        create_small_dataframe(spark, rows, "key string, day date"), ["key"], "day"
    )


def date_range(start, end):
    return [start + timedelta(n) for n in range((end - start).days + 1)]


def find_consecutive_runs(pairs, step):
    runs = defaultdict(list)
    for key, day in sorted(set(pairs), key=lambda pair: pair[1]):
        if not runs[key] or (day - runs[key][-1][-1]).days > step:
            runs[key].append([])
        runs[key][-1].append(day)
    return [(key, run[0], run[-1], len(run)) for key in runs for run in runs[key]]


@few_examples
@given(rows=key_days)
def test_day_sets_round_trip_returns_distinct_days(spark, rows):
    expected = {(day, key) for key, day in rows}
    assert_rows_equal(
        day_sets.to_days(make_day_sets(spark, rows), ["key"], "day"), expected
    )
    assert_rows_equal(
        day_sets.to_days(make_day_sets(spark, rows), ["key"], "day", arranged=True),
        expected,
    )


@few_examples
@given(
    rows=st.lists(
        st.tuples(st.text("abcd", max_size=2), days), min_size=30, max_size=60
    )
)
def test_trailing_windows_count_distinct_keys_exactly(spark, rows):
    windows = {f"last_{length}": length for length in (1, 2, 7, 30, 31, 32, 90)}
    expanded_df = day_sets.expand_trailing_windows(
        make_day_sets(spark, rows), ["key"], windows
    )
    expected = [
        (
            day,
            *[
                len({k for k, d in rows if 0 <= (day - d).days < n})
                for n in windows.values()
            ],
        )
        for day in {
            active_day + timedelta(n) for _, active_day in rows for n in range(90)
        }
    ]
    assert_rows_equal(
        day_sets.count_per_day(expanded_df, list(windows), "day"), expected
    )


def test_zero_length_trailing_window_is_rejected(spark):
    with pytest.raises(ValueError, match="at least one day"):
        day_sets.expand_trailing_windows(make_day_sets(spark, []), ["key"], {"none": 0})


@few_examples
@given(rows=key_days)
def test_weekly_counts_span_month_boundaries(spark, rows):
    expected_counts = Counter(
        (key, day - timedelta(day.weekday())) for key, day in set(rows)
    )
    result_df = day_sets.count_days_per_week(
        make_day_sets(spark, rows), ["key"], ["days"]
    )
    assert_rows_equal(
        result_df, [(*key_week, count) for key_week, count in expected_counts.items()]
    )


@pytest.mark.parametrize("step", [1, 7])
@few_examples
@given(rows=key_days)
def test_day_set_spans_merge_into_consecutive_runs(spark, step, rows):
    monthly_spans_df = day_sets.to_spans(make_day_sets(spark, rows), ["key"], step)
    assert_rows_equal(
        merge_spans(monthly_spans_df, ["key"], step, ["day_count"]),
        find_consecutive_runs(rows, step),
    )


@few_examples
@given(rows=spans)
def test_span_merges_and_counts_match_daily_expansion(spark, rows):
    spans_df = create_small_dataframe(
        spark, rows, "key string, first_day date, last_day date"
    )
    covered_days = [
        (key, day) for key, start, end in rows for day in date_range(start, end)
    ]
    assert_rows_equal(
        merge_spans(spans_df, ["key"]),
        [run[:3] for run in find_consecutive_runs(covered_days, 1)],
    )
    expected_counts = Counter(day for _, day in covered_days if day <= jan(60))
    assert_rows_equal(
        count_covering_spans(spans_df, until=jan(60)), expected_counts.items()
    )


def test_missing_days_are_filled_with_zeros(spark):
    rows = [("a", jan(1), 5), ("a", jan(3), 2), ("b", jan(2), 1), ("b", jan(9), 1)]
    counts_df = create_small_dataframe(spark, rows, "key string, day date, n bigint")
    assert_rows_equal(
        fill_missing_days(counts_df, ["key"], "day", until=jan(3)),
        [
            ("a", jan(1), 5),
            ("a", jan(2), 0),
            ("a", jan(3), 2),
            ("b", jan(2), 1),
            ("b", jan(3), 0),
        ],
    )


@pytest.fixture(
    scope="module", params=[running.HOT_ROWS, 20, 2], ids=["cold", "mixed", "hot"]
)
def any_heat(request):
    """Vary the skew threshold so that none, the larger, or nearly all of the keys and slices are hot."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(running, "HOT_ROWS", request.param)
        yield


@pytest.mark.usefixtures("any_heat")
@few_examples
@given(
    values=st.lists(
        st.tuples(keys, st.none() | st.integers(-9, 9)), min_size=40, max_size=80
    )
)
def test_sliced_running_aggregates_match_unsliced_results(spark, values):
    rows = [(position, *value) for position, value in enumerate(values)]
    result_df = with_running_aggregates(
        create_small_dataframe(
            spark, rows, "position bigint, key string, value bigint"
        ),
        ["key"],
        slice_by=F.floor(F.col("position") / 7),
        order_by=["position"],
        refine_by=F.col("position"),
        total=RunningAggregate(F.sum, F.col("value")),
        least=RunningAggregate(F.min, F.col("value")),
    )
    expected = []
    for position, key, value in rows:
        preceding = [v for k, v in values[:position] if k == key and v is not None]
        aggregates = (sum(preceding), min(preceding)) if preceding else (None, None)
        expected.append((position, key, value, *aggregates))
    assert_rows_equal(result_df, expected)


@pytest.mark.usefixtures("any_heat")
@pytest.mark.parametrize("inclusive", [False, True])
@few_examples
@given(
    rows=st.lists(st.tuples(keys, timestamps, st.booleans()), min_size=40, max_size=80)
)
def test_next_match_returns_earliest_subsequent_match(spark, inclusive, rows):
    def get_next_match_time(key, time):
        match_times = [
            t for k, t, is_match in rows if is_match and k == key and t and time
        ]
        return min(
            (t for t in match_times if t > time or (inclusive and t == time)),
            default=None,
        )

    events_df = create_small_dataframe(
        spark, rows, "key string, time timestamp, is_match boolean"
    )
    assert_rows_equal(
        find_next_match(
            events_df, "key", "time", F.col("is_match"), inclusive=inclusive
        ),
        {
            (key, time, get_next_match_time(key, time))
            for key, time, is_match in rows
            if not is_match
        },
    )


@pytest.mark.slow
def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(999)]
    star = [(2500, n) for n in range(2000, 3000)]
    cycle = [(4000, 4001), (4001, 4002), (4002, 4000), (4001, 4000)]
    edges_df = create_small_dataframe(
        spark, [*chain, *star, *cycle, (5000, 5000)], "a bigint, b bigint"
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(collect_rows(connected_components(edges_df))):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [*range(1000)],
        [*range(2000, 3000)],
        [4000, 4001, 4002],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_row_comparisons_are_null_safe_and_count_duplicates(spark):
    left_df = create_small_dataframe(
        spark, [(None, 1), ("a", 1), ("a", 1), ("b", 1)], "key string, n int"
    )
    right_df = create_small_dataframe(spark, [(None, 1), ("a", 1)], "key string, n int")
    assert_rows_equal(anti_join_null_safe(left_df, right_df, ["key"]), [("b", 1)])
    assert_rows_equal(find_differing_rows(left_df, right_df), [("a", 1), ("b", 1)])
