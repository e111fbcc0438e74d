"""Checks on the invariants of an SCD Type 2 dimension, independent of how it was built."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID
from tenuremart.operators.fan_out import repeat_rows
from tenuremart.operators.rows import count_by, join_skewed, union_all, get_row_weight
from tenuremart.operators.running import RunningAggregate, with_running_aggregates
from tenuremart.session import materialize

PERIOD_COLUMNS = ("account_sk", ACCOUNT_ID, "valid_from_at", "valid_to_at")
OPEN_END_SENTINEL = 2**63 - 1
MICROS_PER_HOUR = 3_600_000_000


def current_counts(dim: DataFrame) -> DataFrame:
    """Count the current rows for each account."""
    current_weight = F.when(F.col("is_current"), get_row_weight(dim)).otherwise(0)
    return dim.groupBy(ACCOUNT_ID).agg(F.sum(current_weight).alias("current_count"))


def check_one_current(dim: DataFrame) -> DataFrame:
    """Return the accounts with multiple current rows. Closed accounts have none, which is valid."""
    return current_counts(dim).filter("current_count > 1")


def check_no_overlap(dim: DataFrame) -> DataFrame:
    """Return one row per reversed period and one per pair of overlapping periods.

    Each pair is reported as the row with the smaller surrogate key. Adjacent periods pass, as do
    pairs with equal keys, which the uniqueness check reports instead.
    """
    return repeat_rows(overlap_findings(dim), "findings")


def overlap_findings(dim: DataFrame) -> DataFrame:
    """Return `check_no_overlap` in compact form, with each row's repeat count in `findings`.

    An account reopened n times without closing has O(n^2) findings, but only O(n) rows here.
    """
    periods = count_by(dim, PERIOD_COLUMNS, "copies")
    is_reversed = F.col("valid_from_at") >= F.col("valid_to_at")
    reversed_rows = periods.filter(is_reversed).withColumnRenamed("copies", "findings")
    candidates = _filter_multi_period_accounts(dim).withColumns(
        {
            "starts": F.unix_micros("valid_from_at"),
            "ends": F.coalesce(F.unix_micros("valid_to_at"), F.lit(OPEN_END_SENTINEL)),
        }
    )
    findings = [reversed_rows, _find_same_end_overlaps(candidates)]
    if _has_different_end_overlaps(candidates):
        findings.append(_find_different_end_overlaps(candidates))
    return union_all(findings)


def _filter_multi_period_accounts(dim: DataFrame) -> DataFrame:
    """Return the periods of accounts with multiple rows, the only ones that can overlap.

    The result is materialized because it is read several times.
    """
    non_null_rows = dim.dropna(subset=["account_sk", ACCOUNT_ID, "valid_from_at"])
    accounts = (
        non_null_rows.groupBy(ACCOUNT_ID).count().filter("count > 1").select(ACCOUNT_ID)
    )
    periods = join_skewed(non_null_rows, accounts, [ACCOUNT_ID], "left_semi")
    return materialize(count_by(periods, PERIOD_COLUMNS, "copies"), "periods")


def _find_same_end_overlaps(periods: DataFrame) -> DataFrame:
    """Find overlaps between periods with the same end time.

    All such periods overlap, so a running count replaces a self-join.
    """
    probe_and_count_rows = periods.filter("starts < ends").withColumn(
        "asks", F.explode(F.lit([True, False]))
    )
    with_overlap_counts = with_running_aggregates(
        probe_and_count_rows,
        [ACCOUNT_ID, "ends"],
        slice_by=F.substring("account_sk", 1, 3),
        order_by=[F.desc("account_sk"), F.desc("asks")],
        descending=True,
        partners=RunningAggregate(F.sum, F.when(~F.col("asks"), F.col("copies"))),
    )
    findings = (F.col("copies") * F.col("partners")).alias("findings")
    return with_overlap_counts.filter("asks AND partners > 0").select(
        *PERIOD_COLUMNS, findings
    )


def _has_different_end_overlaps(periods: DataFrame) -> bool:
    """Return whether any periods with different end times overlap.

    This is a cheap precheck for `_find_different_end_overlaps`, as only a corrupt dimension has
    such overlaps. The first period with one starts before the running maximum end time, and that
    maximum differs from its own end time.
    """
    with_max_end = with_running_aggregates(
        periods.select(ACCOUNT_ID, "starts", "ends"),
        [ACCOUNT_ID],
        slice_by=F.expr(f"starts div {MICROS_PER_HOUR}"),
        refine_by=F.col("starts"),
        order_by=["starts", F.desc("ends")],
        reach=RunningAggregate(F.max, F.col("ends")),
    )
    return not with_max_end.filter("reach > starts AND reach != ends").isEmpty()


def _find_different_end_overlaps(periods: DataFrame) -> DataFrame:
    """Find overlaps between periods with different end times, where one spans the other's end.

    Each account's distinct end times are indexed chronologically, giving each period the range of
    end indexes it spans. Only those are joined, so the cost scales with the number of findings.
    """
    end_times = periods.select(ACCOUNT_ID, "ends", F.col("ends").alias("at")).distinct()
    is_end = F.isnull("starts")
    timeline = with_running_aggregates(
        union_all([periods.withColumn("at", F.col("starts")), end_times]),
        [ACCOUNT_ID],
        slice_by=F.expr(f"at div {MICROS_PER_HOUR}"),
        refine_by=F.col("at"),
        order_by=["at", F.desc(is_end)],
        ends_before=RunningAggregate(F.sum, F.when(is_end, 1)),
    ).fillna(0, subset=["ends_before"])
    end_indexes = timeline.filter(is_end).select(
        ACCOUNT_ID, "ends", F.col("ends_before").alias("number")
    )
    indexed_periods = timeline.filter(~is_end).join(end_indexes, [ACCOUNT_ID, "ends"])

    period_struct = F.struct(*PERIOD_COLUMNS, "starts", "ends", "copies")
    spanned_index = F.explode(F.sequence("ends_before", F.col("number") - 1)).alias(
        "number"
    )
    spanning_periods = indexed_periods.filter("ends_before < number").select(
        ACCOUNT_ID, spanned_index, period_struct.alias("long")
    )
    ending_periods = indexed_periods.select(
        ACCOUNT_ID, "number", period_struct.alias("short")
    )
    pairs = spanning_periods.join(ending_periods, [ACCOUNT_ID, "number"]).filter(
        "short.starts < long.ends AND short.account_sk != long.account_sk"
    )
    overlaps = pairs.selectExpr(
        "least(short, long) AS lesser", "short.copies * long.copies findings"
    )
    return overlaps.select(*[f"lesser.{name}" for name in PERIOD_COLUMNS], "findings")
