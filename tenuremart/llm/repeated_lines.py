"""Deduplicate repeated runs of lines, keeping the first occurrence. No Python runs on executors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenuremart.llm.frames import (
    DOC_KEY,
    hint_hash_join,
    join_doc_results,
    select_keyed_texts,
    unique_column_name,
)
from tenuremart.llm.prefix_doubling import (
    build_lcp_array,
    find_lcp_intervals,
    build_suffix_array,
)
from tenuremart.llm.runtime import Store, scratch_tables
from tenuremart.operators.rows import join_skewed, union_all
from tenuremart.session import materialize

WHITESPACE_CHARS = " \t\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, passage_words: int = 50
) -> DataFrame:
    """Remove every run of at least `min_lines` lines that also starts earlier in the corpus.

    A line with at least `passage_words` words counts as a run on its own. This removes duplicate
    paragraphs but preserves headings and greetings that many documents happen to share. With
    `min_lines=1`, every later occurrence of a line is removed, regardless of its length.

    The corpus is ordered by `doc_id`, then by line. Texts are split on line feeds, and lines are
    compared by a 64-bit hash of their trimmed content. Blank lines neither count towards nor break
    a run, and are removed only from inside one. A suffix array over the line hashes groups the
    occurrences of each run into an LCP interval, and the earliest occurrence is kept.

    Replaces `text` and adds `n_lines` (before removal), `n_removed_lines`, `removed_runs` (maximal
    ranges of zero-based line numbers, `stop` exclusive) and `longest_repeat` (the line count of the
    document's longest repeated run, including first occurrences).

    A null text stays null and has no lines; a fully duplicated text becomes empty. Null ids sort
    first, and ties on id are broken by a hash of the text. Duplicate rows count as one document.
    """
    if min_lines < 1 or passage_words < 1:
        raise ValueError("min_lines and passage_words must be positive.")
    lines = _explode_lines(select_keyed_texts(docs), passage_words)
    if min_lines == 1:
        # Every line is a run on its own, so skip the word count.
        lines = lines.withColumn("passage", F.lit(True))
    with scratch_tables(docs.sparkSession) as store:
        lines = _find_candidate_sequences(store(lines), min_lines, store)
        lcp_array = build_lcp_array(build_suffix_array(lines, store), store)
        repeats = lines.join(find_lcp_intervals(lcp_array, {1, min_lines}, store), "at")
        repeats = repeats.filter((F.col("depth") == min_lines) | F.col("passage"))
        repeats = repeats.withColumn(
            "line_stop", F.expr("if(depth = 1, line + 1, line_stop)")
        )
        duplicate_ranges = materialize(
            _find_duplicate_ranges(repeats), "repeated-lines"
        )
    return _remove_line_ranges(join_doc_results(docs, hint_hash_join(duplicate_ranges)))


def _explode_lines(texts: DataFrame, passage_words: int) -> DataFrame:
    """Return one row per `line`, with its hash (`symbol`, null if blank) and a `passage` flag."""
    lines = texts.select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    trimmed = F.btrim("content", F.lit(WHITESPACE_CHARS))
    line_hash = F.when(trimmed != "", F.xxhash64(trimmed)).alias("symbol")
    is_passage = (
        F.col("content").rlike(rf"^(?:\s*+\S++){{{passage_words}}}+").alias("passage")
    )
    return lines.select(*DOC_KEY, "line", line_hash, is_passage)


def _find_candidate_sequences(
    lines: DataFrame, min_lines: int, store: Store
) -> DataFrame:
    """Return the sequences to index: consecutive lines that each occur more than once.

    A unique line cannot be part of a repeat, so dropping it does not change any common prefix.
    Positions (`at`) increase in corpus order. `line_stop` is the exclusive end of the shortest
    run starting at `line`.
    """
    duplicate_symbols = lines.groupBy("symbol").count().filter("count > 1")
    lines = union_all(
        [
            join_skewed(lines, duplicate_symbols, ["symbol"], "semi"),
            lines.filter("symbol IS NULL"),
        ]
    )

    doc_window = Window.partitionBy(*DOC_KEY).orderBy("line")
    lines = lines.distinct().repartitionByRange(*DOC_KEY)
    lines = lines.withColumn("stretch", F.col("line") - F.row_number().over(doc_window))
    sequence_window = Window.partitionBy(*DOC_KEY, "stretch").orderBy("line")
    full_sequence_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lines = lines.filter("symbol IS NOT NULL").withColumns(
        {
            "index": F.row_number().over(sequence_window) - 1,
            "length": F.count("*").over(full_sequence_window),
            "line_stop": F.lead("line", min_lines - 1).over(sequence_window) + 1,
        }
    )
    lines = lines.filter((F.col("length") >= min_lines) | F.col("passage"))
    lines = lines.sortWithinPartitions(*DOC_KEY, "stretch", "line")
    lines = lines.withColumn("at", F.monotonically_increasing_id())
    start = F.col("at") - F.col("index")
    bounds = [start.alias("start"), (start + F.col("length")).alias("stop")]
    return store(
        lines.select(*DOC_KEY, "line", "line_stop", "symbol", "passage", "at", *bounds)
    )


def _find_duplicate_ranges(repeats: DataFrame) -> DataFrame:
    """Merge each document's duplicate runs into maximal line ranges, excluding first occurrences."""
    is_duplicate = F.col("at") > F.col("first_at")
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("line")
    prev_max_stop = F.max(F.when(is_duplicate, F.col("line_stop")))
    prev_max_stop = prev_max_stop.over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    repeats = repeats.withColumn(
        "opens", is_duplicate & (F.col("line") > F.coalesce(prev_max_stop, F.lit(-1)))
    )
    runs = repeats.withColumn(
        "run", F.when(is_duplicate, F.count_if("opens").over(doc_window))
    )
    runs = runs.groupBy(*DOC_KEY, "run").agg(
        F.struct(F.min("line").alias("start"), F.max("line_stop").alias("stop")).alias(
            "range"
        ),
        F.max("longest").alias("longest"),
    )
    removed_runs = F.collect_list(F.when(F.col("run").isNotNull(), F.col("range")))
    return runs.groupBy(*DOC_KEY).agg(
        F.sort_array(removed_runs).alias("removed_runs"),
        F.max("longest").alias("longest_repeat"),
    )


def _remove_line_ranges(docs: DataFrame) -> DataFrame:
    lines_col = unique_column_name(docs, "lines")
    docs = docs.withColumns(
        {
            lines_col: F.split("text", "\n"),
            "removed_runs": F.coalesce("removed_runs", F.array()),
            "longest_repeat": F.coalesce("longest_repeat", F.lit(0)),
        }
    )
    runs = F.col("removed_runs")

    def slice_lines(start: Column, stop: Column) -> Column:
        return F.slice(lines_col, start + 1, stop - start)

    kept_bounds = F.array_prepend(runs["stop"], 0), F.array_append(
        runs["start"], F.array_size(lines_col)
    )
    n_removed = F.aggregate(
        runs, F.lit(0), lambda acc, run: acc + run["stop"] - run["start"]
    )
    return docs.withColumns(
        {
            "text": F.array_join(
                F.flatten(F.zip_with(*kept_bounds, slice_lines)), "\n"
            ),
            "n_lines": F.coalesce(F.array_size(lines_col), F.lit(0)).cast("long"),
            "n_removed_lines": n_removed.cast("long"),
        }
    ).drop(lines_col)
