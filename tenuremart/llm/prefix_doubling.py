"""Distributed suffix array construction over many sequences, using only DataFrame operations.

See Manber and Myers, "Suffix arrays" (1993), and Dementiev et al., "Better external memory
suffix array construction" (2008), for discarding suffixes that are already sorted.
"""

from collections.abc import Set

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenuremart.llm.frames import add_row_index, add_sparse_rank
from tenuremart.llm.runtime import Store
from tenuremart.operators.rows import union_all

# The rank of the empty suffix, which sorts before all others.
END_SENTINEL = -(2**63)


def build_suffix_array(symbols: DataFrame, store: Store) -> DataFrame:
    """Sort all suffixes of all sequences by prefix doubling.

    `symbols` has one row per `symbol`, at position `at`. Each sequence occupies the positions
    [`start`, `stop`). Returns each suffix's `at`, `stop`, `slot` (its suffix array index) and
    `ranks`, where element k is the rank of its first 2**k symbols.

    Each iteration deduplicates the (head, tail) rank pairs before sorting and ranking them.
    A sequence is excluded from further iterations once the ranked prefixes cover its full length.
    """
    length = F.col("stop") - F.col("start")
    max_length = symbols.agg(F.max(length)).first()[0] or 0
    sequence_window = Window.partitionBy("start").orderBy("at")
    suffixes = symbols.select("at", "start", "stop", F.array("symbol").alias("ranks"))
    finished, prefix_length = [], 1
    while True:
        level = suffixes.withColumn("head", F.element_at("ranks", -1))
        level = store(
            level.withColumn(
                "tail",
                F.lead("head", prefix_length, END_SENTINEL).over(sequence_window),
            )
        )
        finished.append(
            level.filter(length <= prefix_length).select("at", "stop", "ranks")
        )
        if prefix_length >= max_length:
            return add_row_index(union_all(finished), ["ranks", "at"], "slot", store)
        level = level.filter(length > prefix_length)
        pair_ranks = add_sparse_rank(
            level.select("head", "tail").distinct(), ["head", "tail"], "rank"
        )
        ranks = F.array_append("ranks", F.col("rank")).alias("ranks")
        suffixes = level.join(pair_ranks, ["head", "tail"]).select(
            "at", "start", "stop", ranks
        )
        prefix_length *= 2


def build_lcp_array(suffixes: DataFrame, store: Store) -> DataFrame:
    """Compute the longest common prefix (LCP) length, `shared`, of each `slot` and its predecessor.

    The first slot has no row. `at` and `other_at` are the positions of the two suffixes. Each
    iteration skips the longest block of 2**k symbols whose ranks match, so a pair needs at most
    one iteration per set bit of its LCP length.
    """
    current = suffixes.select("slot", "at", "stop", "ranks")
    previous = current.withColumn("slot", F.col("slot") + 1)
    pairs = current.join(
        previous.toDF("slot", "other_at", "other_stop", "other_ranks"), "slot"
    )
    max_lcp = F.least(
        F.col("stop") - F.col("at"), F.col("other_stop") - F.col("other_at")
    )
    pairs = pairs.withColumns({"room": max_lcp, "shared": F.lit(0)})

    n_matching_ranks = F.size(
        F.array_remove(F.zip_with("ranks", "other_ranks", F.equal_null), False)
    )
    block_size = F.floor(F.pow(F.lit(2), n_matching_ranks - 1))
    can_extend = (F.col("block") > 1) & (F.col("shared") < F.col("room"))
    finished = []
    while True:
        pairs = pairs.select(
            "slot", "at", "other_at", "room", "shared", block_size.alias("block")
        )
        pairs = store(
            pairs.withColumn(
                "shared", F.least("room", F.col("shared") + F.col("block"))
            )
        )
        finished.append(
            pairs.filter(~can_extend).select("slot", "at", "other_at", "shared")
        )
        pairs = pairs.filter(can_extend)
        if pairs.isEmpty():
            return union_all(finished)
        for side in ("", "other_"):
            rank_lookup = suffixes.select("at", "ranks").toDF("ahead", f"{side}ranks")
            pairs = pairs.withColumn("ahead", F.col(f"{side}at") + F.col("shared"))
            pairs = pairs.join(rank_lookup, "ahead")


def find_lcp_intervals(
    lcp_array: DataFrame, depths: Set[int], store: Store
) -> DataFrame:
    """For each `depth`, find the maximal slot ranges whose suffixes share a prefix of that length.

    Returns each such suffix's position (`at`), the minimum position in its interval (`first_at`),
    and the length of the longest repeat starting at that suffix (`longest`).
    """
    pairs = lcp_array.withColumn("depth", F.explode(F.lit(sorted(depths))))
    pairs = add_row_index(
        pairs.filter("shared >= depth"), ["depth", "slot"], "link", store
    )
    pairs = pairs.withColumn("gap", F.col("slot") - F.col("link"))
    interval_key = ["depth", "gap"]
    first_positions = pairs.groupBy(*interval_key).agg(
        F.min(F.least("at", "other_at")).alias("first_at")
    )
    members = pairs.join(store(first_positions), interval_key)
    members = members.withColumn("at", F.explode(F.array("at", "other_at")))
    return members.groupBy("at", "depth").agg(
        F.min("first_at").alias("first_at"), F.max("shared").alias("longest")
    )
