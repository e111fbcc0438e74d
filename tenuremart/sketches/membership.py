"""A persisted Bloom filter of created accounts, used to detect unknown accounts in transactions.

This is a blocked Bloom filter: all bits for an account fall in one 64-bit word. It is therefore an
ordinary table of words, built with a grouped `bit_or` and probed with an equi-join at any scale.
It uses three bytes per account and has a false positive rate of about 0.1%.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID
from tenuremart.sources.relation import Relation
from tenuremart.sources.tables import Table, Warehouse

BITS_PER_ACCOUNT = 24
BITS_SET_PER_ACCOUNT = 7

# Broadcast filters of up to this many words (about 64 MB as a hash table).
MAX_BROADCAST_WORDS = 2_000_000

KNOWN_ACCOUNTS = Relation(
    "sketch",
    "known_accounts",
    "The non-empty words of a Bloom filter over the created accounts, and its size in words.",
    "word bigint, bits bigint, words bigint",
    key=("word",),
    cluster_by=("word",),
)


def write_known_accounts_filter(created_df: DataFrame, warehouse: Warehouse) -> Table:
    """Build and write a Bloom filter sized for the accounts in the creation log."""
    accounts_df = created_df.select(ACCOUNT_ID).dropna()
    approx_account_count = accounts_df.agg(F.approx_count_distinct(ACCOUNT_ID)).first()[
        0
    ]
    num_words = max(math.ceil(approx_account_count * BITS_PER_ACCOUNT / 64), 1)
    bloom_df = accounts_df.groupBy(_bloom_word_index(num_words).alias("word")).agg(
        F.bit_or(_bloom_bit_mask()).alias("bits")
    )
    return warehouse[KNOWN_ACCOUNTS].replace(
        bloom_df.withColumn("words", F.lit(num_words))
    )


def find_unknown_accounts(
    transactions_df: DataFrame,
    bloom_df: DataFrame,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return the accounts definitely not in the filter, with their row count and first load date.

    A small filter is broadcast, which drops the rows of known accounts before any shuffle. A larger
    one is joined after aggregating to one row per account.
    """
    num_words = bloom_df.agg(F.max("words")).first()[0] or 1

    def filter_unknown(df: DataFrame, words_df: DataFrame) -> DataFrame:
        probed_df = df.withColumn("word", _bloom_word_index(num_words)).join(
            words_df, "word", "left"
        )
        is_absent = (
            F.zeroifnull("bits").bitwiseAND(_bloom_bit_mask()) != _bloom_bit_mask()
        )
        return probed_df.filter(is_absent).select(*df.columns)

    def aggregate_by_account(df: DataFrame) -> DataFrame:
        return df.groupBy(ACCOUNT_ID).agg(
            F.count("*").alias("row_count"), F.min("load_date").alias("first_load_date")
        )

    non_null_df = transactions_df.filter(F.isnotnull(ACCOUNT_ID))
    if num_words <= max_broadcast_words:
        return aggregate_by_account(
            filter_unknown(non_null_df, F.broadcast(bloom_df.select("word", "bits")))
        )
    return filter_unknown(aggregate_by_account(non_null_df), bloom_df)


def _bloom_word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64(ACCOUNT_ID), F.lit(num_words))


def _bloom_bit_mask() -> Column:
    """Return an account's bitmask within its word, using six bits of a second hash per position."""
    digest = F.xxhash64(F.lit("bits"), ACCOUNT_ID)
    positions = [
        F.shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_SET_PER_ACCOUNT)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
