"""Predefined corpus jobs that run on a directory of Parquet tables with production parameters."""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenuremart.llm.arrays import flatten_lists
from tenuremart.llm.chat import format_chats
from tenuremart.llm.decontamination import flag_contamination
from tenuremart.llm.languages import identify_languages, train_language_model
from tenuremart.llm.near_duplicates import group_near_duplicates
from tenuremart.llm.repeated_lines import remove_repeated_lines
from tenuremart.llm.repeated_spans import remove_repeated_spans
from tenuremart.llm.similar_vectors import group_similar_vectors
from tenuremart.llm.tokenization import decode_ids, default_model_path, encode_texts
from tenuremart.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `source_dir`."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def chat_formatting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format each conversation as one training text, after a minimum-cost repair of its roles."""
    return format_chats(read_table(spark, source_dir, "conversations"))


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines that appear earlier in the corpus, regardless of their length."""
    cleaned = remove_repeated_lines(
        read_table(spark, source_dir, "documents"), min_lines=1
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_removed_lines", "longest_repeat", "removed_runs", "text"
    )


def suffix_array_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and summarise the result per document."""
    cleaned = remove_repeated_spans(
        read_table(spark, source_dir, "documents"), min_bytes=200
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def minhash_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read_table(spark, source_dir, "documents")
    grouped = group_near_duplicates(docs, shingle_words=3, threshold=0.85)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def sentencepiece_coding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""

    @F.arrow_udf("string")
    def hash_token_ids(encoded: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(encoded)
        packed_rows = (
            ids[start:stop].astype("<u4") for start, stop in pairwise(offsets)
        )
        return pa.array(
            [hashlib.sha256(row).hexdigest() for row in packed_rows], pa.string()
        )

    model_path = default_model_path()
    round_tripped = decode_ids(
        encode_texts(read_table(spark, source_dir, "documents"), model_path), model_path
    )
    return round_tripped.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's edge count and component at a cosine similarity threshold of 0.9."""
    grouped = group_similar_vectors(
        read_table(spark, source_dir, "embeddings"), threshold=0.9
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify each document's languages, holding out 25% of the documents from training."""
    docs = read_table(spark, source_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    score = F.col("lang_score").alias("score")
    return predictions.select("doc_id", "held_out", "lang_pred", score, "languages")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_table(spark, source_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that cover at least half of a benchmark item, and list the matching items."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    max_coverage = F.coalesce(F.array_max("benchmark_matches.coverage"), F.lit(0.0))
    return flag_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("benchmark_matches").cast("long").alias("n_items"),
        max_coverage.alias("max_coverage"),
        "benchmark_matches",
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
