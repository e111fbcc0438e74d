"""Five-stage pipeline from raw documents to token IDs, with each stage's output materialized.

`source_dir` contains the `documents`, `labels` and `benchmark` tables. All stages except the last
preserve their input columns. Documents with null or empty text pass through and are encoded as
the BOS and EOS IDs. Duplicate rows are kept or dropped together; empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenuremart.llm.decontamination import drop_contaminated
from tenuremart.llm.near_duplicates import group_near_duplicates
from tenuremart.llm.queries import read_table
from tenuremart.llm.repeated_lines import remove_repeated_lines
from tenuremart.llm.tokenization import decode_ids, default_model_path, encode_texts
from tenuremart.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from tenuremart.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled source documents."""
    source_docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(
        _alias_passthrough_columns(docs), train_toxicity_model(source_docs, labels)
    )
    return _restore_columns(scored.filter(F.col("toxicity") < TOXICITY_THRESHOLD), docs)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank as a result."""
    cleaned = remove_repeated_lines(_alias_passthrough_columns(docs), min_lines=1)
    became_blank = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    filtered = _restore_columns(cleaned.filter(~became_blank), docs)
    if "n_chars" not in docs.columns:
        return filtered
    return filtered.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (80% similarity on five-word shingles)."""
    grouped = group_near_duplicates(
        _alias_passthrough_columns(docs), shingle_words=5, threshold=0.8
    )
    return _restore_columns(grouped.filter("kept"), docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop documents that overlap with at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode each document as token IDs and flag whether the text round-trips losslessly."""
    model_path = default_model_path()
    return decode_ids(
        encode_texts(docs.select("doc_id", "text"), model_path), model_path
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_coding", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply `STAGES` to `documents`, writing each result as Parquet to shared scratch space."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), name)
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns by position so that operator output columns cannot overwrite them."""
    input_cols = ("doc_id", "text")
    return docs.toDF(
        *[
            name if name in input_cols else f"_{i}"
            for i, name in enumerate(docs.columns)
        ]
    )


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the original column names of `docs` and drop any columns added by an operator."""
    return df.select(_alias_passthrough_columns(docs).columns).toDF(*docs.columns)
