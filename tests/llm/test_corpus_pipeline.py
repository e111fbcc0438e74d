"""End-to-end pipeline tests on a synthetic corpus with one case for each stage."""

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tenuremart.llm.queries import read_table
from tenuremart.llm.tokenization import default_model_path
from tenuremart.session import materialize, create_small_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.slow


def write_sources(spark, output_dir, texts, labels, benchmark_items):
    docs = documents(spark, texts).withColumn("n_chars", F.length("text").cast("long"))
    tables = {
        "documents": with_conflicting_columns(
            docs, "kept", "toxicity", "n_lines", "token_ids"
        ),
        "labels": create_small_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_dataframe(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    footer = f"{generate_random_text(rng, 9)}\n{generate_random_text(rng, 9)}"
    item = generate_random_text(rng, 20)
    texts = {
        i: generate_random_text(rng, 80) + " you stupid idiot" * (i >= 50)
        for i in range(70)
    }
    texts |= {
        100: f"{generate_random_text(rng, 30)}\n{footer}",
        101: f"its own line\n{footer}",
        102: footer,
        103: f"{texts[0]} more",
        104: f"{generate_random_text(rng, 50)} {item}",
        105: None,
        106: "",
        107: generate_random_text(rng, 100_000),
        None: "no id",
    }
    labels = [(i, int(i >= 50)) for i in range(65)]
    rows_with_duplicate = [*texts.items(), (1, texts[1])]
    source_dir = write_sources(
        spark, tmp_path, rows_with_duplicate, labels, [(0, item)]
    )
    docs, dropped_ids = read_table(spark, source_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, source_dir), name)
        assert output_df.dtypes == docs.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs, output_df)
        )
        dropped_ids.append(input_ids - output_ids)
        docs = output_df
    assert dropped_ids == [set(range(50, 70)), {102}, {103}, {104}]
    assert_columns_preserved(rows := docs.collect())
    texts[101] = "its own line"
    assert all(row.text == texts[row.doc_id] and row.kept == "kept" for row in rows)
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)

    tokenizer = SentencePieceProcessor(model_file=str(default_model_path()))
    tokenized = corpus_pipeline.tokenize(spark, docs, source_dir).collect()
    assert len(tokenized) == len(rows) == 57 and all(row.lossless for row in tokenized)
    assert all(
        tokenizer.decode(row.token_ids) == (texts[row.doc_id] or "")
        for row in tokenized
    )


def test_empty_sources_return_no_rows(spark, tmp_path):
    tokenized = corpus_pipeline.run(spark, write_sources(spark, tmp_path, [], [], []))
    assert (
        tokenized.columns == ["doc_id", "n_tokens", "token_ids", "lossless"]
        and tokenized.isEmpty()
    )
