"""Tests for the deduplication queries, checked against reference SQL run in DuckDB."""

import duckdb

from tenuremart.llm import queries, sql
from tests.compare import assert_rows_equal, parametrize_queries, collect_rows


@parametrize_queries(
    {
        queries.suffix_array_dedup: sql.REMOVED_BYTES,
        queries.minhash_dedup: sql.TEXT_GROUPS,
        queries.embedding_dedup: sql.VECTOR_GROUPS,
    }
)
def test_query_matches_reference_sql(spark, larger_sample_dir, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.sql(
                f"CREATE VIEW {table} AS FROM '{larger_sample_dir}/{table}.parquet'"
            )
        expected = conn.sql(statement).to_arrow_table()
    actual = query(spark, larger_sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, collect_rows(expected))
