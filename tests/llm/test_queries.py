"""Compare the queries that can be expressed in SQL against their DuckDB reference results."""

import duckdb
import pytest

from parcelspark.llm import queries, queries_sql
from tests.support import rows

REFERENCE_SQL = {
    queries.repeated_passages: queries_sql.DUPLICATE_PASSAGES,
    queries.repeated_lines: queries_sql.DUPLICATE_LINES,
    queries.near_copy_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    result = query(spark, corpus_dir)
    expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert result.columns == expected.column_names
    assert rows(result) == rows(expected)
