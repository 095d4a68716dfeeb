"""Tests that compare query results with their DuckDB reference SQL."""

import pytest

from parcelspark.queries import (
    warehouse,
    warehouse_sql,
)
from tests.support import assert_same_rows, connect_duckdb


@pytest.mark.parametrize(
    "query, statement",
    [
        (warehouse.workbook_etl, warehouse_sql.UPSERTED_WORKBOOK_ROWS),
        (warehouse.workbook_coverage, warehouse_sql.COVERAGE_OF_WORKBOOK_ROWS),
        (
            warehouse.reconcile_import_routes,
            warehouse_sql.ROUTES_COMPARED_WITH_WORKBOOK_ROWS,
        ),
        (warehouse.live_report, warehouse_sql.REPORT_FIGURES_WITH_WORKBOOK_ROWS),
    ],
    ids=["etl", "coverage", "reconcile", "live report"],
)
def test_workbook_query_matches_reference_sql(spark, odd_dir, query, statement):
    connection = connect_duckdb(odd_dir)
    connection.register(
        "workbook_rows", warehouse.read_workbooks(spark, odd_dir).toArrow()
    )
    assert_same_rows(query(spark, odd_dir), connection.sql(statement).to_arrow_table())
