"""Check that corpus queries with a SQL equivalent match it, even when shuffle output is lost."""

import duckdb
import pyarrow as pa
import pytest

from tests.support import assert_same_table
from veleta.llm import queries, sql

SQL_BY_QUERY = {
    queries.repeated_passages: sql.REPEATED_PASSAGES,
    queries.archived_pages: sql.ARCHIVED_PAGES,
}


@pytest.mark.usefixtures("shuffles_keep_getting_lost")
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    actual = query(spark, sample_dir).toArrow()
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        assert_same_table(actual, pa.table(connection.sql(SQL_BY_QUERY[query])))
