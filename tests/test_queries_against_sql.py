"""Check that every query with a reference SQL definition matches the result from DuckDB."""

import inspect

import duckdb
import pytest

from termsieve.queries import all_queries
from termsieve.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["odd_dir", "typical_dir"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    result_df = QUERIES[name](spark, data_dir)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(REFERENCE_SQL[name])
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df, expected.fetchall())


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
