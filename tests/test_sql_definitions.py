"""Compare each built-in query with its reference SQL definition, where one exists."""

from importlib.resources import files

import pyarrow.compute as pc
import pytest

from farehouse.plans.queries import fact_viajes
from farehouse.ready_made import discover_queries
from farehouse.sql_definitions import get_sql_definition, prepend_common_terms
from tests.compare import assert_same_tables, run_duckdb_query

pytestmark = pytest.mark.parametrize("data", ["sample", "awkward", "empty"])

QUERIES_WITH_SQL = [
    query for query in discover_queries().values() if get_sql_definition(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(query, result, data_dir):
    assert_same_tables(result, run_duckdb_query(get_sql_definition(query), data_dir))


@pytest.mark.parametrize("query", [fact_viajes])
def test_fact_matches_sql_definition_and_has_unique_ids(result, data_dir):
    sql = files("farehouse.plans").joinpath("sql/fact_rows_without_ids.sql").read_text()
    expected = run_duckdb_query(prepend_common_terms(sql), data_dir)
    assert_same_tables(result.drop_columns("viaje_id"), expected)
    assert pc.count_distinct(result["viaje_id"]).as_py() == result.num_rows
