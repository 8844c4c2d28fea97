"""Test order-dependent jobs under repeated loss of shuffle output, simulating executor failure."""

import pytest

from farehouse.operators.queries import assign_surrogate_keys
from farehouse.plans.queries import fact_viajes
from farehouse.sql_definitions import get_sql_definition
from tests.compare import assert_matches_sql, select
from tests.crashes import losing_shuffle_output


@pytest.fixture
def unreliable(spark):
    with losing_shuffle_output(spark, partitions=48) as session:
        yield session


def test_surrogate_keys_remain_contiguous(unreliable, awkward_dir):
    keyed_df = assign_surrogate_keys(unreliable, awkward_dir)
    assert_matches_sql(keyed_df, get_sql_definition(assign_surrogate_keys), awkward_dir)


def test_fact_contains_each_trip_once_with_unique_id(unreliable, awkward_dir):
    fact_df = fact_viajes(unreliable, awkward_dir)
    actual = fact_df.selectExpr(
        "count(*)", "count(DISTINCT viaje_id)", "sum(total_amount)"
    ).first()
    trip_count, total_amount = select(
        "SELECT count(*), sum(total_amount) FROM fact", awkward_dir
    ).iloc[0]
    assert actual == (trip_count, trip_count, total_amount)
