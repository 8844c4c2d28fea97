"""Test the query plans and non-broadcast code paths that operators use for large, skewed data."""

import random
import re
from datetime import datetime, timedelta
from functools import reduce
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat, spark_partition_id

from farehouse import runtime
from farehouse.analytics import queries as analytics
from farehouse.audits import queries as audits
from farehouse.graph import queries as graph
from farehouse.operators import queries as operators
from farehouse.operators.dimensions import dim_fecha
from farehouse.operators.fact import (
    build_fact_rows,
    encode_trip_id,
    find_out_of_range_months,
    with_trip_ids,
)
from farehouse.operators.ordering import assign_surrogate_keys, range_partition_and_sort
from farehouse.operators.percentiles import exact_percentiles
from farehouse.plans.clean_model import rebuild_clean_model, prepare_fact_for_write
from farehouse.plans.load_options import DEFAULT_OPTIONS
from farehouse.sources.datasets import read_passengers, read_raw_trips
from farehouse.sources.files import repartition_for_write
from farehouse.sql_definitions import get_sql_definition
from tests import brute_force
from tests.compare import assert_matches_sql, select
from tests.made_up import make_raw_df, make_trip, write_parquet


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Return a session with partition coalescing and broadcast joins disabled."""
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def whole_fact(spark, data_dir):
    raw_df = read_raw_trips(spark, data_dir)
    return with_trip_ids(
        build_fact_rows(raw_df, runtime.materialize(dim_fecha(raw_df)))
    )


def test_fact_plan_avoids_shuffle_and_pushes_down_filters(spark, sample_dir, plan):
    plan_text = plan(whole_fact(spark, sample_dir))
    assert not re.search(r"\bExchange|Python", plan_text)
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(fare_amount,1000.0\)", plan_text
    )
    assert "store_and_fwd_flag" not in plan_text


def test_only_late_arriving_rows_are_shuffled(spark):
    file_dfs = (
        make_raw_df(spark, [make_trip(vendorid=n), make_trip(vendorid=9, _mes=2)])
        for n in range(3)
    )
    raw_df = reduce(
        DataFrame.union, (runtime.materialize(df.coalesce(1)) for df in file_dfs)
    )
    fact_df = prepare_fact_for_write(
        raw_df, runtime.materialize(dim_fecha(raw_df)), DEFAULT_OPTIONS
    )
    vendor_partitions = fact_df.select("vendor_id", spark_partition_id()).collect()
    assert sorted(vendor_partitions) == [(0, 0), (1, 1), (2, 2), (9, 3), (9, 3), (9, 3)]


def test_skewed_month_is_written_by_multiple_tasks(as_if_large):
    df = as_if_large.range(0, 256, 1, 256).selectExpr("id", "'2023-01' AS periodo")
    partition_ids = (
        repartition_for_write(df, ["periodo"]).select(spark_partition_id()).collect()
    )
    assert len(set(partition_ids)) > 3


def test_trip_ids_are_unique_and_non_negative_with_millions_of_write_tasks(spark):
    def generate_ids(task_ids: str):
        return (
            spark.sql(f"SELECT explode(array({task_ids})) AS task")
            .selectExpr("task", "explode(array(0, 1, 500000000)) AS row")
            .selectExpr(
                "shiftleft(bigint(task), 33) + row AS id",
                "explode(sequence(0, 23)) AS n",
            )
            .selectExpr("id", "add_months(DATE '2023-01-01', n) AS pickup")
            .select(encode_trip_id("id", "pickup"))
            .collect()
        )

    trip_ids = generate_ids("0, 1, 1048576, 4000000")
    assert len(set(trip_ids)) == 4 * 3 * 24 and min(trip_ids) >= (0,)
    with pytest.raises(PySparkException, match="too many tasks"):
        generate_ids("20000000")


def test_rebuild_scans_raw_rows_three_times(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = make_raw_df(spark, [make_trip()] * 10)
    rebuild_clean_model(warehouse, raw=raw_df.mapInArrow(count_rows, raw_df.schema))
    assert rows_read.value == 30


def test_overflow_check_is_pushed_down(spark, sample_dir, plan):
    raw_df = read_raw_trips(spark, sample_dir)
    plan_text = plan(find_out_of_range_months(raw_df, dim_fecha(raw_df)))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(tip_amount,999999.995\)", plan_text
    )


@pytest.mark.parametrize(
    "query",
    [
        whole_fact,
        read_passengers,
        audits.charge_reconciliation,
        audits.rule_failure_counts,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, capsys, query):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    query(session, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize(
    "query",
    [
        analytics.route_duration_percentiles,
        analytics.approx_heavy_routes,
        analytics.shareable_trips,
        analytics.wait_for_next_pickup,
        audits.fare_distribution_drift,
    ],
)
def test_trips_are_scanned_once(spark, sample_dir, plan, query):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert (
        len(re.findall(r"\(\d+\) Scan parquet", plan(query(session, sample_dir)))) == 1
    )


@pytest.mark.parametrize(
    "query", [analytics.shareable_trips, analytics.wait_for_next_pickup]
)
def test_skew_detection_triggers_no_extra_jobs(spark, sample_dir, query):
    spark.sparkContext.setJobGroup(query.__name__, "")
    query(spark, sample_dir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(query.__name__) == []


def test_materialize_keeps_multiple_partitions_for_highly_compressible_data(spark):
    df = runtime.materialize(spark.range(0, 400_000, 1, 4).selectExpr("0 AS same"))
    assert df.select(spark_partition_id()).distinct().count() > 1


def test_preview_applies_limit_before_shuffle(spark, sample_dir, plan):
    assert "5, Partial" in plan(operators.preview_monthly_files(spark, sample_dir))


def test_join_side_is_broadcast_only_below_size_threshold(
    as_if_large, monkeypatch, plan
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 100_000)
    keys_df = as_if_large.range(100)
    small_df, large_df = (
        keys_df.withColumn("text", repeat(lit("x"), size)) for size in (10, 10_000)
    )
    assert "BroadcastHashJoin" in plan(
        keys_df.join(runtime.broadcast_if_small(small_df), "id")
    )
    assert "Broadcast" not in plan(
        keys_df.join(runtime.broadcast_if_small(large_df), "id")
    )


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file
        for file in runtime.materialize(session.range(3)).inputFiles()
    )


def test_release_deletes_materialized_files_and_keeps_source(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "source"))
    source_df = spark.read.parquet(str(tmp_path / "source"))
    materialized_df = runtime.materialize(source_df)
    files = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (source_df, materialized_df)
    ]
    for df in (source_df, materialized_df, materialized_df):
        runtime.release(df)
    assert [file.exists() for file in files] == [True, False]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_hot_key_is_split_across_partitions_and_surrogate_keys_stay_ordered(
    as_if_large,
):
    df = as_if_large.range(0, 16_000, 1, 32).selectExpr(
        "if(id % 2 = 0, 77, nullif(id, 5)) AS x"
    )
    partition_sizes_df = range_partition_and_sort(df, ["x"]).groupBy("_slice").count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 4_000
    keyed_rows = (
        assign_surrogate_keys(df, "id", ["x"], after=10).orderBy("id").collect()
    )
    assert [row.id for row in keyed_rows] == list(range(11, 16_011))
    assert [row.x for row in keyed_rows] == [
        *sorted(row.x for row in keyed_rows[:-1]),
        None,
    ]


@pytest.mark.parametrize("slice_width", [None, 0.3])
def test_percentiles_are_exact_for_groups_spanning_many_partitions(
    as_if_large, slice_width
):
    df = as_if_large.range(6000).selectExpr(
        "if(id < 820, floor((sqrt(8 * id + 1) - 1) / 2), -1) AS team",
        "if(id % 3 = 0, 0.5d, sin(id) * 4) AS x",
    )
    percentiles = {f"p{percent}": percent for percent in (0, 25, 50, 99)}
    counts_df = df.groupBy("team", "x").count()
    actual_df = exact_percentiles(
        counts_df, ["team"], "x", percentiles, slice_width
    ).orderBy("team")
    expected = [
        (
            team,
            len(x),
            *(np.sort(x)[len(x) * percent // 100] for percent in percentiles.values()),
        )
        for team, x in df.toArrow().to_pandas().groupby("team").x
    ]
    assert actual_df.collect() == expected


@pytest.mark.parametrize(
    "query",
    [
        operators.impute_distance_by_route,
        operators.join_location_roles,
        audits.route_fare_outliers,
        analytics.shareable_trips,
        analytics.wait_for_next_pickup,
        graph.zone_catchments,
    ],
)
def test_results_match_sql_without_broadcast_or_coalescing(
    as_if_large, awkward_dir, query
):
    assert_matches_sql(
        query(as_if_large, awkward_dir), get_sql_definition(query), awkward_dir
    )


@pytest.mark.parametrize(
    "query", [analytics.shareable_trips, analytics.wait_for_next_pickup]
)
def test_results_are_exact_for_skewed_data_with_subsecond_timestamps(
    as_if_large, tmp_path, query
):
    rng = random.Random(0)
    rows = []
    for _ in range(600):
        # Space bursts one wait interval apart so subsecond offsets decide matches at window boundaries.
        offset = timedelta(seconds=300 * rng.randrange(40) + rng.randrange(16) / 4)
        locations = {
            column: rng.choice([1, rng.randrange(40)])
            for column in ("pulocationid", "dolocationid")
        }
        passenger_count = rng.choice([1.0, 2.5, 3.0, 3.0])
        rows.append(
            make_trip(
                datetime(2023, 5, 1, 22) + offset,
                passenger_count=passenger_count,
                **locations,
            )
        )
    write_parquet(tmp_path / "raw_trips.parquet", rows)
    assert_matches_sql(
        query(as_if_large, str(tmp_path)), get_sql_definition(query), str(tmp_path)
    )


def test_zone_flow_rank_matches_brute_force_across_many_partitions(
    as_if_large, awkward_dir
):
    scores = graph.zone_flow_rank(as_if_large, awkward_dir).toArrow().to_pandas()
    brute_force.check_rank(scores, select("FROM valid", awkward_dir))
