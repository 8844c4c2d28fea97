import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from farehouse import runtime
from farehouse.llm import frames
from farehouse.llm.arrays import rebatch
from farehouse.llm.components import connected_components
from tests.llm.brute_force import components
from tests.llm.made_up import create_dataframe


def test_multilevel_components_match_brute_force_on_chains_hubs_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(150)]
    edges += [(2**62, leaf) for leaf in range(-100, -1)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    edges += edges[:20]
    rng.shuffle(edges)
    edges_df = create_dataframe(
        spark,
        [(a, b, min(a, b)) for a, b in edges],
        "node long, other long, label long",
    )
    actual = connected_components(edges_df, block_links=60).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(actual) == sorted(components(nodes, edges).items())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join_when_lookup_exceeds_broadcast_threshold(
    spark, monkeypatch, how
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "HOT_KEYS", 4)
    df = spark.range(90).selectExpr(
        "id", "if(id % 3 = 0, 1, nullif(id % 11, 4)) AS key"
    )
    lookup_df = df.filter("key != 7").groupBy("key").count()
    joined_df = frames.join_skewed(df, lookup_df, ["key"], "count", how)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


def test_skew_join_keeps_hot_key_spread_across_partitions_with_large_lookup(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 20_000)
    monkeypatch.setattr(frames, "HOT_KEYS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(0, 9000, 1, 6).selectExpr("if(id % 3 = 0, 0, id) AS key")
    joined_df = frames.join_skewed(df, df.groupBy("key").count(), ["key"], "count")
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert (
        list(
            Counter(
                partition_id for key, partition_id in key_partitions if key == 0
            ).values()
        )
        == [500] * 6
    )


def test_rebatch_is_independent_of_input_batch_boundaries():
    batches = (
        pa.record_batch({"n": list(range(*bounds))})
        for bounds in [(0, 1), (1, 9), (9, 11)]
    )
    blocks = [block["n"].to_pylist() for block in rebatch(batches, 4)]
    assert blocks == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10]]
