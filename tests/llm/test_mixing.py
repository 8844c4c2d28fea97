import math
import random
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, length, octet_length, variance

from farehouse.llm.mixing import mix_sources, poisson_quantile
from farehouse.llm.queries import mixed_documents
from farehouse.sources.datasets import read_table
from tests.llm.made_up import (
    create_dataframe,
    get_python_plan_nodes,
    with_clashing_columns,
)

COLUMNS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents from three sources with total sizes of 90,000, 40,000 and 10,000."""
    return spark.range(12_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 9000 THEN 'web' WHEN id < 11000 THEN 'books' END AS source",
        "repeat('x', if(source = 'books', 19, 9)) AS text",
    )


def sizes(mixed_df) -> dict:
    return dict(mixed_df.groupBy("source").agg(F.sum(length("text") + 1)).collect())


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    def compute_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    rng = random.Random(0)
    cases = [
        (rng.random(), mean) for mean in (1e-9, 0.3, 1.0, 7.5, 80.0, 900.0, 2e4) * 20
    ]
    df = create_dataframe(
        spark, [*cases, (0.99, 0.0), (0.0, 2.0)], "p double, mean double"
    )
    actual = df.select(poisson_quantile(col("p"), col("mean"))).collect()
    assert [k for (k,) in actual] == [
        *(compute_quantile(*case) for case in cases),
        0,
        0,
    ]


def test_samples_by_weight_and_drops_unlisted_sources(docs):
    mixed_df = mix_sources(docs, {"books": 3, None: 1, "absent": 5}, epochs=2)
    assert sizes(mixed_df) == pytest.approx({"books": 210_000, None: 70_000}, rel=0.04)
    copy_counts_df = mixed_df.filter("source IS NULL").groupBy("doc_id").count()
    moments = copy_counts_df.agg(avg("count"), variance("count")).first()
    assert moments == pytest.approx((7, 7), rel=0.15)
    assert get_python_plan_nodes(mixed_df) == []


def test_shuffle_order_is_global_and_depends_only_on_seed(docs):
    mixed_df = mix_sources(docs)
    assert sizes(mixed_df) == pytest.approx(
        {"web": 70_000, "books": 46_667, None: 23_333}, rel=0.06
    )
    rows = mixed_df.collect()
    assert [row.shuffle_key for row in rows] == sorted(
        {row.shuffle_key for row in rows}
    )
    assert len({row.source for row in rows[:50]}) == 3
    assert (
        mix_sources(docs.repartition(5)).collect()
        == rows
        != mix_sources(docs, seed=1).collect()
    )


def test_repeats_sample_documents_unchanged_at_per_source_rates(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    source_sizes = dict(
        docs.groupBy("source").agg(F.sum(octet_length("text") + 1)).collect()
    )
    scale = sum(source_sizes.values()) / sum(map(math.sqrt, source_sizes.values()))
    rows = mixed_documents(spark, sample_dir).collect()
    assert {row[: len(docs.columns)] for row in rows} <= set(docs.collect())
    expected_rates = [scale / math.sqrt(source_sizes[row.source]) for row in rows]
    assert [row.repetition_rate for row in rows] == pytest.approx(expected_rates)


def test_upsamples_single_document_source_to_half_of_output(spark, docs):
    input_df = docs.unionByName(create_dataframe(spark, [(-1, "x", "tiny")], COLUMNS))
    mixed_df = mix_sources(input_df, {"tiny": 1, "web": 1}).filter("source = 'tiny'")
    copy_indices = sorted(index for (index,) in mixed_df.select("copy").collect())
    assert copy_indices == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(35_000, rel=0.03)


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [(1, None, "a"), (2, "", "a"), (None, "x", None), (3, "y" * 300_000, "b")]
    rows += [(4, "twice", "b")] * 2
    docs = with_clashing_columns(
        create_dataframe(spark, rows, COLUMNS), "key SIZE rate draw copies copy"
    )
    mixed_df = mix_sources(docs, temperature=1, epochs=30)
    assert mixed_df.columns == [*docs.columns, "repetition_rate", "shuffle_key"]
    actual = mixed_df.select("doc_id", "copy", "SIZE", "repetition_rate").collect()
    assert {(row.SIZE, round(row.repetition_rate, 9)) for row in actual} == {
        ("mine", 30)
    }
    row_counts = Counter((row.doc_id, row.copy) for row in actual)
    assert {(doc_id, n) for (doc_id, _), n in row_counts.items()} == {
        (1, 1),
        (2, 1),
        (None, 1),
        (3, 1),
        (4, 2),
    }


def test_handles_empty_input_and_rejects_invalid_weights(spark, docs):
    assert mix_sources(create_dataframe(spark, [], COLUMNS)).collect() == []
    with pytest.raises(ValueError, match="positive weight"):
        mix_sources(docs, {"absent": 1})
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"web": -1})
