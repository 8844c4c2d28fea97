import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lower

from farehouse.llm import exact_dedup
from farehouse.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from farehouse.llm.queries import exact_duplicate_documents
from farehouse.sql_definitions import get_sql_definition
from tests.compare import assert_matches_sql
from tests.llm.made_up import (
    create_dataframe,
    get_python_plan_nodes,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    texts = ["a third"] * 200 + [f"text {rng.randrange(300)}" for _ in range(390)]
    texts += [None, "", None, "A third", "a third ", "é" * 1_000_000, "é" * 1_000_000]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (900, "tie"),
        (900, "tie"),
        (None, "a third"),
        (None, "alone"),
    ]


def test_query_matches_sql_definition_on_sample_documents(spark, sample_dir):
    result_df = exact_duplicate_documents(spark, sample_dir)
    assert_matches_sql(
        result_df, get_sql_definition(exact_duplicate_documents), sample_dir
    )
    assert get_python_plan_nodes(result_df) == []


@pytest.mark.parametrize("counters", [4, 1000])
def test_duplicate_groups_are_independent_of_heavy_hitter_selection(
    spark, rows, counters
):
    def build_expected_row(doc_id, text):
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        canonical_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        return doc_id, canonical_id, len(group_ids), canonical_id == doc_id, digest

    docs = with_clashing_columns(
        create_dataframe(spark, rows).repartition(5), "digest winner place id"
    )
    expected = [build_expected_row(*row) for row in rows]
    assert Counter(
        exact_duplicate_groups(docs, counters=counters).collect()
    ) == Counter(expected)

    deduplicated_df = drop_exact_duplicates(docs, counters=counters)
    assert deduplicated_df.columns == docs.columns
    expected_counts = {(canonical_id, "mine"): 1 for _, canonical_id, *_ in expected}
    assert (
        Counter(deduplicated_df.select("doc_id", "digest").collect()) == expected_counts
    )


def test_heavy_hitters_finds_hot_key_within_counter_limit(spark, rows):
    digests_df = (
        create_dataframe(spark, rows, "id long, digest string").dropna().repartition(7)
    )
    heavy_hitters = exact_dedup._heavy_hitters(digests_df, 4).collect()
    assert (
        len(heavy_hitters) <= 4
        and {row.digest: row.group_size for row in heavy_hitters}["a third"] == 200
    )


def test_applies_normalizer_before_deduplication(spark):
    docs = create_dataframe(spark, [(1, "Same"), (2, "same")])
    assert drop_exact_duplicates(docs, lower).collect() == [(2, "same")]


def test_handles_empty_input(spark):
    assert exact_duplicate_groups(create_dataframe(spark, [])).collect() == []
