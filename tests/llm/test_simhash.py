import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm import arrays, simhash
from farehouse.llm.queries import near_duplicate_documents
from farehouse.llm.simhash import drop_near_duplicates, fingerprint, simhash_components
from farehouse.sources.datasets import read_table
from tests.llm import brute_force
from tests.llm.made_up import create_dataframe, generate_text, with_clashing_columns


def generate_near_duplicates(
    seed: int, num_originals: int, num_copies: int
) -> list[str]:
    rng, texts = random.Random(seed), []
    for words in (generate_text(rng, 300).split() for _ in range(num_originals)):
        for _ in range(num_copies):
            position = rng.randrange(len(words))
            texts.append(
                " ".join(
                    [*words[:position], generate_text(rng, 1), *words[position + 1 :]]
                )
            )
    rng.shuffle(texts)
    return texts


@settings(deadline=None, database=None)
@given(
    st.text("aAbÉé \t\n\x0b\x1c\xa0😀", max_size=40),
    st.integers(1, 4),
    st.integers(1, 50),
)
def test_fingerprint_matches_brute_force_for_any_slice_size(
    text, shingle_size, slice_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "SLICE_BYTES", slice_bytes)
        assert fingerprint(
            text.encode(), shingle_size
        ) % 2**64 == brute_force.simhash(text, shingle_size)


@pytest.mark.parametrize("distance", range(8))
def test_fingerprints_within_distance_share_a_shard(distance):
    for differing_bytes in combinations(range(8), distance):
        assert any(
            layout.isdisjoint(differing_bytes)
            for layout in simhash._shard_layouts(distance)
        )


def test_count_filter_returns_exactly_the_pairs_with_enough_matching_bytes(monkeypatch):
    monkeypatch.setattr(simhash, "_TALLIES_AT_ONCE", 500)
    values = np.random.default_rng(0).choice([0, 7, 255], (80, 8)).astype(np.uint8)
    values[:, :2] = 0
    entries = np.zeros((80, 4), np.int64)
    entries[:, 0], entries[:, 2] = 0xFFFF, values.view("<i8")[:, 0]
    actual = [
        pair for block in simhash._count_filter(entries, 6) for pair in zip(*block)
    ]
    pairs = combinations(range(80), 2)
    assert actual and actual == [
        (a, b) for a, b in pairs if (values[a] == values[b]).sum() >= 6
    ]


@pytest.mark.parametrize(("distance", "shard_size"), [(2, 512), (2, 3), (4, 20)])
def test_components_match_brute_force_even_when_shards_are_split(
    spark, distance, shard_size
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    texts = dict(
        enumerate(
            generate_near_duplicates(0, 1, 250) + generate_near_duplicates(1, 25, 4),
            start=-50,
        )
    )
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force.hamming_components(fingerprints, distance)
    assert len(set(component_ids.values())) < len(set(fingerprints.values())) - 20

    result_df = simhash_components(
        create_dataframe(session, texts.items()), 3, distance, shard_size=shard_size
    )
    expected = [
        (i, f"{fingerprints[i]:016x}", component_ids[i], component_ids[i] == i)
        for i in texts
    ]
    assert sorted(result_df.collect()) == expected


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    fingerprints = {doc.doc_id: brute_force.simhash(doc.text) for doc in docs}
    component_ids = brute_force.hamming_components(fingerprints, 2)
    actual = near_duplicate_documents(spark, sample_dir).drop("kept").collect()
    assert sorted(actual) == [
        (i, f"{fingerprints[i]:016x}", component_ids[i]) for i in sorted(fingerprints)
    ]


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_text = generate_text(random.Random(2), 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One  two"),
        (5, "one two"),
        (5, "one two"),
    ]
    rows += [(None, "one two"), (6, long_text), (7, long_text + " more")]
    docs = with_clashing_columns(
        create_dataframe(spark, rows), "id bits kept fingerprint"
    )
    actual = simhash_components(docs).select("doc_id", "component_id").collect()
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
        (5, 4),
        (None, None),
        (6, 6),
        (7, 6),
    ]
    assert Counter(actual) == Counter(expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(deduplicated_df.select("doc_id", "kept").collect()) == {
        (doc_id, "mine"): 1 for doc_id in (1, 4, None, 6)
    }


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_dataframe(spark, [])).collect() == []
