import random
from collections import Counter

import pytest

import corpus_pipeline
from farehouse.runtime import materialize
from tests.llm import brute_force
from tests.llm.made_up import (
    SYLLABLES,
    create_dataframe,
    generate_text,
    with_clashing_columns,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOC_IDS = range(150)


@pytest.fixture(scope="module")
def stages(spark) -> dict[str, list]:
    """Return each stage's output rows for clean documents plus injected test cases (IDs 200+)."""
    rng = random.Random(0)

    def generate_passage(num_lines, language="ka"):
        return "\n".join(generate_text(rng, 12, language) for _ in range(num_lines))

    languages = [rng.choice(list(SYLLABLES)) for _ in CLEAN_DOC_IDS]
    rows = [
        (n, generate_passage(6, language), language)
        for n, language in enumerate(languages)
    ]
    passage = generate_passage(25)
    long_line = generate_text(rng, 30_000)
    rows += [
        (200, None, "ka"),
        (201, "", "ka"),
        (202, "1 2 3", "ka"),
        (203, "чужие слова", None),
    ]
    rows += [
        (210, f"{generate_passage(3)}\n{passage}", "ka"),
        (211, f"{generate_passage(4)}\n{passage}", "ka"),
    ]
    rows += [
        (212, rows[0][1], None),
        (220, long_line, "ka"),
        (221, long_line.upper() + " ka", "ka"),
    ]
    rows += [(None, generate_passage(2), None), rows[1]]
    input_df = create_dataframe(
        spark,
        [(*row, rng.choice(["a", "a", "b", None]), None) for row in rows],
        COLUMNS,
    )

    docs = with_clashing_columns(input_df, "rejected removed_lines copy kept")
    results = {"input": input_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        assert name == "packing" or docs.dtypes == input_df.dtypes
        results[name] = docs.collect()
    return results


def lost(stages, from_stage: str, to_stage: str) -> set:
    return {row.doc_id for row in stages[from_stage]} - {
        row.doc_id for row in stages[to_stage]
    }


def test_each_filter_drops_expected_documents(stages):
    assert lost(stages, "input", "language_id") == {200, 201, 202, 203}
    assert lost(stages, "language_id", "line_dedup") == {212}
    assert lost(stages, "line_dedup", "simhash_near_dedup") == {221}


def test_clean_documents_pass_filters_unchanged(stages):
    def count_clean_rows(stage_name):
        return Counter(
            row
            for row in stages[stage_name]
            if row.doc_id in [*CLEAN_DOC_IDS, 210, 220, None]
        )

    assert count_clean_rows("simhash_near_dedup") == count_clean_rows("input")


def test_removes_duplicate_passage_from_later_document(stages):
    (row,) = (row for row in stages["line_dedup"] if row.doc_id == 211)
    assert len(row.text.split("\n")) == 4 and row.n_chars == len(row.text)


def test_no_near_duplicates_remain(stages):
    rows = [row for row in stages["simhash_near_dedup"] if row.doc_id is not None]
    fingerprints = {row.doc_id: brute_force.simhash(row.text) for row in rows}
    assert brute_force.hamming_components(fingerprints, 2) == {
        doc_id: doc_id for doc_id in fingerprints
    }


def test_packs_every_copy_from_source_mixing(stages):
    copy_counts = Counter(row.doc_id for row in stages["source_mixing"])
    assert set(stages["source_mixing"]) <= set(stages["simhash_near_dedup"])
    assert max(copy_counts.values()) > 1
    assert (
        Counter(segment.doc_id for segment in stages["packing"] if segment.start == 0)
        == copy_counts
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    create_dataframe(spark, [], COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
