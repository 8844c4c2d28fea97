import random
import zlib

import numpy as np
import pytest

from farehouse.llm import language_id
from farehouse.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from farehouse.llm.queries import document_languages
from farehouse.runtime import materialize
from farehouse.sources.datasets import read_table
from tests.llm.made_up import (
    SYLLABLES,
    create_dataframe,
    generate_text,
    with_clashing_columns,
)

COLUMNS = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 60, language), language)
        for language in [*SYLLABLES, "ka", "ka"] * 60
    ]
    rows += rows[:1] * 150 + [(None, "xx"), ("123", "yy"), ("ka", None)]
    return create_dataframe(spark, rows, COLUMNS)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir):
    labels = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.01


def test_scores_are_calibrated_on_short_texts(model):
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), k=2000)
    predictions, scores = zip(
        *(model.predict(generate_text(rng, 2, language)) for language in languages)
    )
    assert np.mean(scores) == pytest.approx(
        np.mean(np.array(predictions) == languages), abs=0.02
    )


def test_model_is_independent_of_partitioning(labelled, model):
    retrained = fit_language_model(labelled.repartition(5))
    assert retrained.languages == ("ka", "or", "él")
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_serialization_round_trip_preserves_predictions(spark, model):
    restored = LanguageModel.from_frame(materialize(model.to_frame(spark)))
    assert restored.predict("kamo grum") == model.predict("kamo grum")


def test_training_sample_is_bounded_and_stratified_by_language(labelled):
    config = TrainingConfig(sample_rows=90, excerpt_chars=50)
    sample = language_id._sample_excerpts(labelled, config, "text", "lang")
    assert len(sample) <= 90 and all(len(excerpt) == 50 for _, excerpt in sample)
    assert all(
        [label for label, _ in sample].count(language) >= 15 for language in SYLLABLES
    )


def test_classifies_full_text_and_rejects_unknown_languages(spark, model):
    rng = random.Random(2)
    bilingual_text = (
        generate_text(rng, 20_000, "ka") + " " + generate_text(rng, 80_000, "or")
    )
    texts = [
        bilingual_text,
        *[generate_text(rng, 9, "él").upper()] * 2,
        "совсем другие буквы и слова",
    ]
    docs = create_dataframe(spark, zip([None] * 7, [*texts, None, "", "12 ?!"]))
    docs = with_clashing_columns(docs, "prediction score")
    result_df = identify_languages(docs, model)
    assert result_df.columns == [*docs.columns, "lang_pred", "rejected"]
    rows = result_df.select("lang_pred", "rejected", "score").collect()
    assert [row[:2] for row in rows[:3]] == [
        ("or", False),
        ("él", False),
        ("él", False),
    ]
    assert rows[3].rejected and rows[3].lang_pred in SYLLABLES
    assert rows[4:] == [("und", True, 0)] * 3


def test_handles_empty_training_and_inference_input(spark):
    empty_model = fit_language_model(create_dataframe(spark, [], COLUMNS))
    assert empty_model.predict("any words") == ("und", 0)
    assert identify_languages(create_dataframe(spark, []), empty_model).collect() == []


def test_fits_model_on_single_labelled_example(spark):
    model = fit_language_model(create_dataframe(spark, [("kamo nari", "ka")], COLUMNS))
    assert model.predict("kamo nari") == ("ka", pytest.approx(1, abs=0.05))
