"""Verify that results are unaffected by repeated loss of shuffle output (simulated executor loss)."""

import pytest

import corpus_pipeline
from farehouse.llm import queries
from tests.compare import assert_same_tables
from tests.crashes import losing_shuffle_output


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, queries.near_duplicate_documents]
)
def test_result_is_unaffected_by_shuffle_output_loss(spark, sample_dir, query):
    with losing_shuffle_output(spark, partitions=8) as faulty_session:
        actual = query(faulty_session, sample_dir).toArrow()
    assert_same_tables(actual, query(spark, sample_dir).toArrow())
