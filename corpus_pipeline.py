"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the
last return the columns of the documents table. ``run`` materializes each stage's output to shared
storage, so losing an executor never recomputes an earlier stage. Each intermediate result is
deleted once the next one is written.

Every stage processes texts of any length without truncation, ignores extra input columns
regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from farehouse.llm import queries
from farehouse.llm.language_id import fit_language_model, identify_languages
from farehouse.llm.line_dedup import remove_repeated_chunks
from farehouse.llm.mixing import mix_sources
from farehouse.llm.packing import pack_documents
from farehouse.llm.simhash import drop_near_duplicates
from farehouse.llm.tokens import tokenizer_file
from farehouse.runtime import materialize, release
from farehouse.sources.datasets import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop the documents it rejects.

    Texts that are null, empty or contain no letters are dropped. A missing label does not cause
    rejection, and labels are not modified. If no document is labelled, there is no training data
    and all documents are dropped. Duplicate rows are kept or dropped together.
    """
    predictions = identify_languages(docs, fit_language_model(docs))
    return predictions.filter(~col("rejected")).select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of consecutive lines and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified documents. All others, including null and empty texts,
    pass through unchanged. Duplicate rows produce identical results.
    """
    has_removed_lines = col("removed_lines") > 0
    return (
        remove_repeated_chunks(docs)
        .withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
        .filter(~has_removed_lines | col("text").rlike(r"\S"))
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents using SimHash, keeping the lowest ID in each cluster.

    Null texts and texts with no words form one cluster. Rows with the same ID are kept or dropped
    together, and rows with a null ID are always kept.
    """
    deduplicated = drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )
    return deduplicated.select(DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled copies keep the original document ID. Null sources are treated as one source, and null
    texts are included. Duplicate rows are each sampled the same number of times.
    """
    return mix_sources(docs).select(DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token IDs into training sequences.

    A null or empty text yields only the end-of-document token. Null document IDs are preserved.
    """
    vocabulary = tokenizer_file(queries.VOCABULARY)
    return pack_documents(
        docs, vocabulary, queries.END_OF_DOCUMENT, queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return docs
