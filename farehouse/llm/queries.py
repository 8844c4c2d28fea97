"""Predefined corpus queries that run each operator with production settings on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from farehouse.llm.embedding_dedup import embedding_components
from farehouse.llm.exact_dedup import exact_duplicate_groups
from farehouse.llm.language_id import fit_language_model, identify_languages
from farehouse.llm.line_dedup import remove_repeated_chunks
from farehouse.llm.mixing import mix_sources
from farehouse.llm.packing import pack_documents
from farehouse.llm.pii import pseudonymize
from farehouse.llm.simhash import simhash_components
from farehouse.llm.tokens import tokenizer_file
from farehouse.sources.datasets import read_table

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048

# Spark redacts config values from logs and plans when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.farehouse.pseudonyms.secret"
_DEMO_KEY = "a public key for trial runs"


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    return simhash_components(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, and the spans of the pseudonyms.

    Set ``PSEUDONYM_KEY_SETTING`` for real data. Otherwise a publicly known demo key is used, and
    anyone can reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY).encode()
    docs = pseudonymize(read_table(spark, data_dir, "documents"), key)
    return docs.select(
        "doc_id", "text", size("pii_spans").alias("n_replaced"), "pii_spans"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its component's minimum id."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), 0.98, label_col="label"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, tokenizer_file(VOCABULARY), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    crc = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size and canonical document of its exact-duplicate group."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    predictions = identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate chunks of lines removed, and their positions."""
    docs = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "text", "removed_lines", "removed_chunks")
