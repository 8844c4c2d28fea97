"""Exact deduplication by SHA-256, with the most frequent texts resolved on the map side.

A Misra-Gries summary finds every digest that accounts for more than ``1 / counters`` of the rows.
A second pass verifies those candidates with exact counts and picks the id to keep for each. The
result is broadcast, so only the remaining digests are shuffled. Everything runs in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sha2,
)

from farehouse.llm.frames import unique_column_name, text_or_empty
from farehouse.runtime import materialize

Normalizer = Callable[[Column], Column]

# One task merges the summaries, so their number must not grow with the corpus.
_MAX_SUMMARIES = 2048


def exact_duplicate_groups(
    docs: DataFrame,
    normalize: Normalizer | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = 1000,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are identical after ``normalize``, which defaults to a no-op.
    The largest id in each group is kept. Null text is treated as empty, and a null id ranks lowest.
    Duplicate rows each count towards the group size and get the same result. Texts are hashed
    without truncation, other columns are ignored, and empty input returns no rows.
    """
    digests = materialize(_compute_digests(docs, normalize, id_col, text_col))
    heavy_hitters = broadcast(_heavy_hitters(digests, counters))
    rare = digests.join(heavy_hitters, "digest", "left_anti")
    resolved = digests.join(heavy_hitters, "digest").union(
        rare.join(_aggregate_duplicates(rare), "digest", "left")
    )
    keep_id = coalesce("keep_id", "id")
    return resolved.select(
        col("id").alias(id_col),
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = 1000,
) -> DataFrame:
    """Return the kept row of each ``exact_duplicate_groups`` group, with all its columns.

    Duplicates of frequent texts are filtered out before the shuffle. If several rows have the same
    text and id, only one is kept.
    """
    digest_col, keep_id_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "winner", "place")
    )
    heavy_hitters = _heavy_hitters(
        materialize(_compute_digests(docs, normalize, id_col, text_col)), counters
    )
    keep_ids = heavy_hitters.select(
        col("digest").alias(digest_col), col("keep_id").alias(keep_id_col)
    )
    return (
        docs.withColumn(digest_col, _digest(text_col, normalize))
        .join(broadcast(keep_ids), digest_col, "left")
        .filter(col(keep_id_col).isNull() | (col(keep_id_col) == col(id_col)))
        .withColumn(
            rank_col,
            row_number().over(Window.partitionBy(digest_col).orderBy(desc(id_col))),
        )
        .filter(col(rank_col) == 1)
        .drop(digest_col, keep_id_col, rank_col)
    )


def _digest(text_col: str, normalize: Normalizer | None) -> Column:
    text = text_or_empty(text_col)
    return sha2(normalize(text) if normalize else text, 256)


def _compute_digests(
    docs: DataFrame, normalize: Normalizer | None, id_col: str, text_col: str
) -> DataFrame:
    return docs.select(
        col(id_col).alias("id"), _digest(text_col, normalize).alias("digest")
    )


def _heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` of at most ``counters`` frequent digests.

    Spark's ``freqItems`` implements the mergeable Misra-Gries summary, using ``1 / support``
    counters.
    """
    if not 1 <= counters <= 10_000:
        raise ValueError("counters must be from 1 to 10,000")
    summary = digests.coalesce(_MAX_SUMMARIES).freqItems(
        ["digest"], support=1 / counters
    )
    candidates = summary.select(explode("digest_freqItems").alias("digest"))
    return materialize(
        _aggregate_duplicates(
            digests.join(broadcast(candidates), "digest", "left_semi")
        )
    )


def _aggregate_duplicates(digests: DataFrame) -> DataFrame:
    return (
        digests.groupBy("digest")
        .agg(F.max("id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
