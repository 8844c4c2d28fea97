"""Resample sources to target weights by Poisson sampling, using only native Spark expressions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from farehouse.llm.frames import (
    evaluate_once,
    join_skewed,
    unique_column_name,
    text_or_empty,
)
from farehouse.runtime import materialize

Weights = Mapping[str | None, float]

_PARTITION_BYTES = 32 * 1024 * 1024
_MAX_PARTITIONS = 200_000
_COPIES_PER_BATCH = 10_000
# Beyond this many standard deviations, the tail probability is negligible in double precision.
_POISSON_TAIL_STDDEVS = 9


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the text.

    ``weights`` holds relative weights, normalized over the sources present in ``docs``. Unlisted
    sources get zero weight. If omitted, each source is weighted by its size raised to the power
    1 / ``temperature``. The expected output size is ``epochs`` times the input size. A document's
    size is its UTF-8 byte length plus one, so null and empty texts are sampled too.

    Each document's copy count is Poisson distributed, with its source's ``repetition_rate`` as the
    mean. The output has the input columns plus that rate, ``copy`` (0-based) and ``shuffle_key``,
    and is globally sorted by that key. The result is deterministic for the same rows and seed.

    A null source is treated as its own source, with ``None`` as its key in ``weights``. Sampling
    is seeded by the id, or by the text if the id is null, so duplicate rows get the same copy
    count. Texts are never truncated. Existing columns named like an output column are overwritten,
    and empty input returns no rows.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "temperature must be positive; epochs and weights finite and not negative"
        )
    text = text_or_empty(text_col)
    source = struct(col(source_col).cast("string").alias("name"))
    doc_sizes = docs.select(
        source.alias("source"), (octet_length(text) + 1).alias("size")
    )
    rates, total_size = _repetition_rates(doc_sizes, weights, temperature, epochs)

    key_col, size_col, rate_col, hash_col, copies_col = (
        unique_column_name(docs, name)
        for name in ("key", "size", "rate", "draw", "copies")
    )
    doc_hash = xxhash64(lit(seed), id_col, when(col(id_col).isNull(), text))
    hashed_docs = docs.withColumns({key_col: source, hash_col: doc_hash})
    uniform = shiftrightunsigned(hash_col, 11) / 2.0**53
    # Generate copy indices in batches, so a heavily upsampled row never holds one huge array.
    last_copy = col(copies_col) - 1
    batch_starts = when(
        last_copy >= 0, sequence(lit(0), last_copy, lit(_COPIES_PER_BATCH))
    )
    copy_indices = sequence(
        "copy", least(col("copy") + _COPIES_PER_BATCH - 1, last_copy)
    )
    resampled = (
        join_skewed(
            hashed_docs, rates.toDF(key_col, size_col, rate_col), [key_col], size_col
        )
        .withColumn(copies_col, poisson_quantile(uniform, col(rate_col)))
        .withColumn("repetition_rate", col(rate_col))
        .withColumn("copy", explode(batch_starts))
        .withColumn("copy", explode(copy_indices))
        .withColumn("shuffle_key", shiftrightunsigned(xxhash64(hash_col, "copy"), 2))
        .drop(key_col, size_col, rate_col, hash_col, copies_col)
    )
    return _range_sort_by_key(resampled, total_size * epochs)


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    Terms are computed iteratively from the lower tail cutoff and normalized by their sum. This
    avoids ``exp(-mean)``, which underflows to zero in double precision for means above 745.
    """
    half_width = _POISSON_TAIL_STDDEVS * sqrt(mean)
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count + 1, ceil(mean + half_width) + _POISSON_TAIL_STDDEVS)

    def make_state(count: Column, term: Column, mass: Column) -> Column:
        return struct(count.alias("count"), term.alias("term"), mass.alias("mass"))

    def accumulate_until(limit: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            term = acc["term"] * mean / count
            return when(acc["mass"] > limit, acc).otherwise(
                make_state(count, term, acc["mass"] + term)
            )

        return aggregate(counts, make_state(min_count, lit(1.0), lit(1.0)), add_term)

    return evaluate_once(
        probability * accumulate_until(lit(math.inf))["mass"], accumulate_until
    )["count"]


def _repetition_rates(
    doc_sizes: DataFrame, weights: Weights | None, temperature: float, epochs: float
) -> tuple[DataFrame, int]:
    """Return the size and repetition rate of each source, and the total size of all sources."""
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = (
            when(col("source.name").eqNullSafe(name), float(source_weight))
            for name, source_weight in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    )
    total_size, total_weight = source_sizes.agg(F.sum("size"), F.sum(weight)).first()
    if total_weight == 0:
        raise ValueError("no source of these documents has a positive weight")
    size_per_weight = epochs * total_size / total_weight if total_size else 0.0
    rates = source_sizes.select(
        "source", "size", weight * size_per_weight / col("size")
    )
    return rates, total_size or 0


def _range_sort_by_key(df: DataFrame, expected_bytes: float) -> DataFrame:
    """Range-partition and sort by the 62-bit ``shuffle_key``.

    The key is uniformly distributed, so equal-width ranges are balanced without a sampling pass.
    """
    partitions_by_size = min(
        math.ceil(expected_bytes / _PARTITION_BYTES), _MAX_PARTITIONS
    )
    num_partitions = max(
        partitions_by_size, df.sparkSession.sparkContext.defaultParallelism
    )
    partition_id = expr(f"shuffle_key div {2**62 // num_partitions + 1}").cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
