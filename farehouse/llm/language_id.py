"""Language identification using averaged, hashed subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification". It is trained
by stochastic gradient descent on a bounded sample and then applied to full texts without a
shuffle. Its probabilities are calibrated on held-out documents from the sample, so a score
threshold corresponds to the error probability the caller is willing to accept.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from farehouse.llm.frames import join_skewed, unique_column_name
from farehouse.llm.workers import map_texts
from farehouse.runtime import create_local_dataframe, materialize

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
_WORD_SEPARATOR = ord(" ")
_LETTERS_PER_BLOCK = 1 << 15
_SNIPPET_LENGTH_RANGE = (6, 400)
_CALIBRATION_SNIPPETS = 3000
_CALIBRATION_STRIDE = 5
_PREDICTION_TYPE = pa.struct({"language": pa.string(), "score": pa.float64()})
_MODEL_SCHEMA = (
    "languages array<string>, embeddings binary, output array<array<float>>,"
    " sharpness double, half_evidence double"
)

# Code point arrays of the sampled documents, grouped by language.
Examples = Sequence[Sequence[np.ndarray]]


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    At most ``sample_rows`` labelled documents are sampled by hash, with an equal quota per
    language. Each contributes an excerpt of at most ``excerpt_chars`` from a hash-derived offset.
    These two settings bound memory use during training. The model has 2 ** ``bucket_bits``
    embeddings of size ``dimensions``.
    """

    sample_rows: int = 8000
    excerpt_chars: int = 1000
    bucket_bits: int = 17
    dimensions: int = 16
    steps_per_language: int = 2500
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings, a softmax layer over their mean, and logit calibration parameters.

    Logits for a text of n subwords are scaled by ``sharpness * n / (n + half_evidence)``, because
    a mean over a few subwords is weaker evidence than the same mean over many.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame that can be saved as a table."""
        matrices = {
            "embeddings": self.embeddings.tobytes(),
            "output": self.output.tolist(),
        }
        return create_local_dataframe(
            spark, [(vars(self) | matrices).values()], StructType.fromDDL(_MODEL_SCHEMA)
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "LanguageModel":
        languages, embeddings, output, *calibration = model_df.first()
        embedding_matrix = np.frombuffer(embeddings, np.float32).reshape(
            -1, len(output)
        )
        return cls(
            tuple(languages),
            embedding_matrix,
            np.array(output, np.float32),
            *calibration,
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language of the full text and its calibrated probability."""
        code_points = _to_code_points(text)
        if not len(code_points) or not self.languages:
            return UNDETERMINED, 0.0
        probabilities = self.calibrated(*self.logits(code_points))
        best = probabilities.argmax()
        return self.languages[best], float(probabilities[best])

    def logits(self, code_points: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the uncalibrated logits and the subword count."""
        total, count = np.zeros(len(self.output)), 0
        for start in range(0, len(code_points), _LETTERS_PER_BLOCK):
            block = code_points[
                start : start + _LETTERS_PER_BLOCK + _MAX_SUBWORD_LENGTH - 1
            ]
            buckets = _hash_subwords(block, len(self.embeddings))
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        return total / count @ self.output, count

    def calibrated(self, logits: np.ndarray, count: int | np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * count / (count + self.half_evidence))
        )


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on a sample of the documents that have a language label and at least one letter.

    Duplicate texts count once. The model depends only on the rows and the config, not on row order
    or partitioning. If no document qualifies, the model has no languages.
    """
    by_language: dict[str, list[np.ndarray]] = {}
    for language, excerpt in _sample_excerpts(docs, config, text_col, lang_col):
        if len(code_points := _to_code_points(excerpt)):
            by_language.setdefault(language, []).append(code_points)
    languages = tuple(sorted(by_language))
    examples = [by_language[language] for language in languages]
    holdout_set = [texts[: len(texts) // _CALIBRATION_STRIDE] for texts in examples]
    train_set = [texts[len(texts) // _CALIBRATION_STRIDE :] for texts in examples]
    rng = np.random.default_rng(config.seed)
    model = LanguageModel(languages, *_descend(train_set, config, rng))
    return _calibrate(model, holdout_set, rng) if any(holdout_set) else model


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected`` to every row.

    Prediction uses the full text and no other column. A document is rejected if its score is below
    ``min_score``, as happens for unknown languages and evenly mixed texts. Rejected rows still
    report the most likely language, with ties broken alphabetically. Text that is null or has no
    letters gets ``und`` with score 0, as does all text if the model has no languages. Duplicate
    rows get the same result. Other columns pass through unless they share a name with an output
    column, and empty input returns no rows.
    """
    # Model size depends on the training config, not on the size of the corpus.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(text: bytes) -> tuple[str, float]:
        return broadcast_model.value.predict(text.decode(errors="replace"))

    prediction_col = unique_column_name(docs, "prediction")
    prediction = map_texts(docs.sparkSession, col(text_col), predict, _PREDICTION_TYPE)
    language = col(prediction_col)["language"]
    score = col(prediction_col)["score"]
    output_cols = {"lang_pred": language, "score": score, "rejected": score < min_score}
    return (
        docs.withColumn(prediction_col, prediction)
        .withColumns(output_cols)
        .drop(prediction_col)
    )


def _sample_excerpts(
    docs: DataFrame, config: TrainingConfig, text_col: str, lang_col: str
) -> list[tuple[str, str]]:
    """Sample at most ``sample_rows`` (language, excerpt) pairs in a reproducible random order."""
    labelled = docs.select(
        col(lang_col).cast("string").alias("language"),
        col(text_col).cast("string").alias("text"),
        shiftrightunsigned(xxhash64(lit(config.seed), text_col), 1).alias("draw"),
    ).filter(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
    distinct_count = approx_count_distinct("draw").alias("n")
    language_counts = materialize(labelled.groupBy("language").agg(distinct_count))
    quota = config.sample_rows / max(language_counts.count(), 1)
    # Estimate each text's rank within its language from its hash to avoid a per-language sort.
    rank = col("draw") / 2.0**63 * col("n")
    num_offsets = greatest(F.length("text") - config.excerpt_chars, lit(0)) + 1
    start = (col("draw") % num_offsets + 1).cast("int")
    excerpt = substring("text", start, config.excerpt_chars)
    rows = (
        join_skewed(labelled, language_counts, ["language"], "n")
        .filter(rank < quota)
        .select(rank.alias("rank"), "language", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("rank", "language", "excerpt")
        .take(config.sample_rows)
    )
    return [(row.language, row.excerpt) for row in rows]


def _descend(
    examples: Examples, config: TrainingConfig, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and output weights by SGD, one snippet per step, cycling through languages.

    Embeddings are zero-initialized, so subwords unseen in training favour no language.
    """
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    output = rng.standard_normal((config.dimensions, len(examples))).astype(np.float32)
    steps = config.steps_per_language * len(examples)
    for step in range(steps):
        language = step % len(examples)
        subwords = _hash_subwords(
            _sample_snippet(examples[language], rng), len(embeddings)
        )
        buckets, counts = np.unique(subwords, return_counts=True)
        freqs = (counts / len(subwords)).astype(np.float32)
        rows = embeddings.take(buckets, axis=0)
        mean = freqs @ rows
        error = _softmax(mean @ output)
        error[language] -= 1
        error *= config.learning_rate * (1 - step / steps)
        embeddings[buckets] = rows - np.outer(freqs, output @ error)
        output -= np.outer(mean, error)
    return embeddings, output


def _calibrate(
    model: LanguageModel, examples: Examples, rng: np.random.Generator
) -> LanguageModel:
    """Return the model with the logit scaling that minimizes log loss on held-out snippets.

    Targets are smoothed as in Platt scaling, so sharpness stays finite even if the sample has no
    misclassifications.
    """
    available_languages = [language for language, texts in enumerate(examples) if texts]
    labels = rng.choice(available_languages, _CALIBRATION_SNIPPETS)
    snippets = (_sample_snippet(examples[language], rng) for language in labels)
    logits, counts = map(np.array, zip(*map(model.logits, snippets)))
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / len(examples))
    targets[np.arange(len(labels)), labels] += 1 - smoothing

    def loss(candidate: LanguageModel) -> float:
        return -np.sum(
            targets * np.log(candidate.calibrated(logits, counts[:, None]) + 1e-300)
        )

    grid = product(np.geomspace(0.1, 10, 25), [0, *np.geomspace(4, 256, 7)])
    return min(
        (replace(model, sharpness=s, half_evidence=h) for s, h in grid), key=loss
    )


def _sample_snippet(
    texts: Sequence[np.ndarray], rng: np.random.Generator
) -> np.ndarray:
    """Sample a snippet from a random text, ranging in length from a word to a paragraph."""
    text_frac, length_frac, start_frac = rng.random(3)
    code_points, (min_len, max_len) = (
        texts[int(text_frac * len(texts))],
        _SNIPPET_LENGTH_RANGE,
    )
    length = min(int(min_len * (max_len / min_len) ** length_frac), len(code_points))
    start = int(start_frac * (len(code_points) - length + 1))
    return code_points[start : start + length]


def _to_code_points(text: str) -> np.ndarray:
    """Encode lowercased words as code points with one space around each; empty if no words."""
    code_points = np.frombuffer(
        f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32
    )
    is_letter = _letter_table().take(code_points)
    if not is_letter.any():
        return code_points[:0]
    keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    return np.where(is_letter, code_points, np.uint32(_WORD_SEPARATOR))[keep_mask]


@cache
def _letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _hash_subwords(code_points: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the hash bucket of each character 2- to 4-gram that starts in the first block."""
    hashes = code_points * _HASH_FACTOR
    ngram_hashes = []
    for offset in range(1, _MAX_SUBWORD_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_FACTOR
        ngram_hashes.append(hashes[:_LETTERS_PER_BLOCK])
    return np.concatenate(ngram_hashes) >> np.uint32(33 - num_buckets.bit_length())


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Compute softmax with an implicit "unknown language" class whose logit is always zero."""
    max_logit = logits.max(axis=-1, keepdims=True, initial=0)
    exp_logits = np.exp(logits - max_logit)
    return exp_logits / (exp_logits.sum(axis=-1, keepdims=True) + np.exp(-max_logit))
