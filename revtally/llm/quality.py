"""Document quality classifier using regularized quadratic discriminant analysis of text statistics.

Good and poor documents are each modeled as a Gaussian. Good documents cluster tightly while poor
ones deviate in many directions, which a linear decision boundary cannot capture. See Friedman,
"Regularized Discriminant Analysis" (1989).
"""

import math
import unicodedata
from dataclasses import dataclass
from enum import IntEnum
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from revtally.llm.arrays import (
    TokenizedBatch,
    classify_characters,
    enumerate_runs,
    is_run_start,
    chunk_texts,
)
from revtally.llm.frames import make_batched_udf, quoted_col, text_of

STATISTIC_NAMES = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "reused_words",
    "stuttered_words",
    "commonest_word",
)

# Pseudo-count of words added to ratio denominators, so short texts don't produce extreme ratios.
_PRIOR_WORDS = 20
_PRIOR_WORD_LENGTH = 5
_MIN_VARIANCE = 1e-6
_PROSE_PUNCTUATION = ".,;:?'\"()-"
_ROW_BITS = 16


class _CharClass(IntEnum):
    LETTER = 0
    CAPITAL = 1
    DIGIT = 2
    PUNCTUATION = 3
    SYMBOL = 4
    SPACE = 5
    LINE_BREAK = 6


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian weighted by its class prior. The Cholesky factor is computed once, at fit time."""

    mean: np.ndarray
    cholesky: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Self:
        """Build a density by factorizing the covariance, which must be positive definite."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(mean, cholesky, math.log(prior) - np.log(cholesky.diagonal()).sum())

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant.

        Mahalanobis distances are computed by forward substitution.
        """
        whitened = (features - self.mean).T.copy()
        for axis, column in enumerate(self.cholesky.T):
            whitened[axis] /= column[axis]
            whitened[axis + 1 :] -= column[axis + 1 :, None] * whitened[axis]
        return self.log_scale - sum(whitened**2) / 2


@dataclass(frozen=True)
class QualityModel:
    """Class densities for label 0 (poor) and label 1 (good)."""

    poor: ClassDensity
    good: ClassDensity

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1, given the output of ``compute_document_statistics``."""
        return make_batched_udf(self._score, "double")(statistics)

    def _score(self, statistics: pa.Array) -> pa.Array:
        features = statistics.flatten().to_numpy().reshape(len(statistics), -1)
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def compute_document_statistics(text: Column) -> Column:
    """Compute the ``STATISTIC_NAMES`` features over the full text.

    Sizes are log-transformed, and ratios use the arcsine square root transform.
    """
    return make_batched_udf(
        _compute_batch_statistics, "array<double>", max_rows=2**_ROW_BITS
    )(text)


def fit_quality_model(
    examples: DataFrame,
    statistics_col: str = "statistics",
    label_col: str = "quality",
    pooling: float = 0.02,
    shrinkage: float = 0.02,
) -> QualityModel:
    """Fit on all rows with non-null statistics and a label of 0 or 1, without deduplicating.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards its
    diagonal of pooled variances by ``shrinkage``. A class with no examples falls back to the other
    class's Gaussian, so every text scores the smoothed fraction of good examples, or 0.5 if there
    are no examples at all.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling lies in [0, 1] and shrinkage in (0, 1]")
    counts, means, covariances = _compute_class_moments(
        examples, statistics_col, label_col
    )
    class_weights = counts / max(counts.sum(), 1)
    pooled = np.tensordot(class_weights, covariances, 1)
    means[counts == 0], covariances[counts == 0] = class_weights @ means, pooled
    variances = np.diag(np.maximum(pooled.diagonal(), _MIN_VARIANCE))
    covariances = (1 - pooling) * covariances + pooling * pooled
    covariances = (1 - shrinkage) * covariances + shrinkage * variances
    priors = (counts + 1) / (counts.sum() + 2)
    return QualityModel(*map(ClassDensity.of, means, covariances, priors))


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` in [0, 1] based only on each row's text. Empty texts are scored too."""
    return docs.withColumn(
        "score", model.score(compute_document_statistics(text_of(text_col)))
    )


def _compute_class_moments(
    examples: DataFrame, statistics_col: str, label_col: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each label's count, mean and covariance in one aggregation, collecting two rows."""
    num_features = len(STATISTIC_NAMES)
    index_pairs = list(combinations_with_replacement(range(num_features), 2))
    mean_sql = ", ".join(f"avg(x[{axis}])" for axis in range(num_features))
    covariance_sql = ", ".join(
        f"covar_pop(x[{row}], x[{column}])" for row, column in index_pairs
    )
    class_moments = (
        examples.select(
            quoted_col(statistics_col).alias("x"), quoted_col(label_col).alias("label")
        )
        .filter("x IS NOT NULL AND label IN (0, 1)")
        .groupBy(col("label").cast("int"))
        .agg(
            F.count("*"),
            expr(f"array({mean_sql}) AS mean"),
            expr(f"array({covariance_sql}) AS cov"),
        )
    )
    counts = np.zeros(2)
    means = np.zeros((2, num_features))
    covariances = np.zeros((2, num_features, num_features))
    rows, columns = np.transpose(index_pairs)
    for label, count, class_mean, upper_triangle in class_moments.collect():
        counts[label], means[label] = count, class_mean
        covariances[label, rows, columns] = covariances[label, columns, rows] = (
            upper_triangle
        )
    return counts, means, covariances


def _classify_character(character: str) -> _CharClass:
    if character.isspace():
        return _CharClass.LINE_BREAK if character == "\n" else _CharClass.SPACE
    category = unicodedata.category(character)[0]
    if category in "LM":
        return _CharClass.CAPITAL if character.isupper() else _CharClass.LETTER
    if character in _PROSE_PUNCTUATION or category == "P" and not character.isascii():
        return _CharClass.PUNCTUATION
    return _CharClass.DIGIT if category == "N" else _CharClass.SYMBOL


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    """Return a count matrix with one row per character class and one column per text."""
    counts = np.zeros(len(texts) * len(_CharClass), np.int64)
    for chunk in chunk_texts(texts):
        char_classes, rows = classify_characters(chunk, _classify_character)
        counts += np.bincount(
            rows * len(_CharClass) + char_classes, minlength=len(counts)
        )
    return counts.reshape(len(texts), -1).T


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    char_counts = _count_char_classes(texts)
    words = TokenizedBatch.of(texts)
    distinct_counts, consecutive_repeats, top_word_counts = _compute_repetition_stats(
        words
    )
    smoothed_words = words.counts + _PRIOR_WORDS
    smoothed_chars = (
        char_counts[: _CharClass.SPACE].sum(0) + _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    )
    ratios = {
        "capitals": char_counts[_CharClass.CAPITAL] / smoothed_chars,
        "digits": char_counts[_CharClass.DIGIT] / smoothed_chars,
        "punctuation": char_counts[_CharClass.PUNCTUATION] / smoothed_chars,
        "symbols": char_counts[_CharClass.SYMBOL] / smoothed_chars,
        "line_breaks": char_counts[_CharClass.LINE_BREAK]
        / (char_counts[_CharClass.LINE_BREAK] + smoothed_words),
        "reused_words": (words.counts - distinct_counts) / smoothed_words,
        "stuttered_words": consecutive_repeats / smoothed_words,
        "commonest_word": top_word_counts / smoothed_words,
    }
    features = {name: np.arcsin(np.sqrt(ratio)) for name, ratio in ratios.items()}
    features |= {
        "words": np.log(smoothed_words),
        "word_length": np.log(smoothed_chars / smoothed_words),
    }
    matrix = np.stack([features[name] for name in STATISTIC_NAMES], 1)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(STATISTIC_NAMES), matrix.ravel()
    )


def _compute_repetition_stats(
    words: TokenizedBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's distinct words, consecutive repeats and uses of its most frequent word."""
    num_texts = len(words.counts)
    rows = enumerate_runs(words.counts)[0]
    keys = rows.astype(np.uint64) << (64 - _ROW_BITS) | words.hashes() >> _ROW_BITS
    consecutive_repeats = np.bincount(rows[~is_run_start(keys)], minlength=num_texts)
    run_starts = np.flatnonzero(is_run_start(np.sort(keys)))
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(
        top_word_counts, rows[run_starts], np.diff(run_starts, append=len(keys))
    )
    return (
        np.bincount(rows[run_starts], minlength=num_texts),
        consecutive_repeats,
        top_word_counts,
    )
