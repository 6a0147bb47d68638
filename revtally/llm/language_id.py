"""Language identification with hyperdimensional profiles.

Each letter is assigned a random bipolar (+1/-1) vector. A trigram's vector is the element-wise
product of its letter vectors, each rotated according to its position. A text's profile is the sum
of its trigram vectors, and a language's prototype is the profile of all its training texts. The
predicted language is the one whose prototype has the highest cosine similarity. See Joshi, Halseth
and Kanerva, "Language Geometry Using Random Indexing" (2016).

Trigrams are weighted by the square root of their count, so a heavily repeated word can't dominate
the profile. Weights are integers, so sums are exact regardless of aggregation order.
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from revtally.llm.arrays import (
    GOLDEN_GAMMA,
    slice_batch,
    classify_characters,
    mix64,
    counts_to_offsets,
    chunk_texts,
    make_struct_array,
)
from revtally.llm.frames import (
    MIB,
    make_batched_udf,
    temp_column_name,
    quoted_col,
    text_of,
    with_struct_fields,
)

UNDETERMINED = "und"

# Prototypes are serialized with every task; this many take 16 MB at the default dimensions.
MAX_LANGUAGES = 1000

_SEPARATOR = 0
_NGRAM_SIZE = 3
_LETTER_BITS = 21
_WEIGHT_STEPS = 4
_TRIGRAM_BATCH_SIZE = 2048
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, expected_score double, n_trigrams long"
)

# Significance threshold for cosine similarity, in standard deviations of a random vector's score.
_SIGNIFICANT_DEVIATIONS = 10


@dataclass(frozen=True)
class VectorSpace:
    """Random letter vectors, derived from the seed so that any writing system is supported."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 64:
            raise ValueError("the dimensions must be a positive multiple of 64")

    def bundle(self, counts: np.ndarray, trigrams: np.ndarray) -> np.ndarray:
        """Build one profile per row of ``counts``, whose columns correspond to ``trigrams``."""
        weights = np.rint(_WEIGHT_STEPS * np.sqrt(counts))
        totals = weights.sum(1, keepdims=True)
        exact_dtype = np.float32 if totals.max() < 2**24 else np.float64
        return totals - 2.0 * (
            weights.astype(exact_dtype) @ self._bind(trigrams).astype(exact_dtype)
        )

    def letter_vectors(self, letters: np.ndarray) -> np.ndarray:
        """Return one row of packed bits per code point. A set bit represents -1."""
        keys = mix64(
            letters.astype(np.uint64) + mix64(np.array([self.seed], np.uint64))
        )
        steps = np.arange(1, self.dimensions // 64 + 1, dtype=np.uint64) * GOLDEN_GAMMA
        return mix64(keys[:, None] + steps).view(np.uint8)

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        bound = np.zeros((len(trigrams), self.dimensions // 8), np.uint8)
        for position in range(_NGRAM_SIZE):
            codes, letters = pd.factorize(
                (trigrams >> (_LETTER_BITS * position)) % 2**_LETTER_BITS
            )
            bound ^= np.roll(self.letter_vectors(letters), position, axis=1)[codes]
        return np.unpackbits(bound, axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: sorted languages, each with a unit-length prototype and a concentration.

    A language's concentration is ``sum(p ** 1.5)`` over its relative trigram frequencies ``p``,
    which is the mean cosine similarity of one trigram drawn from that language. A text's expected
    similarity is the concentration times the square root of its distinct trigram count, so it grows
    slowly for scripts with thousands of characters and quickly for alphabets.
    """

    space: VectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray
    concentrations: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the prediction columns that ``identify_languages`` adds."""
        return make_batched_udf(
            self._predict, _PREDICTION_SCHEMA, MIB // 2, max_rows=512
        )(text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        profiles = np.zeros((len(texts), self.space.dimensions))
        distinct_counts = np.zeros(len(texts), np.int64)
        for counts, trigrams in _build_count_matrices(texts, np.arange(len(texts))):
            profiles += self.space.bundle(counts, trigrams)
            distinct_counts += np.count_nonzero(counts, axis=1)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores, expected_scores = np.zeros((2, len(texts)))
        if self.languages:
            scorable_rows = np.flatnonzero(distinct_counts)
            cosines = np.round(
                _l2_normalize(profiles[scorable_rows]) @ self.prototypes.T, 9
            )
            predictions[scorable_rows] = np.array(self.languages, object)[
                cosines.argmax(1)
            ]
            scores[scorable_rows] = cosines.max(1).clip(0, 1)
            expected_scores[scorable_rows] = self.concentrations[
                cosines.argmax(1)
            ] * np.sqrt(distinct_counts[scorable_rows])
        return make_struct_array(
            lang_pred=pa.array(predictions, pa.string()),
            score=scores,
            expected_score=expected_scores.clip(0, 1),
            n_trigrams=distinct_counts,
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    space: VectorSpace = VectorSpace(),
) -> LanguageModel:
    """Fit on the full text of every labelled row that contains a letter, including duplicates."""
    labelled = docs.select(quoted_col(lang_col).cast("string"), text_of(text_col)).toDF(
        "lang", "text"
    )
    profile_width = space.dimensions + 2

    def build_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial profiles, each followed by the two sums needed for the concentration."""
        for batch in batches:
            for sub_batch in slice_batch(batch, MIB, _TRIGRAM_BATCH_SIZE):
                for lang, group in sub_batch.to_pandas().groupby("lang"):
                    counts = group["count"].to_numpy()
                    profile = space.bundle(counts[None], group["gram"].to_numpy())
                    profile = np.append(profile, [counts.sum(), (counts**1.5).sum()])
                    yield pa.record_batch({"lang": [lang], "profile": [profile]})

    sums = (
        labelled.where("lang IS NOT NULL")
        .mapInArrow(_count_trigrams_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .sortWithinPartitions("lang")
        .mapInArrow(build_partial_profiles, "lang string, profile array<double>")
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(MAX_LANGUAGES * profile_width + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if len(sums) > MAX_LANGUAGES * profile_width:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} distinct values")
    profiles = sums["value"].to_numpy().reshape(-1, profile_width)
    languages = tuple(sums["lang"].unique().to_pylist())
    concentrations = np.round(profiles[:, -1] / profiles[:, -2] ** 1.5, 9)
    return LanguageModel(
        space, languages, _l2_normalize(profiles[:, :-2]), concentrations
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its cosine ``score`` from 0 to 1, ``expected_score`` and ``n_trigrams``.

    ``expected_score`` estimates the score of a text in that language with the same number of
    distinct trigrams. Each prediction depends only on the row's text. Texts without letters get
    ``und`` with both scores 0, as do all texts if the model has no languages. Ties go to the
    language that sorts first.
    """
    return with_struct_fields(docs, model.predict(text_of(text_col)))


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    wanted: Collection[str] | None = None,
    min_share: float = 0.2,
    min_trigrams: int = 50,
) -> DataFrame:
    """Drop texts that are ``und``, are not in a ``wanted`` language, or score too low.

    A score is too low if it is below ``min_share`` of the expected score. This check is skipped for
    texts with fewer than ``min_trigrams`` distinct trigrams, and when even the expected score is
    indistinguishable from chance. ``wanted`` defaults to all of the model's languages. If the model
    has no languages and ``wanted`` is None, only texts without letters are dropped.
    """
    prediction_col = temp_column_name()
    prediction = col(prediction_col)
    languages = sorted(
        set(model.languages if wanted is None else wanted) - {UNDETERMINED}
    )
    significance_threshold = _SIGNIFICANT_DEVIATIONS / model.space.dimensions**0.5
    is_reliable = (prediction["n_trigrams"] >= min_trigrams) & (
        prediction["expected_score"] >= significance_threshold
    )
    is_low_score = is_reliable & (
        prediction["score"] < min_share * prediction["expected_score"]
    )
    should_keep = prediction["lang_pred"].isin(languages) & ~is_low_score
    if wanted is None and not model.languages:
        should_keep = prediction["n_trigrams"] > 0
    return (
        docs.withColumn(prediction_col, model.predict(text_of(text_col)))
        .where(should_keep)
        .drop(prediction_col)
    )


def _normalize_character(character: str) -> int:
    """Return a letter's lowercase code point, a combining mark's negated one, or ``_SEPARATOR``."""
    category = unicodedata.category(character)[0]
    return {"L": ord(character.lower()[0]), "M": -ord(character)}.get(
        category, _SEPARATOR
    )


def _collapse_separators_mask(letters: np.ndarray) -> np.ndarray:
    """Return a boolean mask that collapses each run of separators into one."""
    return np.append(True, (letters[1:] != _SEPARATOR) | (letters[:-1] != _SEPARATOR))


def _pack_trigrams(letters: np.ndarray) -> np.ndarray:
    """Pack each sliding window of three code points into one integer."""
    code_points = np.abs(letters)
    return (
        code_points[:-2] << 2 * _LETTER_BITS
        | code_points[1:-1] << _LETTER_BITS
        | code_points[2:]
    )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return packed trigrams and their row indices, skipping texts without letters."""
    letters, rows = classify_characters(texts, _normalize_character, padding=" ")
    starts = np.searchsorted(rows, np.arange(len(texts)))
    has_letter = np.maximum.reduceat(letters, starts) > 0
    keep_mask = _collapse_separators_mask(letters)
    keep_mask[starts] = True
    rows = rows[keep_mask]
    is_valid = (rows[:-2] == rows[2:]) & has_letter[rows[2:]]
    return _pack_trigrams(letters[keep_mask])[is_valid], rows[2:][is_valid]


def _count_trigrams_chunked(
    single_text: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chunked ``_build_count_matrices`` for one text; memory scales with its distinct trigrams."""
    letters = np.array([_SEPARATOR])
    has_letter = False
    chunk_counts = []
    for chunk in chain(chunk_texts(single_text), [pa.array([" "])]):
        letters = np.concatenate(
            [letters[-2:], classify_characters(chunk, _normalize_character)[0]]
        )
        letters = letters[_collapse_separators_mask(letters)]
        has_letter |= letters.max() > 0
        chunk_counts.append(pd.Series(_pack_trigrams(letters)).value_counts(sort=False))
    total_counts = pd.concat(chunk_counts).groupby(level=0).sum()
    for offset in range(0, len(total_counts) if has_letter else 0, _TRIGRAM_BATCH_SIZE):
        batch_counts = total_counts.iloc[offset : offset + _TRIGRAM_BATCH_SIZE]
        yield batch_counts.to_numpy()[None], batch_counts.index.to_numpy()


def _build_count_matrices(
    texts: pa.Array, group_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield group-by-trigram count matrices of bounded width, each with its column trigrams.

    ``group_ids`` assigns each text to a group. The ids must be contiguous and start at 0.
    """
    if len(texts) == 1:
        yield from _count_trigrams_chunked(texts)
        return
    trigrams, rows = _extract_trigrams(texts)
    num_groups = int(group_ids.max()) + 1
    codes, unique_trigrams = pd.factorize(trigrams, size_hint=2 * _TRIGRAM_BATCH_SIZE)
    batch_offsets = range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE)
    batch_ids = (codes // _TRIGRAM_BATCH_SIZE).astype(
        np.min_scalar_type(len(batch_offsets))
    )
    flat_indices = (codes * num_groups + group_ids[rows])[
        np.argsort(batch_ids, kind="stable")
    ]
    for offset, (start, end) in zip(
        batch_offsets, pairwise(counts_to_offsets(np.bincount(batch_ids))), strict=True
    ):
        batch_trigrams = unique_trigrams[offset : offset + _TRIGRAM_BATCH_SIZE]
        local_indices = flat_indices[start:end] - offset * num_groups
        yield np.bincount(
            local_indices, minlength=len(batch_trigrams) * num_groups
        ).reshape(len(batch_trigrams), -1).T, batch_trigrams


def _count_trigrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sub_batch in slice_batch(batch, MIB // 2, MAX_LANGUAGES):
            labels = sub_batch["lang"].dictionary_encode()
            for counts, trigrams in _build_count_matrices(
                sub_batch["text"], labels.indices.to_numpy()
            ):
                label_idx, trigram_idx = np.nonzero(counts)
                yield pa.record_batch(
                    [
                        labels.dictionary.take(label_idx),
                        trigrams[trigram_idx],
                        counts[label_idx, trigram_idx],
                    ],
                    names=["lang", "gram", "count"],
                )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
