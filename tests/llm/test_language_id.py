"""Tests for language identification, using synthetic languages of a few syllables each."""

import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest

from revtally.llm.arrays import TEXT_CHUNK_BYTES
from revtally.llm.language_id import (
    VectorSpace,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from revtally.sources.inputs import create_small_dataframe
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    collect_and_check_columns,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "ka": ("ka", "lo", "mi", "ner", "tus"),
    "zö": ("zö", "sch", "ung", "ei", "lo"),
    "ру": ("ру", "сло", "во", "да", "нет"),
}
LABELLED_TEXTS = [
    (lang, generate_text(n, 50, syllables))
    for lang, syllables in SYLLABLES.items()
    for n in range(10)
]


def fitted(spark, rows: list):
    labelled_df = create_small_dataframe(spark, rows, "lang string, text string")
    return fit_language_model(with_conflicting_columns(labelled_df))


@pytest.fixture(scope="module")
def model(spark):
    return fitted(
        spark,
        [*LABELLED_TEXTS, (None, "unlabelled"), ("digits", "123"), ("nothing", None)],
    )


def compute_reference_profile(space: VectorSpace, texts: list[str]) -> np.ndarray:
    """Bind and bundle bipolar vectors one trigram at a time. Word separators use code point 0."""
    normalized_texts = [
        re.sub(r"[\W\d_]+", "\0", f" {text.lower()} ") for text in texts
    ]
    counts = Counter(
        text[i : i + 3] for text in normalized_texts for i in range(len(text) - 2)
    )
    profile = np.zeros(space.dimensions)
    for trigram, count in counts.items():
        signs = 1.0 - 2 * np.unpackbits(
            space.letter_vectors(np.array([*map(ord, trigram)])), axis=1
        )
        profile += (
            round(4 * count**0.5)
            * np.roll(signs[0], 16)
            * np.roll(signs[1], 8)
            * signs[2]
        )
    return profile / np.linalg.norm(profile)


@pytest.mark.parametrize("noise_words", [0, 2000])
def test_score_is_cosine_similarity_of_trigram_profiles(spark, model, noise_words):
    text = "Kalo, MINER 12 tuska-kalo! " * 200 + generate_text(
        1, noise_words, ascii_lowercase
    )
    (row,) = collect_and_check_columns(
        identify_languages(make_corpus(spark, [(1, text)]), model)
    )
    prototype = compute_reference_profile(
        model.space, [text for lang, text in LABELLED_TEXTS if lang == "ka"]
    )
    assert row["lang_pred"] == "ka"
    assert row["score"] == pytest.approx(
        compute_reference_profile(model.space, [text]) @ prototype
    )


def test_trigrams_and_separators_span_chunk_boundaries(spark, model):
    separator = " 1" * TEXT_CHUNK_BYTES
    texts = [f"{separator[offset:]}kaруlo{separator}ner" for offset in range(9)] + [
        generate_text(1, 70_000)
    ]
    rows = collect_and_check_columns(
        identify_languages(make_corpus(spark, enumerate(texts)), model)
    )
    assert len(rows) == len(texts)
    for row in rows:
        similarities = model.prototypes @ compute_reference_profile(
            model.space, [row["text"]]
        )
        assert row["score"] == pytest.approx(similarities.max())
    (prototype,) = fitted(spark, [("ka", text) for text in texts]).prototypes
    assert prototype == pytest.approx(compute_reference_profile(model.space, texts))


def test_identifies_language_of_short_unseen_texts(spark, model):
    lang_by_text = {
        generate_text(n, 4, syllables): lang
        for lang, syllables in SYLLABLES.items()
        for n in range(100, 130)
    }
    rows = collect_and_check_columns(
        identify_languages(make_corpus(spark, enumerate(lang_by_text)), model)
    )
    assert model.languages == tuple(SYLLABLES)
    assert {row["text"]: row["lang_pred"] for row in rows} == lang_by_text


def test_edge_case_predictions_are_independent_of_partitioning(spark, model):
    docs_df = make_corpus(spark, [*EDGE_CASE_DOCUMENTS, (1, "12 + 3 = 15 \u0301 😀")])
    partitioned_rows, coalesced_rows = (
        collect_and_check_columns(identify_languages(df, model))
        for df in (docs_df, docs_df.coalesce(1))
    )
    columns = ("doc_id", "lang_pred", "score")
    assert to_sorted_tuples(partitioned_rows, *columns) == to_sorted_tuples(
        coalesced_rows, *columns
    )
    assert all(0 <= row["score"] <= 1 for row in partitioned_rows)
    undetermined_rows = [row for row in partitioned_rows if row["lang_pred"] == "und"]
    assert to_sorted_tuples(undetermined_rows, "doc_id", "score") == [
        (n, 0) for n in (1, 901, 902, 903, None)
    ]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fitted(spark, [("b", "same"), ("a", "same")])
    (row,) = collect_and_check_columns(
        identify_languages(make_corpus(spark, [(1, "same")]), tied_model)
    )
    assert (row["lang_pred"], row["score"]) == ("a", 1)


def test_keeps_only_identified_and_requested_languages(spark, model):
    unknown_language_text = generate_text(1, 200, "αβγδεζηθ")
    rows = [
        (1, "Kalo."),
        (2, generate_text(1, 90, SYLLABLES["zö"])),
        (3, unknown_language_text),
        (4, "404"),
        (5, None),
    ]
    docs_df = with_conflicting_columns(make_corpus(spark, rows), "score")
    identified_rows = collect_and_check_columns(drop_unidentified(docs_df, model))
    assert to_sorted_tuples(identified_rows, "doc_id", "score") == [
        (1, "own"),
        (2, "own"),
    ]
    assert to_sorted_tuples(
        collect_and_check_columns(drop_unidentified(docs_df, model, wanted={"zö"})),
        "doc_id",
    ) == [(2,)]


def test_model_without_labels_drops_only_texts_without_letters(spark):
    empty_model = fitted(spark, [(None, "kalo")])
    docs_df = make_corpus(spark, [(1, "kalo"), (2, "404"), (3, None)])
    assert to_sorted_tuples(
        collect_and_check_columns(drop_unidentified(docs_df, empty_model)), "doc_id"
    ) == [(1,)]
    assert (
        collect_and_check_columns(
            drop_unidentified(docs_df, empty_model, wanted={"ka"})
        )
        == []
    )


def test_drops_long_noise_in_known_alphabet_but_keeps_noisy_text(spark, model):
    noise = generate_text(1, 3000, ascii_lowercase)
    rows = [(1, noise), (2, f"{generate_text(2, 200)} {noise[:1000]}")]
    assert to_sorted_tuples(
        collect_and_check_columns(drop_unidentified(make_corpus(spark, rows), model)),
        "doc_id",
    ) == [(2,)]


def test_keeps_texts_with_large_character_set_despite_low_scores(spark):
    ideographs = [chr(0x4E00 + n) for n in range(300)]
    model = fitted(
        spark,
        [
            *LABELLED_TEXTS,
            *(("字", generate_text(n, 2000, ideographs)) for n in range(40)),
        ],
    )
    docs_df = make_corpus(
        spark, [(n, generate_text(n, 40, ideographs)) for n in range(100, 120)]
    )
    identified_rows = [
        row
        for row in collect_and_check_columns(identify_languages(docs_df, model))
        if row["lang_pred"] == "字"
    ]
    assert identified_rows and all(
        row["n_trigrams"] > 100 and row["score"] < 0.1 for row in identified_rows
    )
    assert to_sorted_tuples(
        collect_and_check_columns(drop_unidentified(docs_df, model)), "doc_id"
    ) == to_sorted_tuples(identified_rows, "doc_id")


def test_expected_score_is_derived_from_trigram_frequencies(spark):
    # With four equally frequent trigrams, cosine similarity is 1/2 for one and 1 for all four.
    model = fitted(spark, [("x", "abcd")])
    rows = collect_and_check_columns(
        identify_languages(make_corpus(spark, enumerate(["a", "abcd", None])), model)
    )
    assert to_sorted_tuples(rows, "doc_id", "expected_score") == [
        (0, 0.5),
        (1, 1.0),
        (2, 0.0),
    ]


def test_handles_empty_corpus_and_empty_training_set(spark, model):
    assert (
        collect_and_check_columns(identify_languages(make_corpus(spark, []), model))
        == []
    )
    result_df = identify_languages(make_corpus(spark, [(1, "kalo")]), fitted(spark, []))
    assert to_sorted_tuples(
        collect_and_check_columns(result_df), "lang_pred", "score"
    ) == [("und", 0)]
