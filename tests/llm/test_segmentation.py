import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, element_at
from sentencepiece import SentencePieceProcessor

from revtally.llm.gumbel_search import sample_paths
from revtally.llm.lattice import Lattice
from revtally.llm.segmentation import decode_pieces, sample_segmentations
from revtally.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, PieceVocabulary
from revtally.sources.inputs import create_small_dataframe
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    collect_and_check_columns,
    make_corpus,
    generate_text,
)

ALPHA = 0.1


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary.load()


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], "piece_bpe_32k.model"))
    )


def enumerate_segmentations(
    processor, vocabulary, text: str
) -> dict[tuple[int, ...], float]:
    """Return every segmentation of the text with its probability, computed by brute force."""

    def enumerate_paths(suffix: str) -> list[tuple[int, ...]]:
        prefixes = (
            (processor.piece_to_id(suffix[:n]), n) for n in range(1, len(suffix) + 1)
        )
        in_vocab = [(piece, n) for piece, n in prefixes if piece != processor.unk_id()]
        return (
            [
                (piece, *tail)
                for piece, n in in_vocab
                for tail in enumerate_paths(suffix[n:])
            ]
            if suffix
            else [()]
        )

    paths = enumerate_paths(f" {text}".replace(" ", "▁"))
    weights = np.exp([ALPHA * vocabulary.log_probs[list(path)].sum() for path in paths])
    return dict(zip(paths, weights / weights.sum(), strict=True))


def drawn(vocabulary, texts: list[str], num_samples: int) -> list[list[tuple]]:
    lattice = Lattice(pa.array(texts, pa.string()), vocabulary, ALPHA)
    return [
        [(tuple(lattice.piece[edges].tolist()), *scores) for edges, *scores in paths]
        for paths in sample_paths(lattice, list(range(len(texts))), num_samples)
    ]


def test_oversampling_returns_each_segmentation_once(processor, vocabulary):
    expected = enumerate_segmentations(processor, vocabulary, "the  cat 7")
    (samples,) = drawn(vocabulary, ["the  cat 7"], len(expected) + 5)
    assert len(samples) == len(expected)
    assert {ids: math.exp(log_prob) for ids, log_prob, _ in samples} == pytest.approx(
        expected
    )
    assert {log_inclusion for *_, log_inclusion in samples} == {0}


def test_sample_frequencies_match_sampling_without_replacement(processor, vocabulary):
    probs = enumerate_segmentations(processor, vocabulary, "an it")
    num_trials = 20_000
    trials = drawn(vocabulary, ["an it"] * num_trials, 2)
    first_counts, second_counts = (
        Counter(samples[rank][0] for samples in trials) for rank in (0, 1)
    )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other_ids, p in probs.items() if other_ids != ids
        )
        assert first_counts[ids] / num_trials == pytest.approx(prob, abs=0.01)
        assert second_counts[ids] / num_trials == pytest.approx(
            second_draw_prob, abs=0.01
        )


def test_inclusion_probabilities_give_unbiased_estimates(processor, vocabulary):
    probs = enumerate_segmentations(processor, vocabulary, "rain on")
    num_trials = 5_000
    samples = [
        sample
        for trial in drawn(vocabulary, ["rain on"] * num_trials, 4)
        for sample in trial
    ]
    estimate = sum(
        len(ids) * math.exp(log_prob - log_inclusion)
        for ids, log_prob, log_inclusion in samples
    )
    mean_length = sum(len(ids) * prob for ids, prob in probs.items())
    assert estimate / num_trials == pytest.approx(mean_length, rel=0.03)


@given(st.lists(st.text(max_size=30) | st.text(" \nab工😀<s>"), min_size=1, max_size=5))
def test_samples_round_trip_through_sentencepiece_decoder(processor, vocabulary, texts):
    for text, samples in zip(texts, drawn(vocabulary, texts, 3), strict=True):
        assert len({ids for ids, *_ in samples}) == len(samples) > 0
        assert {processor.decode(list(ids)) for ids, *_ in samples} == {text}


def test_edge_cases_round_trip_and_are_independent_of_partitioning(spark, vocabulary):
    # No piece merges these characters, and whitespace-only text can only vary in how its two
    # leading spaces are split.
    unmergeable_text = "工😀" * 500
    expected_counts = {None: 1, "": 1, unmergeable_text: 1, " \t\r\n\v\f": 2}
    docs = make_corpus(spark, [*EDGE_CASE_DOCUMENTS, (1, unmergeable_text)])
    encoded_df = sample_segmentations(docs, vocabulary, samples=3)
    last_piece_ids = element_at("segmentations", -1)["piece_ids"]
    rows = collect_and_check_columns(
        encoded_df.withColumn("decoded", decode_pieces(last_piece_ids, vocabulary))
    )
    for row in rows:
        assert row["round_trip"] and row["decoded"] == (row["text"] or "")
        distinct_samples = {
            tuple(sample["piece_ids"]) for sample in row["segmentations"]
        }
        assert len(distinct_samples) == expected_counts.get(row["text"], 3)
    coalesced_rows = collect_and_check_columns(
        sample_segmentations(docs.coalesce(1), vocabulary, samples=3)
    )
    assert to_sorted_tuples(
        coalesced_rows, "doc_id", "segmentations"
    ) == to_sorted_tuples(rows, "doc_id", "segmentations")


def test_samples_are_determined_by_key_and_seed(spark, vocabulary):
    docs = make_corpus(
        spark, [(doc_id, generate_text(1, 200)) for doc_id in (1, 1, 2, None)]
    )
    runs = [
        collect_and_check_columns(sample_segmentations(docs, vocabulary, seed=seed))
        for seed in (0, 1)
    ]
    assert len({str(row["segmentations"]) for rows in runs for row in rows}) == 6


def test_decode_handles_null_special_and_invalid_ids(spark, processor, vocabulary):
    hello_ids = processor.encode("Hello")
    partial_utf8_id = processor.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, partial_utf8_id],
        [*hello_ids, None, 10**6],
    ]
    ids_df = create_small_dataframe(
        spark, [(value,) for value in id_lists], "ids array<int>"
    )
    decoded = [
        text
        for (text,) in ids_df.select(decode_pieces(col("ids"), vocabulary)).collect()
    ]
    assert decoded == [None, "", "Hello", "Hello\ufffd", "Hello ⁇  ⁇ "]


def test_empty_corpus_returns_no_rows(spark, vocabulary):
    assert (
        collect_and_check_columns(
            sample_segmentations(make_corpus(spark, []), vocabulary)
        )
        == []
    )
