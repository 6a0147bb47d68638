from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from revtally.llm import window_index
from revtally.llm.rlz import ReferenceBlock
from revtally.llm.substring_dedup import remove_duplicate_passages
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    collect_and_check_columns,
    make_corpus,
    id_order,
    sort_rows,
    generate_text,
)

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c", b"dd"]), max_size=30)


def windows(words: list[bytes], size: int) -> list[tuple[bytes, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def brute_force_substring_dedup(rows: list, window_size: int) -> list[tuple]:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window, results = {}, []
    for doc_id, words in sorted(tokenized_docs, key=lambda row: id_order(row[0])):
        removed_positions = set()
        for start, window in enumerate(windows(words, window_size)):
            if (
                doc_id is not None
                and first_doc_by_window.setdefault(window, doc_id) < doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), kept_words))
    return sort_rows(results)


def collect_dedup_results(result_df) -> list[tuple]:
    rows = [
        row | {"words": row["kept_text"].encode().split()}
        for row in collect_and_check_columns(result_df)
    ]
    return to_sorted_tuples(rows, "doc_id", "n_words", "n_removed", "words")


@given(WORD_LISTS, WORD_LISTS, st.integers(1, 5))
def test_duplicate_spans_cover_exactly_the_shared_windows(
    reference, passage, window_size
):
    spans = ReferenceBlock(b" ".join(reference)).duplicate_spans(
        b" ".join(passage), window_size
    )
    reference_windows = set(windows(reference, window_size))
    starts = [
        start
        for start, window in enumerate(windows(passage, window_size))
        if window in reference_windows
    ]
    covered = {position for start, end in spans for position in range(start, end)}
    assert covered == {
        position for start in starts for position in range(start, start + window_size)
    }


def test_finds_duplicate_span_split_by_greedy_parse():
    # The factors are "x a b" and "c d", both shorter than the four-word window.
    assert ReferenceBlock(b"x a b y a b c d").duplicate_spans(b"x a b c d", 4) == [
        (1, 5)
    ]


@pytest.mark.parametrize(
    ("window_words", "block_windows", "fanout"), [(5, 1, 8192), (6, 7, 3)]
)
def test_overlapping_duplicates_match_brute_force(
    spark, monkeypatch, window_words, block_windows, fanout
):
    monkeypatch.setattr(window_index, "_MAX_FANOUT", fanout)
    rng = Random(window_words)
    doc_ids = rng.sample(range(100), 60)
    rows = [(n, " ".join(rng.choices("abcd", k=rng.randint(0, 60)))) for n in doc_ids]
    rows += [(doc_id, "a b " * 40) for doc_id in (300, 200)]
    rows.insert(0, (100, "a b " * 4))
    result_df = remove_duplicate_passages(
        make_corpus(spark, rows), window_words=window_words, block_windows=block_windows
    )
    assert collect_dedup_results(result_df) == brute_force_substring_dedup(
        rows, window_words
    )


def test_edge_cases_and_widely_shared_passage_match_brute_force(spark):
    shared_passage_rows = [
        (
            n,
            f"{generate_text(n, 5)} {generate_text(999, 13)} {generate_text(-n - 500, 5)}",
        )
        for n in range(1, 300)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *shared_passage_rows, (400, generate_text(999, 12))]
    assert collect_dedup_results(
        remove_duplicate_passages(make_corpus(spark, rows))
    ) == brute_force_substring_dedup(rows, 13)


def test_preserves_whitespace_and_reports_removed_word_spans(spark):
    rows = [(1, "p q r"), (2, " One\n\np  q\tr two.\nP q r p q r")]
    docs = make_corpus(spark, rows).withColumnsRenamed(
        {"doc_id": "n_words", "text": "body"}
    )
    result = collect_and_check_columns(
        remove_duplicate_passages(docs, "n_words", "body", window_words=3)
    )
    assert to_sorted_tuples(result, "kept_text", "n_words", "duplicate_spans") == [
        (" One\n\ntwo.\nP q r ", 11, [{"start": 1, "end": 4}, {"start": 8, "end": 11}]),
        ("p q r", 3, []),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_and_check_columns(remove_duplicate_passages(make_corpus(spark, [])))
        == []
    )
