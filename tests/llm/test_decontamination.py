"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import re
from random import Random

import pytest

from revtally.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    mark_contamination,
)
from revtally.sources.inputs import create_small_dataframe
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    collect_and_check_columns,
    make_corpus,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def make_benchmark(spark, items: list, **kwargs) -> Benchmark:
    items_df = with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id long, text string")
    )
    return Benchmark(items_df, **kwargs)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_decontaminate(rows: list, items: list, ngram_size: int) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for item_id, item_text in items:
            item_words = split_words(item_text)
            length = min(ngram_size, len(item_words))
            ngrams = {
                tuple(item_words[i : i + length])
                for i in range(len(item_words) - length + 1)
            } - {()}
            for i in range(len(words)):
                if tuple(words[i : i + length]) in ngrams:
                    hit_positions.update(range(i, i + length))
                    matched_item_ids.add("" if item_id is None else str(item_id))
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_item_ids),
                is_contaminated,
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("max_bytes", [2**20, 150])
def test_overlapping_ngrams_match_brute_force_with_single_or_multiple_scans(
    spark, max_bytes
):
    rng = Random(3)

    def random_text(max_words: int) -> str:
        words = rng.choices(["a", "A", "b", "É", "é", "7"], k=rng.randint(0, max_words))
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    rows = [(n, random_text(40)) for n in range(60)]
    items = [(n, random_text(9)) for n in range(25)]
    marked_df = mark_contamination(
        make_corpus(spark, rows),
        make_benchmark(spark, items, window_words=5, max_bytes=max_bytes),
    )
    assert to_sorted_tuples(
        collect_and_check_columns(marked_df), *COLUMNS
    ) == brute_force_decontaminate(rows, items, 5)


def test_edge_case_documents_and_items_match_brute_force(spark):
    items = [
        (1, None),
        (2, "?!"),
        (None, generate_text(902, 14)),
        (10, LONG_TEXT[-200:]),
        (3, "end"),
    ]
    items += [(9, generate_text(901, 20))] * 2
    marked_df = mark_contamination(
        make_corpus(spark, EDGE_CASE_DOCUMENTS), make_benchmark(spark, items)
    )
    assert to_sorted_tuples(
        collect_and_check_columns(marked_df), *COLUMNS
    ) == brute_force_decontaminate(EDGE_CASE_DOCUMENTS, items, 13)


def test_question_and_answer_spans_are_offsets_into_original_text(spark):
    item = ("q", "how größ is it", "Forty two")
    items_df = create_small_dataframe(spark, [item], "id string, q string, a string")
    text = "😀 é: HOW--größ is\nit? Well, forty-two!"
    marked_df = mark_contamination(
        make_corpus(spark, [(1, text)]), Benchmark(items_df, "id", ("q", "a"))
    )
    (row,) = collect_and_check_columns(marked_df)
    matched_texts = [text[span["start"] : span["end"]] for span in row["hit_spans"]]
    assert (matched_texts, row["item_ids"]) == (
        ["HOW--größ is\nit", "forty-two"],
        ["q"],
    )


def test_threshold_is_five_percent_and_ngrams_do_not_cross_documents(spark):
    rows = [
        (1, f"{generate_text(1, 38)} one two"),
        (2, f"{generate_text(1, 39)} one two"),
        (3, "one"),
        (4, "two"),
    ]
    docs_df = with_conflicting_columns(
        make_corpus(spark, rows).coalesce(1), "contaminated"
    )
    clean_rows = collect_and_check_columns(
        drop_contaminated(docs_df, make_benchmark(spark, [(1, "one two")]))
    )
    assert to_sorted_tuples(clean_rows, "doc_id", "contaminated") == [
        (2, "own"),
        (3, "own"),
        (4, "own"),
    ]


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        collect_and_check_columns(
            mark_contamination(
                make_corpus(spark, []), make_benchmark(spark, [(1, "a")])
            )
        )
        == []
    )
    marked_df = mark_contamination(
        make_corpus(spark, [(1, "a")]), make_benchmark(spark, [])
    )
    assert to_sorted_tuples(collect_and_check_columns(marked_df), *COLUMNS) == [
        (1, 1, 0, [], False)
    ]
