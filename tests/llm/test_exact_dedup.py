import re
from collections import defaultdict
from random import Random

from pyspark.sql.functions import lit

from revtally.llm.exact_dedup import (
    PolynomialHash,
    drop_exact_duplicates,
    compute_fingerprints,
    mark_exact_duplicates,
)
from revtally.llm.frames import build_keyed_texts
from revtally.sources.inputs import create_small_dataframe
from tests.building import format_sorted_rows
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    collect_and_check_columns,
    make_corpus,
    id_order,
    sort_rows,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_exact_dedup(rows: list) -> list[tuple]:
    groups, results = defaultdict(list), []
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), id_order(row[0]))
    ):
        groups[re.sub(r"[ \t-\r]", "", text or "")].append(doc_id)
    for ids in groups.values():
        results += [
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        ]
    return sort_rows(results)


def test_edge_cases_ties_and_large_group_match_brute_force(spark):
    duplicates = [(n, "same" + " " * (n % 3) + "text") for n in range(500)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *duplicates,
        (600, LONG_TEXT.replace(" ", "\r\n")),
        (601, "Same text"),
    ]
    assert to_sorted_tuples(
        collect_and_check_columns(mark_exact_duplicates(make_corpus(spark, rows))),
        *COLUMNS
    ) == brute_force_exact_dedup(rows)


def test_combined_chunk_hashes_equal_full_text_hash(spark):
    text = "größer als\nein Stück"
    default_hash = PolynomialHash()
    data = "".join(text.split()).encode()
    expected = (
        sum(byte * default_hash.base**i for i, byte in enumerate(data))
        % default_hash.modulus
    )
    texts_df = build_keyed_texts(make_corpus(spark, [(1, text)] * 2), "doc_id", "text")
    for polynomial in (default_hash, PolynomialHash(chunk_bytes=3)):
        (row,) = compute_fingerprints(texts_df, polynomial).collect()
        assert (*row.fingerprint, row.repeats) == (len(data), expected, 2)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rng = Random(1)
    rows = [
        (n, rng.choice(["aa bb", "aabb", "abab", "bbaa", "a ba b"])) for n in range(30)
    ]
    byte_sum_hash = PolynomialHash(base=1, chunk_bytes=2)
    marked_df = mark_exact_duplicates(
        make_corpus(spark, rows), polynomial=byte_sum_hash
    )
    assert to_sorted_tuples(
        collect_and_check_columns(marked_df), *COLUMNS
    ) == brute_force_exact_dedup(rows)


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_input_columns(spark):
    rows = [
        ("b", "x y", "late"),
        ("b", "x y", "early"),
        ("a", "xy", "short"),
        ("c", "z", "alone"),
    ]
    docs_df = create_small_dataframe(
        spark, rows, "name string, body string, kept string"
    )
    result_df = drop_exact_duplicates(
        docs_df.withColumn("keep_id", lit(0)), "name", "body"
    )
    assert format_sorted_rows(result_df) == ["b x y early 0", "c z alone 0"]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_and_check_columns(mark_exact_duplicates(make_corpus(spark, []))) == []
    )
