from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64

from revtally.llm.arrays import TEXT_CHUNK_BYTES
from revtally.llm.gray_index import GrayForest, find_spanning_edges, with_gray_rank
from revtally.llm.simhash import SimHash, drop_near_duplicates, mark_near_duplicates
from revtally.sources.inputs import create_small_dataframe
from revtally.sources.workspace import scratch
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    collect_and_check_columns,
    make_corpus,
    id_order,
    sort_rows,
    generate_text,
)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = [
        xxh64(b" ".join(words[start : start + 4]), seed=42).intdigest()
        for start in starts
    ]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in bits))


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_clusters(
    fingerprints, max_distance: int
) -> dict[int, frozenset]:
    return find_connected_components(
        fingerprints,
        (
            p
            for p in combinations(fingerprints, 2)
            if hamming_distance(*p) <= max_distance
        ),
    )


@given(
    st.lists(
        st.lists(st.integers(-300, 300), min_size=1, max_size=40),
        min_size=1,
        max_size=4,
    )
)
def test_index_search_matches_brute_force_hamming_search(blocks):
    fingerprints = np.concatenate(blocks)
    block_ids = np.repeat(np.arange(len(blocks)), [len(block) for block in blocks])
    forest = GrayForest(fingerprints, np.bincount(block_ids))
    matches = [
        pair
        for chunk in forest.search(fingerprints, block_ids, 2)
        for pair in zip(*chunk)
    ]
    assert sorted(matches) == [
        (query_idx, candidate_idx)
        for query_idx, query in enumerate(fingerprints.tolist())
        for candidate_idx, candidate in enumerate(fingerprints.tolist())
        if block_ids[query_idx] == block_ids[candidate_idx]
        and hamming_distance(query, candidate) <= 2
    ]


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    fingerprints_df = spark.range(64).selectExpr("shiftleft(id, 58) AS fingerprint")
    ordered = [
        row.fingerprint
        for row in with_gray_rank(fingerprints_df).orderBy("rank").collect()
    ]
    assert ordered == [to_signed_int64((rank ^ rank >> 1) << 58) for rank in range(64)]


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(4, 4096), (4, 5), (12, 16), (0, 8)]
)
def test_spanning_edge_components_match_brute_force(spark, max_distance, block_size):
    rng, fingerprints = Random(block_size), set()
    for num_steps in (150, 40, 10, 10, 1):
        current = rng.getrandbits(64)
        for _ in range(num_steps):
            flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 1))
            current ^= sum(1 << bit for bit in flipped_bits)
            fingerprints.add(to_signed_int64(current))
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    with scratch(spark) as materialize:
        edges = find_spanning_edges(
            fingerprints_df, max_distance, block_size, materialize
        ).collect()
    assert all(node > parent for node, parent in edges)
    assert find_connected_components(
        fingerprints, edges
    ) == find_near_duplicate_clusters(fingerprints, max_distance)


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    hash_cols = SimHash().fingerprint(lit("Two\tWÖRDS ")), xxhash64(lit("two wÖrds"))
    actual, expected = spark.range(1).select(*hash_cols).first()
    assert actual == expected


def test_edge_cases_and_large_cluster_match_brute_force(spark):
    near_duplicates = [
        (n, f"{generate_text(7, 300)} {generate_text(n % 40, n % 9)}")
        for n in range(200)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *near_duplicates,
        (300, generate_text(7, 300).upper()),
        (301, generate_text(8, 300)),
    ]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = find_near_duplicate_clusters({value for _, value in fingerprints}, 4)
    expected = [
        (
            doc_id,
            value,
            min(
                (n for n, other in fingerprints if other in clusters[value]),
                key=id_order,
            ),
        )
        for doc_id, value in fingerprints
    ]
    marked_rows = collect_and_check_columns(
        mark_near_duplicates(make_corpus(spark, rows))
    )
    assert to_sorted_tuples(
        marked_rows, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)

    kept_rows = [row for row in marked_rows if row["kept"]]
    assert len(kept_rows) == len(set(clusters.values()))
    assert all(row["doc_id"] == row["component_id"] for row in kept_rows)
    deduplicated_rows = collect_and_check_columns(
        drop_near_duplicates(make_corpus(spark, rows))
    )
    assert to_sorted_tuples(deduplicated_rows, "doc_id", "text") == to_sorted_tuples(
        kept_rows, "doc_id", "text"
    )


def test_empty_corpus_returns_no_rows(spark):
    assert collect_and_check_columns(mark_near_duplicates(make_corpus(spark, []))) == []


def test_words_and_shingles_span_chunk_boundaries(spark):
    padding = "\n" * (TEXT_CHUNK_BYTES - 3)
    texts = [
        padding + padding.join(generate_text(num_words, num_words).split()) + padding
        for num_words in range(7)
    ]
    docs = make_corpus(spark, enumerate(texts))
    actual = docs.select("doc_id", SimHash().fingerprint(col("text"))).collect()
    assert dict(actual) == dict(enumerate(map(fingerprint, texts)))
