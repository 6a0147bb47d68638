"""Benchmark decontamination using an Aho-Corasick automaton.

Texts are normalized byte by byte: A to Z are lowercased, and non-alphanumeric ASCII characters
become word separators. Offsets therefore remain valid in the original text.

The automaton consumes one symbol per word, taken from a few bits of the word's hash. This makes it
several times smaller and faster than a character-level automaton. Each candidate match is verified
against the actual words to rule out hash collisions.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from revtally.llm.arrays import (
    TokenizedBatch,
    enumerate_runs,
    merge_spans,
    counts_to_offsets,
    make_struct_array,
)
from revtally.llm.frames import (
    MIB,
    make_batched_udf,
    apply_in_passes,
    temp_column_name,
    quoted_col,
    text_of,
    with_struct_fields,
)

_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_SYMBOL_BITS = 6
_SPAN_FIELDS = ("start", "end", "start_word", "end_word")
_SPANS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))
_MATCHES_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>, "
    "hit_spans: array<struct<start: long, end: long, start_word: long, end_word: long>>>"
)


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items and the settings used to detect contamination.

    Each column in ``text_cols``, such as a question or its answer, is matched independently. Texts
    are split into n-grams of ``window_words`` words. A shorter text forms a single n-gram, and a
    text without words has none. Rows with the same id form one item, and a null id is treated as
    the empty string.

    The automaton uses about 150 bytes of memory per byte of benchmark. A benchmark larger than
    ``max_bytes`` is sharded and the corpus is scanned once per shard, which gives the same result.
    """

    items: DataFrame
    id_col: str = "item_id"
    text_cols: Sequence[str] = ("text",)
    window_words: int = 13
    min_hit_percent: int = 5
    max_bytes: int = 2 * MIB


def mark_contamination(
    docs: DataFrame, benchmark: Benchmark, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``hit_spans`` and ``contaminated`` to every row.

    A word is a hit if it is part of a matching benchmark n-gram. A text is contaminated if it has
    hits and they cover at least ``min_hit_percent`` of its words, so a text without words is never
    contaminated. ``item_ids`` are sorted as strings. Spans are zero-based and end-exclusive, given
    as both character offsets in the original text and word offsets. Each row, including duplicates,
    is evaluated independently on its text.
    """
    scanned_df, matches_col = _scan(docs, benchmark, text_col)
    matches = col(matches_col)
    matches = matches.withField("contaminated", _is_contaminated(matches, benchmark))
    return with_struct_fields(scanned_df, matches).drop(matches_col)


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, text_col: str = "text"
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag as contaminated."""
    scanned_df, matches_col = _scan(docs, benchmark, text_col)
    return scanned_df.filter(~_is_contaminated(col(matches_col), benchmark)).drop(
        matches_col
    )


def _is_contaminated(matches: Column, benchmark: Benchmark) -> Column:
    n_hit = matches["n_hit"]
    n_words = matches["n_words"]
    return (n_hit > 0) & (100 * n_hit >= benchmark.min_hit_percent * n_words)


def _scan(
    docs: DataFrame, benchmark: Benchmark, text_col: str
) -> tuple[DataFrame, str]:
    """Add a temporary struct column of benchmark matches; return the DataFrame and column name."""
    texts = explode(array(*map(text_of, benchmark.text_cols))).alias("text")
    item_id = coalesce(quoted_col(benchmark.id_col).cast("string"), lit("")).alias(
        "item_id"
    )
    items = benchmark.items.select(item_id, texts).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("item_id") + octet_length("text"))).first()[0] or 0
    )
    num_shards = total_bytes // benchmark.max_bytes + 1
    matches_col = temp_column_name()

    def match_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        matcher = df.sparkSession.sparkContext.broadcast(
            _build_automaton(shard_items, benchmark.window_words)
        )
        find_matches_udf = make_batched_udf(
            partial(_find_matches, matcher), _MATCHES_SCHEMA
        )
        return df.withColumn(
            matches_col, find_matches_udf(text_of(text_col), matches_col)
        )

    return (
        apply_in_passes(
            docs.withColumn(matches_col, lit(None).cast(_MATCHES_SCHEMA)),
            num_shards,
            match_shard,
        ),
        matches_col,
    )


def _symbols(words: TokenizedBatch) -> str:
    return (
        ((words.hashes() >> (64 - _SYMBOL_BITS)) + 1)
        .astype(np.uint8)
        .tobytes()
        .decode()
    )


def _get_span_text(words: TokenizedBatch, start: int, end: int) -> bytes:
    return b" ".join(words.passage(start, end).split())


def _build_automaton(
    items: pa.Table, window_words: int
) -> tuple[ahocorasick.Automaton, dict[bytes, set[str]]]:
    """Build an automaton that yields match lengths, and an index from n-gram to item ids."""
    automaton = ahocorasick.Automaton()
    ids_by_ngram = defaultdict(set)
    words = TokenizedBatch.of(items["text"].combine_chunks(), _NORMALISATION_TABLE)
    symbols = _symbols(words)
    for item_id, first_word, n_words in zip(
        items["item_id"].to_pylist(), words.first, words.counts
    ):
        length = int(min(window_words, n_words))
        for start in (
            range(first_word, first_word + n_words - length + 1) if length else ()
        ):
            automaton.add_word(symbols[start : start + length], length)
            ids_by_ngram[_get_span_text(words, start, start + length)].add(item_id)
    automaton.make_automaton()
    return automaton, dict(ids_by_ngram)


def _find_matches(matcher: Broadcast, texts: pa.Array, earlier: pa.Array) -> pa.Array:
    """Find benchmark matches in the texts and merge them with the results of earlier passes."""
    automaton, ids_by_ngram = matcher.value
    words = TokenizedBatch.of(texts, _NORMALISATION_TABLE)
    word_to_row, _ = enumerate_runs(words.counts)
    earlier = [
        matches or {"item_ids": (), "hit_spans": ()} for matches in earlier.to_pylist()
    ]
    item_ids = [set(matches["item_ids"]) for matches in earlier]
    hits = [
        [(s["start_word"], s["end_word"]) for s in matches["hit_spans"]]
        for matches in earlier
    ]
    for last_word, length in automaton.iter(_symbols(words)) if ids_by_ngram else ():
        row, start, end = word_to_row[last_word], last_word + 1 - length, last_word + 1
        first_word = int(words.first[row])
        if start >= first_word and (
            matched_ids := ids_by_ngram.get(_get_span_text(words, start, end))
        ):
            item_ids[row] |= matched_ids
            hits[row].append((start - first_word, end - first_word))
    hits = [merge_spans(spans) for spans in hits]
    return make_struct_array(
        n_words=words.counts,
        n_hit=pa.array(
            [sum(end - start for start, end in spans) for spans in hits], pa.int64()
        ),
        item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        hit_spans=pa.array(
            [_add_char_offsets(words, row, spans) for row, spans in enumerate(hits)],
            _SPANS_TYPE,
        ),
    )


def _add_char_offsets(
    words: TokenizedBatch, row: int, spans: list[tuple[int, int]]
) -> list[tuple[int, ...]]:
    """Prefix each word span with its character offsets in the original text."""
    if not spans:
        return []
    text_start = words.text_starts[row]
    first_word = words.first[row]
    is_char_start = words.data[text_start : words.text_starts[row + 1]] & 0xC0 != 0x80
    char_offsets = counts_to_offsets(is_char_start)
    return [
        (
            char_offsets[words.starts[first_word + start] - text_start],
            char_offsets[words.ends[first_word + end - 1] - text_start],
            start,
            end,
        )
        for start, end in spans
    ]
