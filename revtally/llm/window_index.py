"""An index of word windows (n-grams), used to find the earlier blocks to match each block against.

Windows are bucketed by hash, and each occurrence in a later document is linked to the first block
that contains it. There are as many windows as words, so they are shuffled as packed arrays rather
than as rows. Each stage resolves duplicates locally before the shuffle, which limits skew: a batch
emits a hot window for only one document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from revtally.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedBatch,
    slice_batch,
    enumerate_runs,
    mix64,
    counts_to_offsets,
    is_run_start,
)
from revtally.llm.frames import MIB

# Amount of text whose windows are sorted at a time, both before and after a shuffle.
_MAX_SORT_BYTES = 6 * MIB

# Maximum number of packed rows per batch, so that each row still holds many windows.
_MAX_FANOUT = 8192

_LINK_COLUMNS = ("doc", "block", "source_doc", "source_block")
_PACKED_SCHEMA = "bucket int, hash binary, doc binary, block binary, links binary"


class _Windows(NamedTuple):
    """Window occurrences, stored as parallel arrays of 64-bit integers."""

    hash: np.ndarray
    doc: np.ndarray
    block: np.ndarray

    def take(self, places: np.ndarray) -> Self:
        return self._make(column[places] for column in self)

    def resolve(self) -> tuple[np.ndarray, Self]:
        """Link the blocks of later documents to the first block that contains the same window.

        Returns the distinct links and the unresolved occurrences, which may still match an
        earlier document in another batch: one per block of each window's first document.
        """
        order = np.argsort(self.hash)
        is_first = is_run_start(self.hash[order])
        duplicate_indices = order[~(is_first & np.roll(is_first, -1))]
        duplicate_indices = duplicate_indices[
            np.lexsort(self.take(duplicate_indices)[::-1])
        ]
        duplicates = self.take(duplicate_indices)
        is_first = is_run_start(duplicates.hash)
        sources = duplicates.take(np.flatnonzero(is_first)[np.cumsum(is_first) - 1])
        is_later = duplicates.doc > sources.doc
        links = np.stack(
            [duplicates.doc, duplicates.block, sources.doc, sources.block], 1
        )[is_later]
        is_unresolved = np.ones(len(order), bool)
        is_unresolved[duplicate_indices[is_later | ~is_run_start(*duplicates)]] = False
        return _deduplicate_rows(links), self.take(np.flatnonzero(is_unresolved))


@dataclass(frozen=True)
class BlockLayout:
    """Window and block sizes. Block ``n`` of a text starts at window ``n * block_windows``."""

    window_words: int
    block_windows: int

    def windows(self, doc_ids: np.ndarray, texts: pa.Array) -> _Windows:
        """Return the hash, document id and block index of every window in the texts."""
        words = TokenizedBatch.of(texts)
        word_hashes = words.hashes()
        hashes = np.zeros(max(len(word_hashes) - self.window_words + 1, 0), np.uint64)
        for shift in range(self.window_words):
            hashes *= GOLDEN_GAMMA
            hashes += word_hashes[shift : shift + len(hashes)]
        text_idx, window_idx = enumerate_runs(self._window_counts(words))
        hashes = hashes[words.first[text_idx] + window_idx].view(np.int64)
        return _Windows(hashes, doc_ids[text_idx], window_idx // self.block_windows)

    def blocks(self, texts: pa.Array) -> pa.Array:
        """Split each text into a list of blocks, empty if the text is shorter than a window."""
        words = TokenizedBatch.of(texts)
        block_counts = -(-self._window_counts(words) // self.block_windows)
        text_idx, block_idx = enumerate_runs(block_counts)
        starts = words.first[text_idx] + block_idx * self.block_windows
        block_words = self.block_windows + self.window_words - 1
        ends = np.minimum(starts + block_words, words.first[text_idx + 1])
        passages = pa.array(
            map(words.passage, starts.tolist(), ends.tolist()), pa.binary()
        )
        return pa.ListArray.from_arrays(counts_to_offsets(block_counts), passages)

    def _window_counts(self, words: TokenizedBatch) -> np.ndarray:
        return np.maximum(words.counts - self.window_words + 1, 0)


def find_block_links(texts: DataFrame, layout: BlockLayout) -> DataFrame:
    """Find distinct ``doc, block, source_doc, source_block`` links from ``doc`` and ``text``.

    Together, a block's sources contain all of its windows that occur in any earlier document. The
    bucket count scales with corpus size. If it exceeds ``_MAX_FANOUT``, windows are first shuffled
    into coarse buckets, each split into normal-sized sub-buckets by the ``lane`` column.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_buckets = max(2 * num_partitions, total_bytes // _MAX_SORT_BYTES + 1)
    coarse_buckets = min(target_buckets, _MAX_FANOUT)
    sub_buckets = -(-target_buckets // _MAX_FANOUT)
    buckets = coarse_buckets * sub_buckets
    packed = texts.select("doc", "text").mapInArrow(
        partial(_index_windows, layout, coarse_buckets), _PACKED_SCHEMA
    )
    if sub_buckets > 1:
        sub_bucketed = packed.withColumn(
            "lane", pmod(xxhash64("hash", "doc"), lit(sub_buckets))
        )
        packed = sub_bucketed.groupBy("bucket", "lane").applyInArrow(
            lambda group: pa.table(
                _pack_unresolved_windows(*_resolve_packed_windows(group), buckets)
            ),
            _PACKED_SCHEMA,
        )
    # Each bucket holding one of a link's windows emits that link, so regroup by document to dedupe.
    return (
        packed.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda group: _bucket_links_by_document(group, buckets),
            "bucket int, links binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            _deduplicate_links, ", ".join(f"{name} long" for name in _LINK_COLUMNS)
        )
    )


def _index_windows(
    layout: BlockLayout, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_batch(batch, _MAX_SORT_BYTES, len(batch)):
            windows = layout.windows(chunk["doc"].to_numpy(), chunk["text"])
            if len(windows.hash):
                yield _pack_unresolved_windows(*windows.resolve(), buckets)


def _pack_unresolved_windows(
    links: np.ndarray, windows: _Windows, buckets: int
) -> pa.RecordBatch:
    """Pack unresolved windows by bucket, spreading the links found so far evenly over the rows."""
    packed = _pack_by_bucket(windows.hash, buckets, **windows._asdict())
    link_offsets = np.arange(len(packed) + 1) * len(links) // len(packed)
    return packed.append_column("links", _to_binary_array(links, link_offsets))


def _resolve_packed_windows(packed: pa.Table) -> tuple[np.ndarray, _Windows]:
    links, unresolved = _Windows._make(
        _unpack_column(packed, name) for name in _Windows._fields
    ).resolve()
    return np.concatenate([links, _unpack_links(packed)]), unresolved


def _bucket_links_by_document(packed: pa.Table, buckets: int) -> pa.Table:
    links, _ = _resolve_packed_windows(packed)
    return pa.table(
        _pack_by_bucket(mix64(links[:, 0].astype(np.uint64)), buckets, links=links)
    )


def _deduplicate_links(packed: pa.Table) -> pa.Table:
    return pa.table(
        list(_deduplicate_rows(_unpack_links(packed)).T), names=_LINK_COLUMNS
    )


def _deduplicate_rows(rows: np.ndarray) -> np.ndarray:
    return pd.DataFrame(rows).drop_duplicates().to_numpy()


def _pack_by_bucket(
    hashes: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per non-empty hash bucket, with its values of each column packed as bytes."""
    bucket_ids = (hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    offsets = np.append(starts, len(order))
    packed = {
        name: _to_binary_array(column[order], offsets)
        for name, column in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), **packed}
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the rows between each pair of consecutive offsets as one binary value."""
    byte_offsets = (offsets * values[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_column(packed: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed[name].to_pylist()), np.int64)


def _unpack_links(packed: pa.Table) -> np.ndarray:
    return _unpack_column(packed, "links").reshape(-1, len(_LINK_COLUMNS))
