"""A hierarchical Gray-order index for matching 64-bit fingerprints within a Hamming distance.

Fingerprints that are adjacent in Gray order share many bits. Each node stores the bits common to
all fingerprints in its subtree, excluding those already stored by its ancestors. A search
accumulates the Hamming distance as it descends and prunes a subtree once the limit is exceeded. See
Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries over
MapReduce" (2015).

To distribute the index, the bits are split into bands. Fingerprints that differ in ``d`` bits match
on at least ``m`` of any ``d + m`` bands, so one index per value of each combination of ``m`` bands
(a cell) finds every match. Spark sorts each cell by Gray rank, splits it into size-limited blocks,
and prunes block pairs by their common bits. The levels below a block are searched within a task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from revtally.llm.arrays import (
    slice_batch,
    enumerate_runs,
    counts_to_offsets,
    is_run_start,
)
from revtally.llm.frames import MIB
from revtally.sources.workspace import CheckpointFn

_BITS = 64
_FANOUT = 4
_MAX_KEY_BANDS = 3
_VISIT_BATCH_SIZE = 2**17
_BLOCK_SCHEMA = "bands long, cell long, head long, mask long, members array<long>"


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    block_size: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return edges (``node > parent``) spanning each connected component of matching fingerprints.

    Two fingerprints match if they differ in at most ``max_distance`` bits. ``fingerprints`` must
    hold distinct ``fingerprint`` values, and ``checkpoint`` materializes an intermediate table.
    Each task emits a spanning forest of its matches rather than all pairs.
    """
    masks = _band_masks(fingerprints.count(), max_distance, block_size)
    sort_cols = ("bands", "cell", "rank")
    blocks = checkpoint(
        with_gray_rank(fingerprints)
        .withColumn("bands", explode(lit(masks).cast("array<long>")))
        .withColumn("cell", expr("fingerprint & bands"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(partial(_split_into_blocks, block_size), _BLOCK_SCHEMA)
    )
    searches = blocks.selectExpr("members", "members AS queries")
    searches = searches.union(_build_cross_block_searches(blocks, max_distance))
    return searches.mapInArrow(
        partial(_find_edges, max_distance), "node long, parent long"
    )


def with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add ``rank``, the fingerprint's index in the reflected Gray code, starting at -2**63."""
    ranked = fingerprints.withColumn("rank", col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return ranked.withColumn("rank", expr("rank ^ shiftleft(1L, 63)"))


class _TreeLevel(NamedTuple):
    """One tree level: the bits each node adds to its parent's, their values, and child offsets."""

    mask: np.ndarray
    pattern: np.ndarray
    child_offsets: np.ndarray | None


class GrayForest:
    """A forest with one index tree per consecutive block of Gray-ordered fingerprints."""

    def __init__(self, members: np.ndarray, sizes: np.ndarray):
        self._levels: list[_TreeLevel] = []
        level = _TreeLevel(np.full(len(members), -1), members, None)
        while (sizes > 1).any():
            parent_counts = -(-sizes // _FANOUT)
            block_ids, positions = enumerate_runs(parent_counts)
            starts = counts_to_offsets(sizes)[block_ids] + _FANOUT * positions
            offsets = np.append(starts, len(level.mask))
            shared_mask = np.bitwise_and.reduceat(
                level.mask, starts
            ) & _common_bits_mask(level.pattern, starts)
            residual_mask = level.mask & ~np.repeat(shared_mask, np.diff(offsets))
            self._levels.append(level._replace(mask=residual_mask))
            level = _TreeLevel(shared_mask, level.pattern[starts], offsets)
            sizes = parent_counts
        self._levels.append(level)

    def search(
        self, queries: np.ndarray, block_ids: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's block, yielding query and member indices within ``max_distance``."""
        root_height = len(self._levels) - 1
        stack = [
            (
                root_height,
                np.arange(len(queries)),
                block_ids,
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            height, query_idx, node_idx, distance = stack.pop()
            mask, pattern, child_offsets = self._levels[height]
            differing_bits = (queries[query_idx] ^ pattern[node_idx]) & mask[node_idx]
            distance = distance + np.bitwise_count(differing_bits.view(np.uint64))
            matches = np.flatnonzero(distance <= max_distance)
            if child_offsets is None:
                yield query_idx[matches], node_idx[matches]
                continue
            for start in range(0, len(matches), _VISIT_BATCH_SIZE):
                visits = matches[start : start + _VISIT_BATCH_SIZE]
                first_child = child_offsets[node_idx[visits]]
                parent_idx, positions = enumerate_runs(
                    child_offsets[node_idx[visits] + 1] - first_child
                )
                visits = visits[parent_idx]
                stack.append(
                    (
                        height - 1,
                        query_idx[visits],
                        first_child[parent_idx] + positions,
                        distance[visits],
                    )
                )


def _common_bits_mask(patterns: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return, for each run of patterns, a mask of the bits that are identical across the run."""
    return ~(
        np.bitwise_and.reduceat(patterns, starts)
        ^ np.bitwise_or.reduceat(patterns, starts)
    )


def _band_masks(num_fingerprints: int, max_distance: int, block_size: int) -> list[int]:
    """Return a mask per combination of key bands, sized so that a typical cell fits in a block."""
    for num_key_bands in range(1, _MAX_KEY_BANDS + 1):
        num_bands = max_distance + num_key_bands
        if num_fingerprints >> (_BITS * num_key_bands // num_bands) <= block_size // 2:
            break
    boundaries = [_BITS * band // num_bands for band in range(num_bands + 1)]
    single_band_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
    masks = [
        sum(selected) for selected in combinations(single_band_masks, num_key_bands)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_into_blocks(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted cells into blocks of at most ``block_size`` fingerprints.

    A block is keyed by its cell and its first member, ``head``. ``mask`` marks the bits common to
    all its members.
    """
    for batch in filter(len, batches):
        bands, cell, members = (
            batch[name].to_numpy() for name in ("bands", "cell", "fingerprint")
        )
        cell_starts = np.flatnonzero(is_run_start(bands, cell))
        _, positions = enumerate_runs(np.diff(cell_starts, append=len(members)))
        starts = np.flatnonzero(positions % block_size == 0)
        yield pa.record_batch(
            {
                "bands": bands[starts],
                "cell": cell[starts],
                "head": members[starts],
                "mask": _common_bits_mask(members, starts),
                "members": pa.ListArray.from_arrays(
                    np.append(starts, len(members)), members
                ),
            }
        )


def _build_cross_block_searches(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Pair blocks within a cell, pruning pairs whose common bits alone exceed ``max_distance``.

    The self-join on cell carries only the blocks' root nodes. Members are then joined by block key.
    """
    other_blocks = blocks.toDF("bands", "cell", "other_head", "other_mask", "queries")
    min_distance = expr("bit_count((head ^ other_head) & mask & other_mask)")
    return (
        blocks.drop("members")
        .join(other_blocks.drop("queries"), ["bands", "cell"])
        .filter((col("head") < col("other_head")) & (min_distance <= max_distance))
        .join(blocks.drop("mask"), ["bands", "cell", "head"])
        .join(other_blocks.drop("other_mask"), ["bands", "cell", "other_head"])
        .select("members", "queries")
    )


def _find_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sub_batch in slice_batch(batch, MIB, len(batch)):
            members, queries = (
                column.flatten().to_numpy() for column in sub_batch.columns
            )
            block_sizes, query_counts = (
                column.value_lengths().to_numpy() for column in sub_batch.columns
            )
            fingerprints, inverse = np.unique(
                np.concatenate([members, queries]), return_inverse=True
            )
            roots = np.arange(len(fingerprints))
            forest = GrayForest(members, block_sizes)
            for query_idx, member_idx in forest.search(
                queries, enumerate_runs(query_counts)[0], max_distance
            ):
                _union_sets(
                    roots, inverse[len(members) + query_idx], inverse[member_idx]
                )
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {
                    "node": fingerprints[non_roots],
                    "parent": fingerprints[roots[non_roots]],
                }
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps every element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
