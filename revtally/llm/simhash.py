"""Near-duplicate detection using SimHash fingerprints of word shingles.

Fingerprints are deduplicated before the search, ``gray_index`` finds edges between the distinct
fingerprints, and each connected component of the resulting graph is a near-duplicate cluster.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from revtally.llm.arrays import TEXT_CHUNK_BYTES, as_binary
from revtally.llm.frames import (
    make_batched_udf,
    build_keyed_texts,
    filter_kept_rows,
    join_dedup_decisions,
)
from revtally.llm.gray_index import find_spanning_edges
from revtally.operators.hot_keys import join_skewed, with_group_totals
from revtally.operators.linking import connected_components
from revtally.sources.workspace import materialize, scratch

# Extend each chunk to the end of its last word, so that words are never split across chunks.
_CHUNK_PATTERN = re.compile(rb".{1,%d}\S*" % TEXT_CHUNK_BYTES, re.DOTALL)


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching settings. ``block_size`` has no effect on the result."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    block_size: int = 4096

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.block_size < 1
            or not 0 <= self.max_distance < 32
        ):
            raise ValueError(
                "shingles and blocks can't be empty, and the distance is 0 to 31 bits"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the SimHash as a long: the bitwise strict majority of the shingles' XXH64 hashes.

        Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
        ``shingle_words`` words forms a single shingle, and one with no words has fingerprint 0.
        """
        return make_batched_udf(self._fingerprints, "long")(text)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        majority_bits = np.zeros((len(texts), 64), bool)
        for row, text in enumerate(as_binary(texts).to_pylist()):
            bit_counts = np.zeros(64, np.uint32)
            num_shingles = 0
            for shingles in self._shingles(text):
                hashes = np.fromiter(
                    map(xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
                )
                bit_counts += (
                    np.unpackbits(hashes.view(np.uint8))
                    .reshape(-1, 64)
                    .sum(0, np.uint32)
                )
                num_shingles += len(hashes)
            majority_bits[row] = bit_counts > num_shingles // 2
        return pa.array(np.packbits(majority_bits).view(np.int64))

    def _shingles(self, text: bytes) -> Iterator[Iterable[bytes]]:
        """Yield the shingles that end in each chunk, one chunk at a time to limit memory use."""
        carryover, is_short = [], True
        for chunk in _CHUNK_PATTERN.finditer(text):
            words = carryover + chunk[0].lower().split()
            num_shingles = max(len(words) - self.shingle_words + 1, 0)
            carryover = words[num_shingles:]
            is_short = is_short and not num_shingles
            yield map(
                b" ".join, zip(*(words[shift:] for shift in range(self.shingle_words)))
            )
        if is_short and carryover:
            yield [b" ".join(carryover)]


def mark_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    simhash: SimHash = SimHash(),
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` and ``kept`` to every row.

    Rows are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``; texts with no words get no special treatment. ``component_id`` is the
    smallest id in the row's connected component, and is null only if all of its ids are null.
    Exactly one row per component, a row with that id, is ``kept``, even if rows are duplicated.
    """
    decisions = _compute_dedup_decisions(
        build_keyed_texts(docs, id_col, text_col), simhash
    )
    return join_dedup_decisions(docs, decisions, id_col, text_col)


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    simhash: SimHash = SimHash(),
) -> DataFrame:
    """Return only the rows that ``mark_near_duplicates`` marks as ``kept``."""
    decisions = _compute_dedup_decisions(
        build_keyed_texts(docs, id_col, text_col), simhash
    )
    return filter_kept_rows(docs, decisions, id_col, text_col)


def _compute_dedup_decisions(texts: DataFrame, simhash: SimHash) -> DataFrame:
    with scratch(texts.sparkSession) as checkpoint:
        fingerprints = checkpoint(
            texts.select("key", simhash.fingerprint(col("text")).alias("fingerprint"))
        )
        distinct_fingerprints = checkpoint(
            fingerprints.select("fingerprint").distinct()
        )
        edges = find_spanning_edges(
            distinct_fingerprints, simhash.max_distance, simhash.block_size, checkpoint
        )
        components = connected_components(edges, checkpoint).toDF("fingerprint", "root")
        members = fingerprints.groupBy("key", "fingerprint").agg(
            count("*").alias("repeats")
        )
        members = join_skewed(members, components, "fingerprint", "key", "left")
        members = checkpoint(
            members.withColumn("root", coalesce("root", "fingerprint"))
        )
        clusters = with_group_totals(
            members, "root", "key", F.min("key").alias("leader")
        )
        decision_exprs = (
            "fingerprint",
            "leader.id AS component_id",
            "key = leader AS kept",
        )
        return materialize(clusters.selectExpr("key", "repeats", *decision_exprs))
