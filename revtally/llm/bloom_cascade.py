"""A Bloom filter cascade for exact membership tests over a known universe of keys.

The first level stores the member keys. The second stores the non-members that are false positives
of the first, the third stores the members that are false positives of the second, and so on until a
level has no false positives. A key is a member if it passes an odd number of consecutive levels.
See Larisch et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers"
(2017).
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    concat,
    explode,
    expr,
    lit,
    pmod,
)
from xxhash import xxh64_intdigest

from revtally.llm.arrays import GOLDEN_GAMMA, as_binary, mix64, counts_to_offsets
from revtally.llm.frames import MIB, make_batched_udf, apply_in_passes
from revtally.sources.workspace import scratch

# With n probes, a level's false positive rate is 2 ** -n. More probes mean fewer levels to build.
_MIN_PROBES = 4

# Upper bound on cascade size per member key, unless the universe is 2 ** 36 times the member set.
_BYTES_PER_KEY = 8

MAX_CASCADE_BYTES = 128 * MIB


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels, each broadcast as its probe count and its bit array of 64-bit words."""

    levels: tuple[Broadcast, ...]

    def listed(self, keys: Column) -> Column:
        """Filter an array of keys to members. Keys outside the universe may be false positives."""
        return make_batched_udf(self._listed, "array<string>")(keys)

    def _listed(self, key_lists: pa.Array) -> pa.Array:
        keys = key_lists.flatten()
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for number, level in enumerate(self.levels):
            candidates = candidates[
                np.asarray(_might_contain(number, level, keys.take(candidates)))
            ]
            is_member[candidates] = number % 2 == 0
        offsets = counts_to_offsets(is_member)[
            counts_to_offsets(key_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return pa.ListArray.from_arrays(offsets, keys.filter(is_member))


def with_matching_keys(
    df: DataFrame,
    output_col: str,
    keys: Column,
    members: DataFrame,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``output_col`` with the elements of each row's ``keys`` array that are in ``members``.

    If a single cascade might exceed ``max_bytes``, the keys are sharded by hash, which gives the
    same result. Each shard gets its own pass and a cascade over its part of the universe.
    """
    num_shards = _BYTES_PER_KEY * members.count() // max_bytes + 1
    universe = df.select(explode(keys).alias("key"))

    def match_shard(df: DataFrame, shard: int) -> DataFrame:
        def in_shard(key: Column | str) -> Column:
            return pmod(F.hash(key), lit(num_shards)) == shard

        cascade = build_cascade(
            members.filter(in_shard("key")), universe.filter(in_shard("key")), max_bytes
        )
        return df.withColumn(
            output_col, concat(output_col, cascade.listed(F.filter(keys, in_shard)))
        )

    return apply_in_passes(
        df.withColumn(output_col, array().cast("array<string>")),
        num_shards,
        match_shard,
    )


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade of ``members`` over ``universe``. Both need a non-null string ``key`` column.

    The first level is sized for about one false positive per member, so the cascade grows linearly
    with the member count and logarithmically with the universe. About 40 million keys fit in the
    default ``max_bytes``. A level that would exceed it raises ``ValueError`` before being collected.
    """
    sc = members.sparkSession.sparkContext
    levels = []
    used_bytes = 0
    with scratch(members.sparkSession) as checkpoint:
        included, excluded = checkpoint(
            members.select("key").distinct()
        ), universe.select("key")
        num_included, num_excluded = (
            included.count(),
            excluded.agg(approx_count_distinct("key")).first()[0],
        )
        while num_included:
            number = len(levels)
            num_probes = max(_MIN_PROBES, (num_excluded // num_included).bit_length())
            num_words = math.ceil(num_included * num_probes / math.log(2) / 64)
            if (used_bytes := used_bytes + 8 * num_words) > max_bytes:
                raise ValueError(
                    f"the list needs a cascade of more than {max_bytes} bytes"
                )
            levels.append(
                sc.broadcast(
                    (
                        num_probes,
                        _build_bit_array(included, number, num_probes, num_words),
                    )
                )
            )
            might_contain_udf = make_batched_udf(
                partial(_might_contain, number, levels[-1]), "boolean"
            )
            false_positives = excluded.filter(might_contain_udf("key"))
            if number == 0:
                false_positives = false_positives.distinct().join(
                    included, "key", "left_anti"
                )
            included, excluded = checkpoint(false_positives), included
            num_included, num_excluded = included.count(), num_included
    return BloomCascade(tuple(levels))


def _bit_positions(
    number: int, num_probes: int, num_words: int, keys: pa.Array
) -> np.ndarray:
    """Return each key's bit positions in a level, using the level ``number`` as the hash seed."""
    key_bytes = as_binary(keys).to_pylist()
    hashes = np.fromiter(map(xxh64_intdigest, key_bytes, repeat(number)), np.uint64)
    probe_hashes = mix64(
        hashes[:, None] + np.arange(num_probes, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (probe_hashes % (64 * num_words)).astype(np.int64)


def _might_contain(number: int, level: Broadcast, keys: pa.Array) -> pa.Array:
    num_probes, bit_array = level.value
    positions = _bit_positions(number, num_probes, len(bit_array), keys)
    return pa.array((bit_array[positions // 64] >> positions % 64 & 1).all(1))


def _build_bit_array(
    keys_df: DataFrame, number: int, num_probes: int, num_words: int
) -> np.ndarray:
    """Aggregate the keys' bits in Spark, collecting at most ``num_words`` words to the driver."""

    def get_position_lists(keys: pa.Array) -> pa.Array:
        positions = _bit_positions(number, num_probes, num_words, keys)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * num_probes, positions.ravel()
        )

    nonzero_words = (
        keys_df.select(
            make_batched_udf(get_position_lists, "array<long>")("key").alias("bits")
        )
        .select(explode("bits").alias("bit"))
        .groupBy(expr("bit div 64 AS place"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS word"))
        .toArrow()
    )
    bit_array = np.zeros(num_words, np.int64)
    bit_array[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return bit_array
