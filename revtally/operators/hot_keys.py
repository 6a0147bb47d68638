"""Skew-tolerant per-key operations that stay parallel when a hot key dominates the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    from_json,
    get,
    lag,
    lit,
    pmod,
    row_number,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from revtally.operators.partitioning import repartition_by_size

NUM_SALT_BUCKETS = 4096

# Lookup tables have narrow rows, so this limit amounts to a few megabytes.
MAX_BROADCAST_ROWS = 50_000

# Maximum number of keys to push down to a scan as an IN filter.
_MAX_ISIN_KEYS = 1_000

# Key bitmap sizing: bits per key, bits per 4 KB Spark bitmap row, and a total of 1 to 128 MB.
_BITS_PER_KEY = 32
_BITS_PER_ROW = 2**15
_MIN_BITMAP_BITS, _MAX_BITMAP_BITS = 2**23, 2**30

# Range partitioning: boundaries per shuffle partition, their cap, and sampled rows per boundary.
_BOUNDARIES_PER_PARTITION = 16
_MAX_BOUNDARIES = 16_384
_SAMPLES_PER_BOUNDARY = 16


def latest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key by ``order``.

    Partial aggregation means each task shuffles only one row per key.
    """
    other_columns = [name for name in df.columns if name not in (*key, *order)]
    latest_df = df.groupBy(*key).agg(F.max(struct(*order, *other_columns)).alias("row"))
    return latest_df.select(*key, "row.*").select(*df.columns)


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a lookup table with hot keys, such as plans, if it has at most ``max_rows`` rows.

    Larger tables fall back to a shuffle join, where adaptive execution splits skewed partitions.
    """
    return broadcast(lookup_df) if lookup_df.count() <= max_rows else lookup_df


def add_salt(df: DataFrame, *salt_columns: str) -> DataFrame:
    """Add a ``salt`` column by hashing ``salt_columns``, which should vary within a key."""
    return df.withColumn("salt", pmod(F.hash(*salt_columns), lit(NUM_SALT_BUCKETS)))


def collect_salts() -> Column:
    """Aggregate a group's distinct salts, of which there are at most ``NUM_SALT_BUCKETS``."""
    return collect_set("salt").alias("salts")


def join_salted(
    salted_df: DataFrame, aggregated_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows from ``add_salt`` back to their aggregate, which must include ``collect_salts``.

    Each aggregate row is replicated once per salt used by its key. Rare keys therefore add no
    overhead, while the join for a hot key is spread across thousands of tasks.
    """
    replicated_df = aggregated_df.withColumn("salt", explode("salts")).drop("salts")
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")


def with_group_totals(
    df: DataFrame, key: str, salt_column: str, *agg_exprs: Column
) -> DataFrame:
    """Add aggregates for each non-null ``key`` without shuffling all its rows to a single task.

    ``salt_column`` should vary between the rows of a key.
    """
    df = add_salt(df, salt_column)
    return join_salted(df, df.groupBy(key).agg(*agg_exprs, collect_salts()), key)


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_column: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per ``key``, salting to spread hot keys across tasks."""
    df = add_salt(df, salt_column)
    return join_salted(
        df, df.groupBy(key).agg(collect_salts()).join(lookup_df, key), key, how
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``. The key types must match.

    A small key set becomes an IN filter, which lets Parquet skip row groups and pages. A larger
    one is semi-joined to the candidate rows from ``split_by_candidate_keys``.
    """
    if (key_values := _collect_keys_if_small(keys_df, key)) is not None:
        return df.filter(col(key).isin(key_values))
    candidates_df, _ = split_by_candidate_keys(df, keys_df, key)
    return candidates_df.join(keys_df, key, "left_semi").select(*df.columns)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Approximate ``semi_join_keys`` without a shuffle. A later join must drop false positives."""
    if (key_values := _collect_keys_if_small(keys_df, key)) is not None:
        return df.filter(col(key).isin(key_values))
    candidates_df, _ = split_by_candidate_keys(df, keys_df, key)
    return candidates_df


def anti_join_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows that ``semi_join_keys`` excludes. Most of them are not shuffled."""
    if (key_values := _collect_keys_if_small(keys_df, key)) is not None:
        return df.filter(~col(key).isin(key_values).eqNullSafe(True))
    candidates_df, unmatched_df = split_by_candidate_keys(df, keys_df, key)
    return unmatched_df.unionByName(candidates_df.join(keys_df, key, "left_anti"))


def _collect_keys_if_small(keys_df: DataFrame, key: str) -> list | None:
    """Collect the values of ``key``, or return None if there are more than ``_MAX_ISIN_KEYS``."""
    key_values = [value for (value,) in keys_df.select(key).take(_MAX_ISIN_KEYS + 1)]
    return key_values if len(key_values) <= _MAX_ISIN_KEYS else None


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, *key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and the rest, without a shuffle.

    This lets most wide rows skip an exact join. The keys are counted and hashed into a broadcast
    bitmap, which acts as a single-hash Bloom filter with few false positives. Key types must match
    on both sides. If the keys would saturate the largest bitmap, all rows are candidates.
    """
    key_count = keys_df.count()
    if key_count > _MAX_BITMAP_BITS // 2:
        return df, df.limit(0)
    num_bits = min(max(_BITS_PER_KEY * key_count, _MIN_BITMAP_BITS), _MAX_BITMAP_BITS)
    bit_index = pmod(xxhash64(*key), lit(num_bits))
    row_index = floor(bit_index / _BITS_PER_ROW)
    bit_offset = (bit_index % _BITS_PER_ROW).cast("int")
    # Use an array of 64-bit words: Spark copies binary values on every read, but indexes arrays
    # in place.
    word_sql = "bigint(conv(hex(substring(bytes, 8 * i + 1, 8)), 16, -10))"
    words = expr(f"transform(sequence(0, {_BITS_PER_ROW // 64 - 1}), i -> {word_sql})")
    bitmap_df = (
        keys_df.groupBy(row_index.alias("bitmap_row"))
        .agg(bitmap_construct_agg(bit_offset).alias("bytes"))
        .select("bitmap_row", words.alias("bitmap"))
    )
    # Words are big-endian, so the XOR reverses the byte order.
    bit_in_word = (bit_offset % 64).bitwiseXOR(56)
    is_set = (
        bit_get(get(bitmap_df["bitmap"], shiftright(bit_offset, 6)), bit_in_word) == 1
    )
    join_condition = (row_index == bitmap_df["bitmap_row"]) & is_set
    return tuple(
        df.join(broadcast(bitmap_df), join_condition, how) for how in ("semi", "anti")
    )


def repartition_histories(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Repartition by ``key`` into bounded-size partitions, range-splitting hot keys by ``order``."""
    sliced_df, _ = _range_partition_histories(df, key, order)
    return sliced_df.select(*df.columns)


def with_previous_row(
    df: DataFrame, key: str, order: Sequence[str], keep_slice: bool = False
) -> DataFrame:
    """Add a ``preceding`` struct holding the key's previous row, or null for its first row.

    ``key`` and ``order`` must be non-null and unique in combination. A plain ``lag`` would sort all
    rows of a key in one task. Instead, sampled boundary rows split each hot key's history into
    slices that are sorted independently, and the first row of a slice takes the boundary as its
    previous row. Sampling only affects load balancing, not the result.

    If ``keep_slice`` is true, the ``slice`` column is retained. Grouping by it and ``key`` needs no
    further shuffle.
    """
    sliced_df, boundaries = _range_partition_histories(df, key, order)
    record = struct(*sliced_df.drop("slice").columns)

    # As in ``series.customer_timelines``, shuffle only the plain columns and sort by a hash.
    slice_window = Window.partitionBy(xxhash64(key, "slice"), key, "slice").orderBy(
        *order
    )
    lower_bound = get(boundaries, col("slice") - 1)
    preceding = coalesce(
        lag(record).over(slice_window), when(lower_bound[key] == col(key), lower_bound)
    )
    lagged_df = sliced_df.withColumn("preceding", preceding)
    return lagged_df if keep_slice else lagged_df.drop("slice")


def _range_partition_histories(
    df: DataFrame, key: str, order: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Repartition by ``key`` and ``slice``, returning the rows and the range boundaries.

    A row's ``slice`` is the number of boundaries that sort before it.
    """
    other_columns = [name for name in df.columns if name not in (key, *order)]
    df = df.select(key, *order, *other_columns)
    record = struct(*df.columns)
    boundaries, boundary_count = _sample_range_boundaries(df, key, order)

    # Binary search for each row's slice index, resolving one bit per iteration.
    sliced_df = df.withColumn("slice", lit(0))
    slice_index = col("slice")
    for bit in reversed(range(boundary_count.bit_length())):
        is_after_boundary = get(boundaries, slice_index + (2**bit - 1)) < record
        sliced_df = sliced_df.withColumn(
            "slice",
            when(is_after_boundary, slice_index + 2**bit).otherwise(slice_index),
        )

    # Without boundaries, ``slice`` is constant. Spark would drop it from a downstream grouping,
    # which would then no longer match this partitioning.
    partition_columns = (key, "slice") if boundary_count else (key,)
    return repartition_by_size(sliced_df, *partition_columns), boundaries


def _sample_range_boundaries(
    df: DataFrame, key: str, order: Sequence[str]
) -> tuple[Column, int]:
    """Sample evenly spaced rows of the hot keys. Return a sorted constant array and its length."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(_BOUNDARIES_PER_PARTITION * num_partitions, _MAX_BOUNDARIES)
        * _SAMPLES_PER_BOUNDARY
    )
    boundaries_json, boundary_count = (
        df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)
        .withColumn("drawn", row_number().over(Window.partitionBy(key).orderBy(*order)))
        .filter(col("drawn") % _SAMPLES_PER_BOUNDARY == 0)
        .agg(to_json(sort_array(collect_list(struct(*df.columns)))), count("*"))
        .first()
    )
    return from_json(lit(boundaries_json), ArrayType(df.schema)), boundary_count
