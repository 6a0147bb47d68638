"""Size-based repartitioning that keeps partition size bounded as the input grows."""

from math import ceil

from pyspark.sql import DataFrame

# This much compressed input is about half a million rows, or 100 MB in a sort or hash table.
_INPUT_BYTES_PER_TASK = 8 * 2**20

# Upper limit on the task count, unless ``spark.sql.shuffle.partitions`` is set higher.
_MAX_TASKS = 20_000


def repartition_by_size(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the size of the source tables.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, which makes them far too
    large when several sorts and aggregations each buffer all rows. Small inputs are left to AQE.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    estimated_partitions = estimate_num_partitions(df)
    if estimated_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*key)
    return df.repartition(max(estimated_partitions, shuffle_partitions), *key)


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count from the source table sizes, between 1 and ``_MAX_TASKS``."""
    return min(
        max(ceil(_estimate_input_bytes(df) / _INPUT_BYTES_PER_TASK), 1), _MAX_TASKS
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum the known source table or micro-batch sizes from plan statistics, without a Spark job."""
    if df.isStreaming:
        return 0
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return sum(size for size in sizes if size < unknown_size)
