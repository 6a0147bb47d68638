"""Base class for streaming jobs, covering output location, checkpointing and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revtally.session import unless_set
from revtally.sources.stored import StoredTable

# Batch id for rows written before the stream's first micro-batch, which has id 0.
INITIAL_BATCH_ID = -1

# RocksDB lets state exceed the heap, and changelog checkpointing saves only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that maintains ``table`` under ``<out_dir>/<name>``.

    The checkpoint is stored in the same directory and must be kept together with the tables. A job
    restarted on that directory resumes where it stopped.
    """

    name: str
    output_mode = "append"
    partition_by: str | None = None

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.folder = f"{out_dir}/{self.name}"
        self.table = StoredTable(spark, f"{self.folder}/table", self.partition_by)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query."""
        return stream_df

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output. A restart may replay the last batch."""

    def result(self) -> DataFrame:
        """Return the output committed so far."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        with unless_set(stream_df.sparkSession, _STATE_STORE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop the query, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        if not self.table.exists():
            empty_df = self.spark.createDataFrame([], self.transform(stream_df).schema)
            self.store_batch(empty_df, INITIAL_BATCH_ID)
        return self.result()
