"""Batch and streaming readers that apply declared schemas to the tables in a data folder."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revtally.schemas import TableSpec
from revtally.sources.csv_files import read_csv
from revtally.sources.files import Folder
from revtally.sources.stored import StoredTable


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read ``<table>.parquet``, falling back to ``<table>.csv``.

    Uses the declared schema, so no files are opened for schema inference.
    """
    folder = Folder(spark, data_dir)
    path = f"{data_dir}/{spec.name}"
    if folder.holds(f"{spec.name}.parquet"):
        return spark.read.schema(spec.schema).parquet(f"{path}.parquet")
    if folder.holds(f"{spec.name}.csv"):
        return read_csv(spark, f"{path}.csv", spec)
    raise FileNotFoundError(f"{data_dir} has no table {spec.name}")


def read_stream(
    spark: SparkSession, data_dir: str, spec: TableSpec, files_per_batch: int = 10_000
) -> DataFrame:
    """Read ``<table>.parquet`` as a stream, processing any backlog in bounded micro-batches.

    The path must exist, but may be an empty folder. Stored tables written by a job are rejected:
    loads and merges rewrite their files, which the stream would treat as new rows.
    """
    if StoredTable(spark, f"{data_dir}/{spec.name}").exists():
        raise FileNotFoundError(
            f"{data_dir} holds {spec.name} as a stored table, not as a stream"
        )
    if not Folder(spark, data_dir).holds(f"{spec.name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no {spec.name}.parquet to stream")
    # The default maxFileAge skips files a week older than the newest, which copied files can be.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(spec.schema).options(**options)
    # A plain path must be a folder, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{spec.name}.parquet}}")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted coefficients, via Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
