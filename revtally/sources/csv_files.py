"""CSV I/O: import and export typed tables, and read raw exports as numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from revtally.schemas import TableSpec
from revtally.sources.stored import FileFormat, StoredTable
from revtally.sources.workspace import CheckpointFn

# RFC 4180: a quote is escaped by doubling it, and spaces are part of the value.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so files are not splittable. This limit keeps each near 200 MB.
_RECORDS_PER_FILE = 2_000_000

EXCHANGE_CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_OPTIONS,
        "emptyValue": "",
        "maxRecordsPerFile": _RECORDS_PER_FILE,
    },
    read_options={
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        # This option defaults to the NUL character, which the reader would then drop from values.
        "charToEscapeQuoteEscaping": '"',
    },
)


def export_csv(df: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """Overwrite the CSV export at ``path`` with ``df`` and return the data read back from it.

    Nulls and empty strings are both written as empty fields, so both are read back as null.
    """
    export_table = StoredTable(df.sparkSession, path, file_format=EXCHANGE_CSV)
    return export_table.replace(df.to(spec.schema)).read()


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read trusted CSV files by column position, with any line endings. Fail on malformed rows."""
    return spark.read.csv(
        path, spec.schema, **{**EXCHANGE_CSV.read_options, "lineSep": None}
    )


def read_lines(spark: SparkSession, path: str, checkpoint: CheckpointFn) -> DataFrame:
    """Read text files as ``file_name, line_no, raw_line`` rows for the validating loader.

    Lines are numbered within each file split and offset by the line count of the preceding splits,
    so a very large file never has to pass through a single task. A second scan might split the
    files differently, so the lines are materialized with ``checkpoint`` before they are counted.
    """
    raw_lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("raw_line"),
    )
    lines = checkpoint(raw_lines)
    file_window = Window.partitionBy("file_name").orderBy("split")
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_name",
            "split",
            (F.sum("lines").over(file_window) - col("last_position")).alias("shift"),
        )
    )
    return lines.join(checkpoint(split_offsets), ["file_name", "split"]).select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "raw_line"
    )
