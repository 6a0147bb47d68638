"""Materialize intermediate results so that they survive executor loss.

Results are written as Parquet to the shared directory configured in ``spark.checkpoint.dir``.
Like a checkpoint, this truncates lineage. It also provides size statistics, so a later join
broadcasts the table only if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it
otherwise.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from revtally.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Materializes a DataFrame and returns a new one backed by the written files.
CheckpointFn = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="revtally-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique output path under the shared directory."""
    return (
        str(out_dir) if out_dir else f"{get_shared_folder(spark)}/output-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage so the result stays readable after its job returns."""
    return _write_and_read(
        rows.sparkSession, rows, get_shared_folder(rows.sparkSession)
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function like ``materialize`` whose output is deleted on exit."""
    with TemporaryFolder(spark, get_shared_folder(spark)) as temp_dir:
        yield lambda rows: _write_and_read(spark, rows, temp_dir.path)


def _write_and_read(spark: SparkSession, rows: DataFrame, parent_dir: str) -> DataFrame:
    path = f"{parent_dir}/rows-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
