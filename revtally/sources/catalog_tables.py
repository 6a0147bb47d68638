"""External tables in the Spark catalog, backed by existing Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revtally.sources.files import Folder


def publish_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> DataFrame:
    """Register ``name`` as an external table at ``path``, replacing any existing table or view.

    No files are deleted. Dropping a managed table would delete its files, so a managed table with
    the same name is left intact and shadowed by a temporary view for this session.
    """
    catalog = spark.catalog
    catalog.dropTempView(name)
    existing_type = (
        catalog.getTable(name).tableType if catalog.tableExists(name) else None
    )
    if existing_type == "MANAGED":
        spark.read.schema(schema).parquet(path).createTempView(name)
    else:
        object_type = "VIEW" if existing_type == "VIEW" else "TABLE"
        spark.sql(f"DROP {object_type} IF EXISTS IDENTIFIER(:name)", {"name": name})
        catalog.createTable(name, Folder(spark, path).uri(), "parquet", schema)
    return spark.table(name)
