"""Corpus table access. Each table is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
