"""Merge-on-read upserts for keyed tables.

Rewriting a table of all customers for every micro-batch would cost far more than the batch itself.
Instead, each batch appends the new rows for its keys, readers take each key's rows from its latest
batch, and periodic compaction removes superseded rows. Files are sorted by key, so a lookup of a
few keys skips most Parquet pages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, rank

from revtally.operators.hot_keys import semi_join_keys
from revtally.sources.stored import StoredTable


def upsert_batch(
    table: StoredTable,
    df: DataFrame,
    key_columns: Sequence[str],
    batch_id: int,
    compact_after: int = 32,
) -> None:
    """Upsert ``df``, replacing all rows for its keys, unless the batch is already committed."""
    if table.has_reached(batch_id):
        return
    batch_df = df.withColumn("batch_id", lit(batch_id).cast("long"))
    table.append(batch_df.sortWithinPartitions(*key_columns), batch_id)
    if table.latest().number % (compact_after + 1) == 0:
        table.replace(
            _filter_latest_batch(table.read(), key_columns).orderBy(*key_columns),
            batch_id,
        )


def read_current_rows(
    table: StoredTable, key_columns: Sequence[str], among: DataFrame | None = None
) -> DataFrame:
    """Read each key's latest rows, optionally semi-joined to ``among`` on the first key column."""
    df = (
        table.read()
        if among is None
        else semi_join_keys(table.read(), among, key_columns[0])
    )
    commit = table.latest()
    if commit.number > 1 and not commit.removed:
        df = _filter_latest_batch(df, key_columns)
    return df.drop("batch_id")


def _filter_latest_batch(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    recency_window = Window.partitionBy(*key_columns).orderBy(desc("batch_id"))
    return (
        df.withColumn("age", rank().over(recency_window)).filter("age = 1").drop("age")
    )
