"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from revtally.llm.arrays import slice_batch
from revtally.operators.hot_keys import split_by_candidate_keys
from revtally.sources.workspace import materialize, scratch

MIB = 2**20


def make_batched_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    max_bytes: int = MIB,
    max_rows: int = 10_000,
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that calls it on size-limited slices of each batch."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for args in batches:
            columns = list(args) if isinstance(args, tuple) else [args]
            batch = pa.record_batch(
                columns, names=[str(i) for i in range(len(columns))]
            )
            for sub_batch in slice_batch(batch, max_bytes, max_rows):
                yield func(*sub_batch.columns)

    # Marked nondeterministic only to stop the optimizer duplicating the call in downstream filters.
    return arrow_udf(apply, return_type).asNondeterministic()


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid4().hex}"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def text_of(text_col: str) -> Column:
    """Return the text column as a string, replacing nulls with empty strings."""
    return coalesce(quoted_col(text_col).cast("string"), lit(""))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten ``struct`` into top-level columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def apply_in_passes(
    df: DataFrame, num_passes: int, transform: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Apply ``transform(df, pass_index)`` once per pass, materializing the result between passes.

    This stops any task from loading the broadcasts of more than one pass. Only the intermediate
    table read by the final pass is retained.
    """
    last_pass = num_passes - 1
    with scratch(df.sparkSession) as checkpoint:
        for pass_index in range(last_pass):
            store = checkpoint if pass_index + 1 < last_pass else materialize
            df = store(transform(df, pass_index))
    return transform(df, last_pass)


def build_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the join ``key`` and ``text`` of each row.

    Keys sort by id with nulls last, and distinguish rows with the same id but different text.
    """
    return docs.select(
        _build_join_key(id_col, text_col).alias("key"), text_of(text_col).alias("text")
    )


def join_results(
    docs: DataFrame,
    results: DataFrame,
    id_col: str,
    text_col: str,
    finalize: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``results`` on ``key`` and add the fields of ``finalize(result)`` as columns.

    ``result`` is a struct of the matching result columns, or null for unmatched rows.
    """
    joined, key_col, result_col = _left_join_by_key(docs, results, id_col, text_col)
    return with_struct_fields(joined, finalize(col(result_col))).drop(
        key_col, result_col
    )


def join_dedup_decisions(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Add the columns of ``decisions``, which has one row per ``key`` with a ``repeats`` count.

    ``kept`` is true for at most one row per key. Nothing downstream depends on the join's
    partitioning, so adaptive query execution can split skewed keys.
    """
    is_first_col = temp_column_name()
    marked = _mark_first_occurrences(docs, decisions, id_col, text_col, is_first_col)
    joined, key_col, result_col = _left_join_by_key(
        marked, decisions.drop("repeats"), id_col, text_col
    )
    is_kept = col(result_col)["kept"] & col(is_first_col)
    return with_struct_fields(joined, col(result_col).withField("kept", is_kept)).drop(
        key_col, result_col, is_first_col
    )


def filter_kept_rows(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the rows ``join_dedup_decisions`` would mark as kept. Most rows bypass the join."""
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    duplicates = decisions.filter("NOT kept OR repeats > 1").withColumnRenamed(
        "key", key_col
    )
    candidates, non_candidates = split_by_candidate_keys(
        docs.withColumn(key_col, _build_join_key(id_col, text_col)), duplicates, key_col
    )
    return (
        candidates.withColumn(
            row_number_col, _duplicate_row_number(docs, text_col, key_col)
        )
        .filter(col(row_number_col) == 1)
        .join(duplicates.filter("NOT kept").select(key_col), key_col, "left_anti")
        .drop(key_col, row_number_col)
        .union(non_candidates.drop(key_col))
    )


def _build_join_key(id_col: str, text_col: str) -> Column:
    doc_id = quoted_col(id_col)
    text_hash = xxhash64(text_of(text_col))
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), text_hash.alias("variant")
    )


def _left_join_by_key(
    docs: DataFrame, results: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, str, str]:
    key_col = temp_column_name()
    result_col = temp_column_name()
    packed = results.select("key", F.struct(*results.drop("key").columns)).toDF(
        key_col, result_col
    )
    return (
        docs.withColumn(key_col, _build_join_key(id_col, text_col)).join(
            packed, key_col, "left"
        ),
        key_col,
        result_col,
    )


def _mark_first_occurrences(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str, is_first_col: str
) -> DataFrame:
    """Add ``is_first_col``, which is true for exactly one row of each kept key.

    To limit skew, rows are ranked within each input partition first, and only each partition's top
    row goes on to the final ranking in a single task.
    """
    key_col = temp_column_name()
    partition_col = temp_column_name()
    repeated = decisions.filter("kept AND repeats > 1").withColumnRenamed(
        "key", key_col
    )
    if repeated.isEmpty():
        return docs.withColumn(is_first_col, lit(True))
    candidates, non_candidates = split_by_candidate_keys(
        docs.withColumn(key_col, _build_join_key(id_col, text_col)), repeated, key_col
    )
    is_first = _duplicate_row_number(docs, text_col, key_col, partition_col) == 1
    return (
        candidates.withColumn(partition_col, spark_partition_id())
        .withColumn(partition_col, when(~is_first, col(partition_col)))
        .withColumn(is_first_col, col(partition_col).isNull() & is_first)
        .drop(partition_col)
        .union(non_candidates.withColumn(is_first_col, lit(True)))
        .drop(key_col)
    )


def _duplicate_row_number(
    docs: DataFrame, text_col: str, *partition_cols: str
) -> Column:
    """Number rows with the same id and text, ordered by their non-text columns as JSON."""
    tiebreaker = F.struct(
        *(quoted_col(name) for name in docs.columns if name != text_col)
    )
    return row_number().over(
        Window.partitionBy(*partition_cols).orderBy(to_json(tiebreaker))
    )
