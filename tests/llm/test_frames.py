"""Tests for joining deduplication decisions back to their rows, including on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count

from revtally.llm.frames import (
    build_keyed_texts,
    filter_kept_rows,
    join_dedup_decisions,
)
from revtally.sources.workspace import materialize
from tests.llm.building import (
    to_sorted_tuples,
    collect_and_check_columns,
    make_corpus,
    with_conflicting_columns,
)


def make_verdicts(docs_df: DataFrame) -> DataFrame:
    """Build deduplication decisions that keep every key unless its text is "gone"."""
    is_kept = bool_and(col("text") != "gone").alias("kept")
    by_key = build_keyed_texts(docs_df, "doc_id", "text").groupBy("key")
    return materialize(by_key.agg(count("*").alias("repeats"), is_kept))


def test_keeps_one_row_per_hot_key_across_partitions(spark):
    docs_df = with_conflicting_columns(
        spark.range(0, 3000, numPartitions=7).selectExpr(
            "if(id % 3 = 0, id, NULL) AS doc_id",
            "element_at(array('single', 'hot', 'gone'), int(id % 3) + 1) AS text",
            "if(id < 2000, 'b', 'a') AS source",
        )
    )
    decisions_df = make_verdicts(docs_df)
    columns = ("doc_id", "text", "source")
    marked_rows = collect_and_check_columns(
        join_dedup_decisions(docs_df, decisions_df, "doc_id", "text")
    )
    assert to_sorted_tuples(marked_rows, *columns) == to_sorted_tuples(
        collect_and_check_columns(docs_df), *columns
    )
    kept_rows = to_sorted_tuples((row for row in marked_rows if row["kept"]), *columns)
    assert len(kept_rows) == 1001 and (None, "hot", "a") in kept_rows
    assert kept_rows == to_sorted_tuples(
        collect_and_check_columns(
            filter_kept_rows(docs_df, decisions_df, "doc_id", "text")
        ),
        *columns
    )


def test_plan_has_no_window_without_duplicate_rows(spark, capsys):
    docs_df = make_corpus(spark, [(1, "single"), (2, "gone")])
    marked_df = join_dedup_decisions(docs_df, make_verdicts(docs_df), "doc_id", "text")
    assert to_sorted_tuples(collect_and_check_columns(marked_df), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]
    marked_df.explain()
    assert "Window" not in capsys.readouterr().out
