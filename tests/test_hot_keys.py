"""Tests that skewed keys produce exact results and are distributed across tasks."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, lag, spark_partition_id, struct

from revtally.operators import hot_keys
from revtally.operators.linking import connected_components, linked_accounts
from revtally.sources.inputs import create_small_dataframe
from tests.building import make_event, format_sorted_rows

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark, configure):
    """Return rows where half have the key 'hot'. Disable AQE and auto-broadcast to expose the skew."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return spark.range(NUM_ROWS).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 4001)) AS key",
        "DATE '2020-01-01' AS day",
        "md5(string(id)) AS id",
        "if(id % 7 = 0, NULL, id * 0.01) AS amount",
    )


def largest_task_share(df) -> float:
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(Counter(partition_ids).values()) / len(partition_ids)


def test_with_previous_row_matches_lag_and_avoids_skew(skewed):
    result_df = hot_keys.with_previous_row(skewed, "key", ["day", "id"])
    previous_row = lag(struct(*skewed.columns)).over(
        Window.partitionBy("key").orderBy("day", "id")
    )
    expected_df = skewed.withColumn("preceding", previous_row)
    assert result_df.count() == NUM_ROWS and expected_df.exceptAll(result_df).isEmpty()
    assert largest_task_share(expected_df) > 0.5 > 0.25 > largest_task_share(result_df)


def test_salted_join_preserves_rows_and_distributes_hot_key(skewed):
    salted_df = hot_keys.add_salt(skewed, "id")
    key_counts_df = salted_df.groupBy("key").agg(
        count("*").alias("size"), hot_keys.collect_salts()
    )
    joined_df = hot_keys.join_salted(salted_df, key_counts_df, "key")
    assert joined_df.count() == NUM_ROWS
    assert joined_df.filter(col("size") == NUM_ROWS // 2).count() == NUM_ROWS // 2
    assert largest_task_share(joined_df) < 0.2


def test_lookup_is_broadcast_only_within_row_limit(spark, skewed, capsys):
    lookup_df = spark.range(10).selectExpr("string(id) AS key")
    for max_rows, is_broadcast in [(10, True), (9, False)]:
        skewed.join(hot_keys.broadcast_if_small(lookup_df, max_rows), "key").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_connected_components_match_label_propagation(spark):
    rng = Random(5)
    chain = rng.sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((n, n + 1) for n in range(1000, 1100)),
        *((2999, n) for n in range(2000, 2300)),
        *(rng.sample(range(3000, 3200), 2) for _ in range(150)),
    ]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node int, parent int"
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(roots.items())


def test_accounts_are_linked_across_renames_but_not_by_blank_names(billing):
    customer_names = [
        ("a", "Émile Ltd"),
        ("b", " ÉMILE LTD "),
        ("b", "Renamed"),
        ("c", "renamed"),
        ("d", "Emile Ltd"),
        ("e", " "),
        ("f", ""),
        ("g", None),
    ]
    events = (
        make_event(str(n), customer_id, "2020-01-01", 1, customer_name=name)
        for n, (customer_id, name) in enumerate(customer_names)
    )
    unlinked = [f"{customer_id} {customer_id} 1" for customer_id in "defg"]
    assert format_sorted_rows(linked_accounts(billing(*events))) == [
        "a a 3",
        "b a 3",
        "c a 3",
        *unlinked,
    ]


@pytest.mark.parametrize(("max_bits", "most_passing"), [(2**30, 2600), (2**10, 20_000)])
def test_candidate_key_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, max_bits, most_passing
):
    monkeypatch.setattr(hot_keys, "_MAX_BITMAP_BITS", max_bits)
    df = spark.range(20_000).selectExpr("id", "0 AS bitmap", "0 AS bitmap_row")
    split_dfs = hot_keys.split_by_candidate_keys(df, df.filter("id % 10 = 0"), "id")
    candidate_ids, other_ids = (
        [row.id for row in split_df.collect()] for split_df in split_dfs
    )
    assert sorted(candidate_ids + other_ids) == list(range(20_000))
    assert all(value % 10 for value in other_ids) and len(candidate_ids) <= most_passing


@pytest.mark.parametrize("step", [2, 100])
def test_semi_join_keys_handles_small_and_large_key_sets(spark, step):
    matched_df = hot_keys.semi_join_keys(
        spark.range(3000), spark.range(0, 5000, step), "id"
    )
    assert sorted(row.id for row in matched_df.collect()) == list(range(0, 3000, step))
