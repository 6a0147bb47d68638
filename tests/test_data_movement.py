"""Tests for shuffle volume and the number of rows processed per task."""

from collections.abc import Iterator
from typing import NamedTuple

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter

from revtally.models import next_move
from revtally.operators import hot_keys, ledger_store, monitoring, partitioning
from revtally.operators.merging import BillingStore
from revtally.plans import modelling, revenue, streams
from revtally.plans.dataset import Dataset
from revtally.plans.steps import compact_folder
from revtally.schemas import LEDGER
from revtally.sources import stored
from tests.building import (
    make_delivery,
    make_ledger_entry,
    make_event,
    make_dataframe,
    make_delete_delivery,
    write_dataset,
)
from tests.comparing import assert_matches_reference

NUM_EVENTS = 12_000


class ShuffleStats(NamedTuple):
    partitioning: str
    tasks: int
    rows: int


def collect_shuffle_stats(df: DataFrame) -> list[ShuffleStats]:
    """Execute the DataFrame and return stats for each shuffle, from last to first."""

    def walk_plan(node: JavaObject) -> Iterator[ShuffleStats]:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk_plan(node.plan())
        elif name == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            yield ShuffleStats(
                node.outputPartitioning().toString(),
                node.numPartitions(),
                records_written,
            )
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


@pytest.fixture
def shuffles(monkeypatch, configure) -> list[ShuffleStats]:
    """Record shuffle stats for every write, disabling auto-broadcast to simulate large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    recorded_stats = []

    def with_shuffle_recording(write):
        def record_and_write(writer, *args, **kwargs):
            recorded_stats.extend(collect_shuffle_stats(writer._df))
            write(writer, *args, **kwargs)

        return record_and_write

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            with_shuffle_recording(getattr(DataFrameWriter, method)),
        )
    return recorded_stats


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Write a synthetic log (three events per customer) and a feed that updates or deletes 10%."""

    def make_event_version(n: int, amount: int) -> dict:
        return make_event(
            f"e{n}", f"c{n // 3}", f"2020-0{1 + n // 3 % 4}-1{n % 3}", amount
        )

    return write_dataset(
        tmp_path_factory.mktemp("log"),
        billing_events=[make_event_version(n, 99) for n in range(NUM_EVENTS)],
        billing_feed=[
            *(
                make_delivery(n, "2025-03-01", make_event_version(n, 299))
                for n in range(0, NUM_EVENTS, 20)
            ),
            *(
                make_delete_delivery(n, "2025-03-01", f"e{n}")
                for n in range(1, NUM_EVENTS, 20)
            ),
        ],
    )


def test_apply_feed_does_not_shuffle_unchanged_ledger_rows(
    spark, data, tmp_path, shuffles
):
    source = Dataset(spark, data)
    ledger = ledger_store.get_ledger_table(spark, str(tmp_path)).replace(source.ledger)
    shuffles.clear()
    assert len(ledger_store.apply_feed(ledger, source.feed)) == 4
    assert max(shuffle.rows for shuffle in shuffles) < NUM_EVENTS / 5
    counts_by_amount = dict(ledger.read().groupBy("mrr_amount").count().collect())
    assert counts_by_amount == {
        99: NUM_EVENTS - NUM_EVENTS // 10,
        299: NUM_EVENTS // 20,
    }


def test_compaction_does_not_shuffle_colocated_rows(spark, data, tmp_path, shuffles):
    source = Dataset(spark, data)
    billing_table = BillingStore(spark, str(tmp_path)).table
    billing_table.replace(source.billing.repartition(5))
    ledger = ledger_store.get_ledger_table(spark, str(tmp_path)).replace(source.ledger)
    shuffles.clear()
    compact_folder(spark, str(tmp_path))
    assert sum(shuffle.rows for shuffle in shuffles) == 0
    assert (len(billing_table.files()), len(ledger.files())) == (1, 4)
    assert billing_table.read().count() == ledger.read().count() == NUM_EVENTS
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_compaction_skips_large_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "_SMALL_FILE_BYTES", 2_000)
    table = stored.StoredTable(spark, str(tmp_path)).replace(
        spark.range(3, NUM_EVENTS, 1, 1)
    )
    (large_file,) = table.files()
    table.append(spark.range(3), progress=7).compact()
    assert (
        large_file in table.files() and len(table.files()) == 2 and table.has_reached(7)
    )
    assert sorted(row.id for row in table.read().collect()) == list(range(NUM_EVENTS))


def test_append_rejects_duplicates_without_shuffling_ledger_ids(
    spark, data, tmp_path, shuffles
):
    ledger = ledger_store.get_ledger_table(spark, str(tmp_path)).replace(
        Dataset(spark, data).ledger
    )
    entries_df = make_dataframe(
        spark, LEDGER, [make_ledger_entry("e7"), make_ledger_entry("unused")]
    )
    rejected_table = stored.StoredTable(spark, f"{tmp_path}/refused")
    shuffles.clear()
    appended_df = ledger_store.append_entries(ledger, entries_df, rejected_table)
    assert max(shuffle.rows for shuffle in shuffles) < NUM_EVENTS / 100
    assert [row.subscription_id for row in appended_df.collect()] == ["unused"]
    assert [row.subscription_id for row in rejected_table.read().collect()] == ["e7"]


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    """Lower the bytes per task so the log needs more than the session's eight shuffle partitions."""
    monkeypatch.setattr(partitioning, "_INPUT_BYTES_PER_TASK", 4_000)


def customer_rows_per_task(shuffles: list[ShuffleStats]) -> list[float]:
    return [
        shuffle.rows / shuffle.tasks
        for shuffle in shuffles
        if "customer_id" in shuffle.partitioning
    ]


def test_rollup_uses_more_partitions_for_large_input(spark, data, small_tasks):
    rollup_df = revenue.movement_rollup(spark, data)
    assert (
        customer_rows_per_task(collect_shuffle_stats(rollup_df))[0]
        < NUM_EVENTS / 3 / 16
    )
    assert_matches_reference(rollup_df, "movement_rollup", data)


def test_feature_aggregation_uses_more_partitions_for_large_input(
    spark, data, shuffles, small_tasks
):
    ranking_df = modelling.unusual_billing_histories(spark, data)
    assert max(customer_rows_per_task(shuffles)) < NUM_EVENTS / 16
    assert [row.events for row in ranking_df.collect()] == [3] * (NUM_EVENTS // 3)


def test_hot_customer_features_are_pre_aggregated(spark, tmp_path, shuffles):
    events = [make_event(f"e{n}", "busy", "2020-01-01", 99) for n in range(NUM_EVENTS)]
    data = write_dataset(tmp_path, billing_events=events)
    (ranked_row,) = modelling.unusual_billing_histories(spark, data).collect()
    assert ranked_row.events == NUM_EVENTS
    assert (
        max(shuffle.rows for shuffle in shuffles if "slice" not in shuffle.partitioning)
        < NUM_EVENTS / 20
    )


def test_burst_detection_uses_more_partitions_for_large_batch(
    spark, data, shuffles, small_tasks
):
    bursts_df = streams.stream_change_bursts(spark, data)
    assert customer_rows_per_task(shuffles)[0] < NUM_EVENTS / 16
    assert_matches_reference(bursts_df, "stream_change_bursts", data)


def test_daily_aggregation_uses_more_partitions_for_large_batch(
    spark, data, shuffles, small_tasks
):
    bursts_df = streams.stream_change_bursts(spark, data)
    assert max(customer_rows_per_task(shuffles)) < NUM_EVENTS / 16
    assert_matches_reference(bursts_df, "stream_change_bursts", data)


def test_skewed_day_is_split_across_tasks_and_merged_into_one_session(
    spark, tmp_path, small_tasks
):
    events = [make_event(f"e{n}", "busy", "2020-01-01", 99) for n in range(NUM_EVENTS)]
    source = Dataset(spark, write_dataset(tmp_path, billing_events=events))
    sessions_df = monitoring.build_daily_sessions(source.billing_movements)
    by_task = sessions_df.selectExpr("spark_partition_id() AS task", "events").groupBy(
        "task"
    )
    assert max(count for _, count in by_task.sum("events").collect()) < NUM_EVENTS / 3
    (merged_session,) = monitoring.merge_sessions(sessions_df).collect()
    assert (merged_session.events, merged_session.net_change) == (
        NUM_EVENTS,
        99 * NUM_EVENTS,
    )


def test_streaming_upsert_does_not_shuffle_billing_log(spark, data, shuffles):
    summary_df = streams.stream_feed_upsert(spark, data)
    assert max(shuffle.rows for shuffle in shuffles) < NUM_EVENTS / 5
    assert_matches_reference(summary_df, "stream_feed_upsert", data)


@pytest.mark.parametrize("key_count", [0, 20, 2000])
def test_anti_join_keys_matches_left_anti_join_with_nulls_and_duplicates(
    spark, key_count
):
    df = spark.range(6000).selectExpr("id", "nullif(id % 3000, 7) AS key")
    keys_df = spark.range(key_count).selectExpr("nullif(id div 2, 3) AS key")
    expected_df = df.join(keys_df, "key", "left_anti").select(*df.columns)
    assert sorted(hot_keys.anti_join_keys(df, keys_df, "key").collect()) == sorted(
        expected_df.collect()
    )


def test_history_aggregation_uses_more_partitions_for_large_input(
    spark, tmp_path, small_tasks
):
    events = [
        make_event(f"e{n}", f"c{n // 3}", f"{2020 + n % 3}-01-01", 99)
        for n in range(NUM_EVENTS)
    ]
    billing_df = Dataset(spark, write_dataset(tmp_path, billing_events=events)).billing
    examples_df = next_move.build_customer_examples(billing_df)
    assert (
        max(customer_rows_per_task(collect_shuffle_stats(examples_df)))
        < NUM_EVENTS / 16
    )
    split_counts = dict(examples_df.groupBy("is_test").count().collect())
    assert split_counts == {True: NUM_EVENTS // 3, False: NUM_EVENTS // 3}


def test_merge_shuffles_deliveries_and_replaced_events_once(
    spark, data, tmp_path, shuffles
):
    source = Dataset(spark, data)
    store = BillingStore(spark, str(tmp_path))
    store.seed(source.billing)
    store.merge(source.feed)
    id_shuffle_sizes = [
        shuffle.rows
        for shuffle in shuffles
        if "(subscription_id" in shuffle.partitioning
    ]
    assert len(id_shuffle_sizes) == 2 and max(id_shuffle_sizes) < NUM_EVENTS / 5
    store.settle()
    assert max(shuffle.rows for shuffle in shuffles) < NUM_EVENTS / 5
    assert_matches_reference(store.events(), "merge_billing_feed", data)
