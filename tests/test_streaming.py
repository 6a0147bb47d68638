"""Check that streaming results are correct regardless of batching, arrival order and restarts."""

import os
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from revtally.plans import streams
from revtally.schemas import BILLING_EVENTS, BILLING_FEED
from revtally.sources.inputs import read_stream, create_small_dataframe
from revtally.sources.stored import StoredTable
from revtally.streaming import keyed
from revtally.streaming.billing_jobs import ChangeBursts, CustomerState
from revtally.streaming.feed_jobs import FeedUpsert
from tests.awkward import generate_edge_case_tables
from tests.building import (
    INPUT_TABLES,
    add_file,
    make_delivery,
    make_event,
    format_sorted_rows,
)
from tests.comparing import assert_matches_reference

# Each entry is (job, streaming source table, last table committed in each micro-batch).
JOBS = [
    (streams.stream_ledger_ingest, BILLING_FEED, "table"),
    (streams.stream_feed_upsert, BILLING_FEED, "table"),
    (streams.stream_feed_health, BILLING_FEED, "seen_deliveries"),
    (streams.stream_mrr_waterfall, BILLING_EVENTS, "counted_customers"),
    (streams.stream_customer_state, BILLING_EVENTS, "table"),
    (streams.stream_rolling_churn, BILLING_EVENTS, "table"),
    (streams.stream_change_bursts, BILLING_EVENTS, "table"),
    (streams.stream_discount_watch, BILLING_EVENTS, "table"),
]


@pytest.mark.parametrize(
    ("job", "streamed", "last_table"), JOBS, ids=[j[0].__name__ for j in JOBS]
)
def test_result_is_independent_of_batching_and_restarts(
    spark, tmp_path, stop_before_commit, stop_after_commit, job, streamed, last_table
):
    tables = generate_edge_case_tables(seed=3)
    data_dir = tmp_path / "in"
    for spec in set(INPUT_TABLES) - {streamed}:
        add_file(data_dir, spec, tables[spec.name])
    rows = tables[streamed.name]
    Random(0).shuffle(rows)

    def run():
        return job(spark, str(data_dir), str(tmp_path / "out"))

    add_file(data_dir, streamed, rows[0::3])
    run()
    for part, inject_failure in enumerate(
        [stop_before_commit, stop_after_commit], start=1
    ):
        add_file(data_dir, streamed, rows[part::3])
        inject_failure(last_table)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run()
    assert_matches_reference(run(), job.__name__, str(data_dir))


def test_late_event_merges_two_bursts(spark, tmp_path):
    days = ["2020-01-01", "2020-01-01", "2020-01-31", "2020-03-31", "2020-04-01"]
    add_file(
        tmp_path,
        BILLING_EVENTS,
        [make_event(str(n), "c", day, 1) for n, day in enumerate(days)],
    )
    job = ChangeBursts(spark, str(tmp_path / "out"))
    query = job.start(read_stream(spark, str(tmp_path), BILLING_EVENTS))
    try:
        query.processAllAvailable()
        assert format_sorted_rows(job.result()) == [
            "c 2020-01-01 2020-01-31 3 3.00 False"
        ]
        add_file(
            tmp_path,
            BILLING_EVENTS,
            [make_event("late", "c", "2020-03-01", 1, 1, "cancelled")],
        )
        query.processAllAvailable()
        assert format_sorted_rows(job.result()) == [
            "c 2020-01-01 2020-04-01 6 4.00 True"
        ]
    finally:
        query.stop()


def test_backlog_micro_batches_write_only_affected_customers(spark, tmp_path):
    add_file(
        tmp_path, BILLING_EVENTS, [make_event(c, c, "2020-05-01", 5) for c in "abc"]
    )
    add_file(
        tmp_path,
        BILLING_EVENTS,
        [make_event("older", "a", "2020-01-01", 1, 1, "cancelled")],
    )
    job = CustomerState(spark, str(tmp_path / "out"))
    states = job.catch_up(
        read_stream(spark, str(tmp_path), BILLING_EVENTS, files_per_batch=1)
    )
    assert format_sorted_rows(states)[0] == "a a 2020-05-01 starter True 5.00 2 1"
    assert (states.count(), job.table.read().count()) == (3, 4)


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    add_file(tmp_path, BILLING_EVENTS, [make_event("first", "a", "2020-05-01", 5)])
    streams.stream_customer_state(spark, str(tmp_path), str(tmp_path / "out"))
    add_file(tmp_path, BILLING_EVENTS, [make_event("restored", "b", "2019-05-01", 5)])
    os.utime(max((tmp_path / "billing_events.parquet").iterdir()), (10**9, 10**9))
    assert (
        streams.stream_customer_state(
            spark, str(tmp_path), str(tmp_path / "out")
        ).count()
        == 2
    )


def test_stream_with_empty_source_returns_no_rows_and_can_resume(spark, tmp_path):
    (tmp_path / "billing_events.parquet").mkdir()
    assert streams.stream_customer_state(
        spark, str(tmp_path), str(tmp_path / "out")
    ).isEmpty()
    add_file(tmp_path, BILLING_EVENTS, [make_event("e", "c", "2020-05-01", 5)])
    assert (
        streams.stream_customer_state(
            spark, str(tmp_path), str(tmp_path / "out")
        ).count()
        == 1
    )


@pytest.mark.parametrize(("job", "streamed"), [job[:2] for job in JOBS])
def test_rejects_missing_or_stored_table_source(spark, tmp_path, job, streamed):
    for spec in set(INPUT_TABLES) - {streamed}:
        add_file(tmp_path, spec, [])
    with pytest.raises(FileNotFoundError, match=f"no {streamed.name}.parquet"):
        job(spark, str(tmp_path))
    StoredTable(spark, f"{tmp_path}/{streamed.name}").replace(spark.range(1))
    with pytest.raises(FileNotFoundError, match=f"{streamed.name} as a stored table"):
        job(spark, str(tmp_path))


def test_correction_batch_writes_only_changed_rows(spark, billing, feed, tmp_path):
    days = [f"{year}-{month:02d}-15" for year in (2020, 2021) for month in range(1, 13)]
    events = billing(
        *(make_event(f"{day} {n}", "c", day, 10) for day in days for n in range(50))
    )
    job = FeedUpsert(spark, str(tmp_path), events)

    def apply_monthly_corrections(batch_id: int) -> None:
        corrections = (make_event(f"{day} 0", "c", day, 11 + batch_id) for day in days)
        deliveries = (
            make_delivery(100 * batch_id + n, "2025-03-01", row)
            for n, row in enumerate(corrections)
        )
        job.store_batch(feed(*deliveries), batch_id)
        monthly_totals = format_sorted_rows(job.result(), "events", "movement_mrr")
        assert monthly_totals == [f"50 {501 + batch_id}.00"] * 24

    job.billing.seed(events)
    base_files = job.billing.table.files()
    apply_monthly_corrections(0)
    apply_monthly_corrections(1)
    assert (job.billing.table.files(), job.billing.changes.read_added().count()) == (
        base_files,
        24,
    )
    # This batch takes the pending changes past 5% of the base table, so they are merged into it.
    apply_monthly_corrections(2)
    assert (
        spark.read.parquet(job.billing.table.path).filter("mrr_amount = 13").count()
        == 24
    )


def test_compaction_keeps_latest_rows_per_key(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    batches = [[("a", 1), ("a", 2), (None, 3)], [("b", 4), (None, 5)], [("a", 6)]]
    for batch_id, batch in enumerate(batches):
        batch = create_small_dataframe(spark, batch, "key string, value int")
        keyed.upsert_batch(table, batch, ["key"], batch_id, compact_after=2)
    assert table.files() == table.latest().added
    assert format_sorted_rows(table.read(), "key", "value") == ["- 5", "a 6", "b 4"]
    assert table.has_reached(2)
