import pytest

from revtally.operators import ledger_store
from revtally.operators.constraints import ConstraintError
from revtally.operators.merging import BillingStore, SnapshotStore
from revtally.operators.snapshot_history import (
    derive_change_movements,
    snapshot_history,
)
from revtally.operators.staging import build_ledger
from revtally.plans.changes import append_ledger_entries
from revtally.schemas import LEDGER, SNAPSHOT_UPDATES
from revtally.sources.stored import StoredTable
from tests.awkward import generate_edge_case_tables
from tests.building import (
    make_customer,
    make_delivery,
    make_ledger_entry,
    make_event,
    make_dataframe,
    format_sorted_rows,
    make_delete_delivery,
    write_dataset,
)
from tests.comparing import assert_matches_reference

EARLY = "2025-03-01 08:00"
LATE = "2025-03-02 08:00"


def test_billing_merge_is_idempotent_and_independent_of_batching(
    spark, billing, feed, tmp_path
):
    tables = generate_edge_case_tables(seed=2)
    newest_first = sorted(
        tables["billing_feed"], key=lambda row: row["sent_at"], reverse=True
    )
    store = BillingStore(spark, str(tmp_path))
    store.seed(billing(*tables["billing_events"]))
    for batch in (newest_first[40:100], newest_first[:60], newest_first[90:]):
        store.merge(feed(*batch))
    data_dir = write_dataset(tmp_path / "in", **tables)
    assert_matches_reference(store.events(), "merge_billing_feed", data_dir)

    state_before = store.table.latest(), store.changes.latest()
    quarantined_ids = format_sorted_rows(store.quarantine.read(), "delivery_id")
    store.merge(feed(*newest_first))
    assert (store.table.latest(), store.changes.latest()) == state_before
    assert format_sorted_rows(store.quarantine.read(), "delivery_id") == sorted(
        set(quarantined_ids)
    )


def test_stale_upsert_does_not_undo_newer_delete(spark, billing, feed, tmp_path):
    store = BillingStore(spark, str(tmp_path))
    store.seed(
        billing(
            make_event("quiet", "c", "2019-01-01", 1),
            make_event("gone", "c", "2020-01-01", 2),
        )
    )
    initial_files = store.table.files()
    store.merge(
        feed(
            make_delete_delivery(2, LATE, "gone"),
            make_delete_delivery(3, LATE, "unknown"),
        )
    )
    store.merge(
        feed(
            make_delivery(4, EARLY, make_event("gone", "c", "2020-01-01", 3)),
            make_delivery(5, EARLY, make_event("unknown", "c", "2020-01-01", 4)),
            make_delivery(6, LATE, make_event("quiet", "c", None, 5)),
        )
    )
    assert format_sorted_rows(store.events(), "subscription_id", "mrr_amount") == [
        "quiet 1.00"
    ]
    assert store.table.files() == initial_files
    rejected_df = store.quarantine.read()
    assert format_sorted_rows(rejected_df, "delivery_id", "reason") == [
        "6 start_date: not_null"
    ]


def test_insert_does_not_rewrite_existing_files(spark, billing, feed, tmp_path):
    store = BillingStore(spark, str(tmp_path))
    store.seed(billing(make_event("old", "c", "2020-01-01", 1)))
    initial_files = set(store.events().inputFiles())
    store.merge(feed(make_delivery(1, EARLY, make_event("new", "c", "2020-01-02", 2))))
    assert initial_files < set(store.events().inputFiles())
    store.merge(feed(make_delete_delivery(2, LATE, "old")))
    assert format_sorted_rows(store.events(), "subscription_id") == ["new"]


@pytest.mark.parametrize("stop", ["stop_before_commit", "stop_after_commit"])
def test_interrupted_merge_leaves_table_unchanged(
    spark, billing, feed, tmp_path, request, stop
):
    store = BillingStore(spark, str(tmp_path))
    store.seed(billing(make_event("e", "c", "2020-01-01", 1)))
    correction_df = feed(make_delivery(1, EARLY, make_event("e", "c", "2020-02-01", 2)))
    request.getfixturevalue(stop)("billing_changes")
    with pytest.raises(RuntimeError, match="stopped"):
        store.merge(correction_df)
    assert format_sorted_rows(store.events(), "mrr_amount") == ["1.00"]
    store.merge(correction_df)
    assert format_sorted_rows(store.events(), "mrr_amount") == ["2.00"]


def test_snapshot_merge_is_independent_of_batching(spark, snapshot, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    updates = tables["snapshot_updates"]
    store = SnapshotStore(spark, str(tmp_path))
    store.seed(snapshot(*tables["customer_snapshot"]))
    for batch in (updates[70:], updates[:90], updates[30:50]):
        store.merge(make_dataframe(spark, SNAPSHOT_UPDATES, batch))
    data_dir = write_dataset(tmp_path / "in", **tables)
    assert_matches_reference(store.customers(), "merge_snapshot_updates", data_dir)


def test_history_orders_late_arriving_updates_by_extract_date(spark, snapshot):
    def make_update(
        update_id: int, extracted_on: str, charges: int, churn: str
    ) -> dict:
        return make_customer(
            "p", 1, charges, churn, update_id=update_id, extracted_on=extracted_on
        )

    updates = [
        make_update(1, "2025-05-01", 30, "No"),
        make_update(2, "2025-04-01", 20, "Yes"),
        make_update(3, "2025-03-01", 10, "No"),
    ]
    inputs = snapshot(make_customer("p", 1, 10)), make_dataframe(
        spark, SNAPSHOT_UPDATES, updates
    )
    history_df = snapshot_history(*inputs)
    assert format_sorted_rows(
        history_df, "version_no", "monthly_charges", "valid_from", "valid_to"
    ) == [
        "1 10.00 - 2025-04-01",
        "2 20.00 2025-04-01 2025-05-01",
        "3 30.00 2025-05-01 -",
    ]
    movements = format_sorted_rows(
        derive_change_movements(*inputs), "mrr_type", "mrr_delta"
    )
    assert movements == ["churn -10.00", "reactivation 30.00"]


@pytest.fixture
def ledger(spark, billing, snapshot, tmp_path) -> StoredTable:
    events_df = billing(
        make_event("t_p_m001", "c", "2019-01-05", 1),
        make_event("moves", "c", "2019-02-05", 2),
        make_event("resent", "c", "2019-03-05", 3),
    )
    table = ledger_store.get_ledger_table(spark, str(tmp_path))
    table.replace(build_ledger(events_df, snapshot(make_customer("p", 1, 10))))
    return table


def test_apply_feed_rewrites_only_changed_partitions(ledger, feed, stop_before_commit):
    deliveries_df = feed(
        make_delete_delivery(1, EARLY, "t_p_m001"),
        make_delivery(2, EARLY, make_event("moves", "c", "2019-04-05", 2)),
        make_delivery(3, EARLY, make_event("resent", "c", "2019-03-05", 3)),
    )
    march_files = ledger.read(["2019-03-01"]).inputFiles()
    stop_before_commit("ledger")
    with pytest.raises(RuntimeError, match="stopped"):
        ledger_store.apply_feed(ledger, deliveries_df)

    assert sorted(ledger_store.apply_feed(ledger, deliveries_df)) == [
        "2019-01-01",
        "2019-02-01",
        "2019-04-01",
    ]
    assert format_sorted_rows(
        ledger.read(), "event_month", "subscription_id", "data_source"
    ) == [
        "2019-01-01 t_p_m001 telco",
        "2019-03-01 resent stripe",
        "2019-04-01 moves stripe",
    ]
    assert ledger.read(["2019-03-01"]).inputFiles() == march_files
    assert ledger.read(["2019-02-01"]).inputFiles() == []
    assert ledger_store.apply_feed(ledger, deliveries_df) == []


def test_append_quarantines_invalid_entries_and_is_idempotent(spark, ledger, tmp_path):
    entries = [
        make_ledger_entry("fine", mrr_delta=-10),
        make_ledger_entry("fine", mrr_delta=-10),
        make_ledger_entry("fine", status=None),
        make_ledger_entry("moves"),
        make_ledger_entry("clash", plan_name=None),
        make_ledger_entry("clash", plan_name=""),
    ]
    entries = make_dataframe(spark, LEDGER, entries)
    quarantine = StoredTable(spark, f"{tmp_path}/refused")
    appended_df = ledger_store.append_entries(ledger, entries, quarantine)
    assert format_sorted_rows(appended_df, "subscription_id", "mrr_delta") == [
        "fine -10.00"
    ]
    assert format_sorted_rows(quarantine.read(), "subscription_id", "reason") == [
        "clash subscription_id: primary_key",
        "clash subscription_id: primary_key",
        "fine status: not_null",
        "moves subscription_id: already_in_ledger",
    ]
    assert ledger_store.append_entries(ledger, entries, quarantine).isEmpty()
    assert ledger.read().count() == 5


def test_strict_append_is_atomic(spark, ledger, tmp_path):
    quarantine = StoredTable(spark, f"{tmp_path}/refused")
    state_before = ledger.latest()
    entries_df = make_dataframe(
        spark, LEDGER, [make_ledger_entry("fine"), make_ledger_entry("moves")]
    )
    with pytest.raises(ConstraintError, match="already_in_ledger"):
        ledger_store.append_entries(ledger, entries_df, quarantine, strict=True)
    assert ledger.latest() == state_before and not quarantine.exists()
    valid_df = entries_df.filter("subscription_id = 'fine'")
    assert (
        ledger_store.append_entries(ledger, valid_df, quarantine, strict=True).count()
        == 1
    )


def test_failed_strict_job_does_not_create_ledger(spark, tmp_path):
    events = [make_event("e", "c", "2020-01-01", 1)]
    data_dir = write_dataset(
        tmp_path / "in", billing_events=events, manual_ledger=[make_ledger_entry("e")]
    )
    with pytest.raises(ConstraintError, match="already_in_ledger"):
        append_ledger_entries(spark, data_dir, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_events_violating_constraints_are_not_materialized(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/events", "event_month")
    with pytest.raises(ConstraintError, match="primary_key"):
        ledger_store.materialize_events(
            make_dataframe(spark, LEDGER, [make_ledger_entry("a")] * 2), table
        )
    assert not table.exists()
    assert (
        ledger_store.materialize_events(
            make_dataframe(spark, LEDGER, [make_ledger_entry("a")]), table
        ).count()
        == 1
    )
