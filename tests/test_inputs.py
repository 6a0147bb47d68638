import pytest

from revtally.plans import changes, loading, marts
from tests.building import (
    make_customer,
    make_delivery,
    make_event,
    format_rows,
    write_dataset,
)


def test_reads_csv_columns_by_position(spark, tmp_path):
    csv_text = 'a,b,c,d,e,f,g,h,i\ns,c,"Alder, Inc.",,99,,active,2020-01-31,\n'
    (tmp_path / "billing_events.csv").write_text(csv_text)
    events_df = loading.read_billing_events(spark, str(tmp_path))
    assert format_rows(events_df) == ["s c Alder, Inc. - 99.00 - active 2020-01-31 -"]


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    csv_text = f"header\r\np,,0,,,1,{',' * 12}70.00,,Yes\r\n"
    (tmp_path / "customer_snapshot.csv").write_bytes(csv_text.encode())
    assert format_rows(
        loading.read_customer_snapshot(spark, str(tmp_path)), "churn"
    ) == ["Yes"]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table customer_snapshot"):
        loading.read_customer_snapshot(spark, str(tmp_path))


def test_reports_read_only_committed_merges(spark, tmp_path, stop_before_commit):
    data = write_dataset(
        tmp_path,
        billing_events=[make_event("e", "c", "2019-01-05", 1)],
        billing_feed=[
            make_delivery(1, "2025-03-01", make_event("e", "c", "2019-01-05", 2))
        ],
        customer_snapshot=[make_customer("p", 1, 10)],
        snapshot_updates=[
            make_customer("p", 1, 20, update_id=1, extracted_on="2025-03-01")
        ],
    )
    stop_before_commit("billing_changes")
    with pytest.raises(RuntimeError, match="stopped"):
        changes.merge_billing_feed(spark, data, data)
    assert format_rows(marts.monthly_movements(spark, data), "new_mrr") == ["11.00"]
    changes.merge_billing_feed(spark, data, data)
    changes.merge_snapshot_updates(spark, data, data)
    assert format_rows(marts.monthly_movements(spark, data), "new_mrr") == ["22.00"]
