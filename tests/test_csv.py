"""Tests for CSV loading and export. All lines are synthetic; many are deliberately malformed."""

import csv
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from revtally.operators.csv_load import parse_lines
from revtally.plans import loading
from revtally.schemas import BILLING_CSV_LINES, BILLING_EVENTS, CUSTOMER_SNAPSHOT
from revtally.sources.csv_files import export_csv, read_csv, read_lines
from revtally.sources.stored import StoredTable
from revtally.sources.workspace import materialize
from tests.building import (
    make_event,
    export_lines,
    make_dataframe,
    format_sorted_rows,
    write_dataset,
)


def make_billing_line(name="n", amount="99", day="2020-02-29", event_id="s") -> str:
    return f"{event_id},c,{name},p,{amount},,active,{day},"


def make_snapshot_line(senior="0", tenure="1", charges="10", billed="10") -> str:
    return f"c,,{senior},,,{tenure},{',' * 12}{charges},{billed},No"


def parse_csv_lines(spark, spec, lines: list[str]) -> list:
    parsed_df = parse_lines(
        make_dataframe(spark, BILLING_CSV_LINES, export_lines({"f": lines})), spec
    )
    # Drop start_date before collecting: the invalid dates include year 0000, which Python
    # cannot represent.
    return (
        parsed_df.filter("line_no > 1").orderBy("line_no").drop("start_date").collect()
    )


def test_billing_lines_report_first_applicable_rejection_reason(spark):
    bad_amounts = [
        "1.234",
        "123456789",
        "+1",
        ".5",
        "5.",
        " 5",
        "1e2",
        "٣",
        "NaN",
        '"5\n"',
    ]
    bad_dates = [
        "2021-02-29",
        "2020-2-29",
        "2020-02-29 ",
        "0000-01-01",
        "20200229",
        "2020-13-01",
    ]
    expected_reasons = {
        make_billing_line(amount="-12345678.9"): None,
        make_billing_line(name="😀" * 100): None,
        make_billing_line(name="x" * 101): "customer_name: max_length",
        make_billing_line(name='"' + '""' * 50_000 + '"'): "customer_name: max_length",
        make_billing_line(amount='""'): "mrr_amount: not_null",
        ",".join(BILLING_EVENTS.columns): "mrr_amount: format",
        **{
            make_billing_line(amount=amount): "mrr_amount: format"
            for amount in bad_amounts
        },
        **{make_billing_line(day=day): "start_date: format" for day in bad_dates},
        **{
            make_billing_line(name=name): "malformed"
            for name in ['a"b', '"a"b', '"a', ' "a"', "a,b"]
        },
        **{line: "malformed" for line in ["", "# note", make_billing_line()[:-1]]},
    }
    rows = parse_csv_lines(spark, BILLING_EVENTS, list(expected_reasons))
    assert {row.raw_line: row.reason for row in rows} == expected_reasons


def test_fields_are_unquoted_but_not_trimmed(spark):
    expected_names = {
        '"a,b"': "a,b",
        '""""': '"',
        '"""a"",""b"""': '"a","b"',
        " a ": " a ",
        '""': None,
    }
    rows = parse_csv_lines(
        spark, BILLING_EVENTS, [make_billing_line(name=name) for name in expected_names]
    )
    assert [row.customer_name for row in rows] == list(expected_names.values())


def test_snapshot_numeric_fields_must_fit_column_types(spark):
    expected_reasons = {
        make_snapshot_line(senior="-128", tenure="0000000000007", billed=" "): None,
        make_snapshot_line(senior="128"): "senior_citizen: format",
        make_snapshot_line(tenure="2147483648"): "tenure: format",
        make_snapshot_line(tenure="1.0"): "tenure: format",
        make_snapshot_line(charges="1000000"): "monthly_charges: format",
    }
    rows = parse_csv_lines(spark, CUSTOMER_SNAPSHOT, list(expected_reasons))
    assert [row.reason for row in rows] == list(expected_reasons.values())
    assert (rows[0].senior_citizen, rows[0].tenure, rows[0].total_charges) == (
        -128,
        7,
        " ",
    )


def test_load_deduplicates_identical_rows_and_quarantines_key_conflicts(
    spark, tmp_path
):
    files = {
        "a.csv": [
            make_billing_line(event_id="same"),
            make_billing_line(event_id="clash"),
            "cut off",
        ],
        "b.csv": [
            make_billing_line(event_id='"same"', amount="99.00"),
            make_billing_line(event_id="clash", amount="98"),
            make_billing_line(event_id="same", amount="bad"),
        ],
    }
    data_dir = write_dataset(tmp_path / "in", billing_csv_lines=export_lines(files))
    loaded_df = loading.load_billing_csv(spark, data_dir, str(tmp_path))
    assert format_sorted_rows(loaded_df) == ["same c n p 99.00 - active 2020-02-29 -"]
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine/billing_events").read()
    assert format_sorted_rows(quarantine_df, "file_name", "line_no", "reason") == [
        "a.csv 3 subscription_id: primary_key",
        "a.csv 4 malformed",
        "b.csv 3 subscription_id: primary_key",
        "b.csv 4 mrr_amount: format",
    ]
    assert format_sorted_rows(quarantine_df, "raw_line") == sorted(
        files["a.csv"][1:] + files["b.csv"][1:]
    )
    audit_df = loading.billing_load_audit(spark, data_dir)
    assert format_sorted_rows(audit_df) == ["a.csv 4 1 1 0 1 1", "b.csv 4 1 0 1 1 1"]


def test_line_numbers_continue_across_file_splits(spark, configure, tmp_path):
    (tmp_path / "long.csv").write_text("".join(f"line {n}\r\n" for n in range(1, 501)))
    (tmp_path / "short.csv").write_text("line 1\n\nline 3")
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = read_lines(spark, str(tmp_path), materialize).collect()
    assert len(lines) == 503
    assert all(row.raw_line in ("", f"line {row.line_no}") for row in lines)


def test_load_cleans_up_checkpoint_files(spark, tmp_path):
    (tmp_path / "billing_csv").mkdir()
    (tmp_path / "billing_csv" / "a.csv").write_text(f"header\n{make_billing_line()}\n")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert (
        loading.load_billing_csv(spark, str(tmp_path), str(tmp_path / "out")).count()
        == 1
    )
    assert set(checkpoint_dir.iterdir()) == paths_before


@settings(max_examples=4)
@given(
    st.lists(
        st.none() | st.text(" ,\"\\\n\r\t#'aÄ工😀\0\ufeff"), min_size=30, max_size=100
    )
)
@example(
    [
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "a\rb",
        "\n",
        " a ",
        "null",
        "\\N",
        "a\\",
    ]
)
def test_export_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    events = [
        make_event(text, str(n), "0001-01-01", "-0.1", plan=text)
        for n, text in enumerate(texts)
    ]
    path = str(tmp_path_factory.mktemp("export"))
    exported_df = export_csv(
        make_dataframe(spark, BILLING_EVENTS, events), BILLING_EVENTS, path
    )
    expected = [{name: value or None for name, value in row.items()} for row in events]
    assert set(exported_df.collect()) == set(
        make_dataframe(spark, BILLING_EVENTS, expected).collect()
    )
    assert exported_df.count() == len(texts)


def test_export_overwrites_previous_output_and_writes_standard_csv(
    spark, billing, tmp_path, next_run
):
    export_csv(
        billing(make_event("old", "c", "2020-01-01", 1)), BILLING_EVENTS, str(tmp_path)
    )
    next_run()
    events_df = billing(
        make_event("new", "c", "2020-01-02", "0.5", customer_name=' "A",\r\nB')
    )
    export_csv(events_df, BILLING_EVENTS, str(tmp_path))
    (csv_path,) = tmp_path.rglob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file, strict=True)) == [
            BILLING_EVENTS.columns,
            [
                "new",
                "c",
                ' "A",\r\nB',
                "starter",
                "0.50",
                "",
                "active",
                "2020-01-02",
                "",
            ],
        ]
    assert (
        read_csv(spark, str(tmp_path), BILLING_EVENTS).collect() == events_df.collect()
    )


def test_read_csv_fails_fast_on_malformed_record(spark, tmp_path):
    (tmp_path / "bad.csv").write_text(f"header\n{make_billing_line(amount='lots')}\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), BILLING_EVENTS).collect()
