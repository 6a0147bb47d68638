"""Helpers for building test inputs and formatting results. All test data is synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampType

from revtally import schemas
from revtally.schemas import Field, TableSpec

Record = Mapping[str, object]

INPUT_TABLES = (
    schemas.BILLING_EVENTS,
    schemas.CUSTOMER_SNAPSHOT,
    schemas.BILLING_FEED,
    schemas.SNAPSHOT_UPDATES,
    schemas.BILLING_CSV_LINES,
    schemas.SNAPSHOT_CSV_LINES,
    schemas.MANUAL_LEDGER,
    schemas.PLAN_PRICES,
    schemas.CONTRACT_TRIAL,
)

PRICE_BOOK = [
    {"plan_name": "starter", "tier": 1, "list_price": 99},
    {"plan_name": "pro", "tier": 2, "list_price": 299},
    {"plan_name": "growth", "tier": 3, "list_price": 499},
]


def make_event(
    event_id: str | None,
    customer_id: str | None,
    event_date: str | date | None,
    amount: object,
    previous_amount: object = None,
    status: str | None = "active",
    plan: str | None = "starter",
    **overrides: object,
) -> dict:
    """Build a billing event. For cancellations, ``end_date`` defaults to ``event_date``."""
    return {
        "subscription_id": event_id,
        "customer_id": customer_id,
        "plan_name": plan,
        "mrr_amount": amount,
        "previous_mrr": previous_amount,
        "status": status,
        "start_date": event_date,
        "end_date": event_date if status == "cancelled" else None,
        **overrides,
    }


def make_customer(
    customer_id: str | None,
    tenure: int | None,
    charges: object,
    churn: str | None = "No",
    contract: str | None = "Month-to-month",
    **overrides: object,
) -> dict:
    """Build a customer snapshot record."""
    return {
        "customer_id": customer_id,
        "tenure": tenure,
        "monthly_charges": charges,
        "churn": churn,
        "contract": contract,
        **overrides,
    }


def make_ledger_entry(event_id: str | None, **overrides: object) -> dict:
    """Build a valid manual ledger entry for a signup, with optional column overrides."""
    movement = {"event_month": "2021-03-01", "mrr_type": "new", "mrr_delta": 10}
    signup = make_event(
        event_id, f"owner of {event_id}", "2021-03-15", 10, data_source="manual"
    )
    return {**signup, **movement, **overrides}


def make_delivery(delivery_id: int, sent_at: str, event: Record) -> dict:
    """Build a feed delivery that upserts a full event record."""
    return {"delivery_id": delivery_id, "sent_at": sent_at, "is_delete": False, **event}


def make_delete_delivery(delivery_id: int, sent_at: str, event_id: str | None) -> dict:
    """Build a feed delivery that deletes an event."""
    return {
        **make_delivery(delivery_id, sent_at, {"subscription_id": event_id}),
        "is_delete": True,
    }


def export_lines(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Build numbered line records for CSV files, prepending a header line to each file."""
    lines = [
        {"file_name": name, "line_no": line_no, "raw_line": line}
        for name, body in files.items()
        for line_no, line in enumerate(["header", *body], start=1)
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def make_arrow_table(spec: TableSpec, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table. Omitted columns are null; dates, UTC times and amounts may be text."""
    typed_records = [
        {f.name: _coerce_value(f, record.get(f.name)) for f in spec.fields}
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(spec.schema))


def make_dataframe(
    spark: SparkSession, spec: TableSpec, records: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, records), spec.schema)


def write_dataset(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        table = make_arrow_table(spec, tables.get(spec.name, []))
        pq.write_table(table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def add_file(data_dir: Path, spec: TableSpec, records: Iterable[Record]) -> None:
    """Atomically add a Parquet file to a table directory."""
    table_dir = data_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(make_arrow_table(spec, records), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def format_rows(df: DataFrame, *columns: str) -> list[str]:
    """Format each row as space-separated values with '-' for null, preserving row order."""
    rows = (df.select(*columns) if columns else df).collect()
    return [
        " ".join("-" if value is None else str(value) for value in row) for row in rows
    ]


def format_sorted_rows(df: DataFrame, *columns: str) -> list[str]:
    return sorted(format_rows(df, *columns))


def _coerce_value(field: Field, value: object) -> object:
    if value is None:
        return None
    if isinstance(field.data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(field.data_type, DateType):
        return date.fromisoformat(str(value))
    if isinstance(field.data_type, TimestampType):
        return datetime.fromisoformat(str(value))
    return value
