"""Table schemas: data types, primary keys, required columns and maximum string lengths.

Spark's readers enforce only the data types. The other constraints are validated by
``operators.constraints`` before anything is loaded.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT_TYPE = DecimalType(10, 2)
DELTA_TYPE = DecimalType(11, 2)


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is measured in Unicode code points."""

    name: str
    data_type: DataType = StringType()
    max_length: int | None = None
    required: bool = False

    @property
    def sql_type(self) -> str:
        return self.data_type.simpleString()


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its ordered columns and primary key."""

    name: str
    key: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


# One row per subscription change. Despite its name, subscription_id identifies the event.
BILLING_EVENTS = TableSpec(
    "billing_events",
    key="subscription_id",
    fields=(
        Field("subscription_id", max_length=50, required=True),
        Field("customer_id", max_length=50, required=True),
        Field("customer_name", max_length=100),
        Field("plan_name", max_length=50),
        Field("mrr_amount", AMOUNT_TYPE, required=True),
        Field("previous_mrr", AMOUNT_TYPE),
        Field("status", max_length=20, required=True),
        Field("start_date", DateType(), required=True),
        Field("end_date", DateType()),
    ),
)

# One row per customer of a product line that records tenure but no dates.
CUSTOMER_SNAPSHOT = TableSpec(
    "customer_snapshot",
    key="customer_id",
    fields=(
        Field("customer_id", max_length=50, required=True),
        Field("gender", max_length=10),
        Field("senior_citizen", ByteType()),
        Field("partner", max_length=5),
        Field("dependents", max_length=5),
        Field("tenure", IntegerType()),
        Field("phone_service", max_length=5),
        Field("multiple_lines", max_length=20),
        Field("internet_service", max_length=20),
        Field("online_security", max_length=20),
        Field("online_backup", max_length=20),
        Field("device_protection", max_length=20),
        Field("tech_support", max_length=20),
        Field("streaming_tv", max_length=20),
        Field("streaming_movies", max_length=20),
        Field("contract", max_length=20),
        Field("paperless_billing", max_length=5),
        Field("payment_method", max_length=40),
        Field("monthly_charges", DecimalType(8, 2)),
        Field("total_charges", max_length=20),
        Field("churn", max_length=5),
    ),
)

# One row per MRR movement. Id and name columns are wider here to allow for source prefixes.
LEDGER = TableSpec(
    "ledger",
    key="subscription_id",
    fields=(
        Field("subscription_id", max_length=80, required=True),
        Field("customer_id", max_length=60, required=True),
        Field("customer_name", max_length=110),
        Field("plan_name", max_length=50),
        Field("mrr_amount", AMOUNT_TYPE, required=True),
        Field("previous_mrr", AMOUNT_TYPE),
        Field("status", max_length=20, required=True),
        Field("start_date", DateType(), required=True),
        Field("end_date", DateType()),
        Field("event_month", DateType(), required=True),
        Field("mrr_type", max_length=20, required=True),
        Field("mrr_delta", DELTA_TYPE, required=True),
        Field("data_source", max_length=20, required=True),
    ),
)

# MRR movements for manually invoiced accounts, entered using the ledger schema.
MANUAL_LEDGER = TableSpec("manual_ledger", key=LEDGER.key, fields=LEDGER.fields)

# Change feed that inserts, updates or deletes billing events. Redeliveries are exact duplicates.
BILLING_FEED = TableSpec(
    "billing_feed",
    key="delivery_id",
    fields=(
        Field("delivery_id", LongType(), required=True),
        Field("sent_at", TimestampType(), required=True),
        Field("is_delete", BooleanType(), required=True),
        *BILLING_EVENTS.fields,
    ),
)

# New versions of snapshot customer records. Redelivered updates are exact duplicates.
SNAPSHOT_UPDATES = TableSpec(
    "snapshot_updates",
    key="update_id",
    fields=(
        Field("update_id", LongType(), required=True),
        Field("extracted_on", DateType(), required=True),
        *CUSTOMER_SNAPSHOT.fields,
    ),
)

PLAN_PRICES = TableSpec(
    "plan_prices",
    key="plan_name",
    fields=(
        Field("plan_name", required=True),
        Field("tier", IntegerType(), required=True),
        Field("list_price", AMOUNT_TYPE, required=True),
    ),
)

# Enrolments in a randomized trial of contract types. The outcome is null if lost to follow-up.
CONTRACT_TRIAL = TableSpec(
    "contract_trial",
    key="enrolment_id",
    fields=(
        Field("enrolment_id", LongType(), required=True),
        Field("customer_id"),
        Field("assigned_contract", required=True),
        Field("churned", BooleanType()),
    ),
)

# Raw CSV exports, one row per line. Line 1 of each file is the header.
_LINE_FIELDS = (
    Field("line_id", LongType(), required=True),
    Field("file_name", required=True),
    Field("line_no", IntegerType(), required=True),
    Field("raw_line", required=True),
)
BILLING_CSV_LINES = TableSpec("billing_csv_lines", key="line_id", fields=_LINE_FIELDS)
SNAPSHOT_CSV_LINES = TableSpec("snapshot_csv_lines", key="line_id", fields=_LINE_FIELDS)

# Categorical customer attributes in the snapshot, excluding the key, measures and churn label.
SNAPSHOT_ATTRIBUTES = tuple(
    name
    for name in CUSTOMER_SNAPSHOT.columns
    if name
    not in ("customer_id", "tenure", "monthly_charges", "total_charges", "churn")
)

# Service flags in the snapshot, set to 'Yes' when the customer subscribes to the service.
SNAPSHOT_SERVICES = (
    "phone_service",
    "multiple_lines",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
