"""A small synthetic dataset of edge cases: ties, nulls, duplicates and malformed rows."""

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from revtally import schemas
from revtally.schemas import TableSpec
from tests.building import (
    PRICE_BOOK,
    make_customer,
    make_delivery,
    make_event,
    export_lines,
    make_delete_delivery,
)

_STATUSES = ["active"] * 8 + ["cancelled"] * 4 + ["reactivation"] * 2
_UNKNOWN_STATUSES = [
    "ACTIVE",
    "Cancelled",
    "REACTIVATION",
    " active",
    "",
    "paused",
    "new",
]
_PLANS = ["starter", "pro", "growth"] * 3 + [
    None,
    "",
    "Pro",
    "free",
    "other",
    "churned",
    "all",
]
_AMOUNTS = [
    "99",
    "299",
    "499",
    "799",
    "999",
    "0",
    "-50.25",
    "0.01",
    "123.45",
    "99999999.99",
]
_NAMES = [
    None,
    "",
    "  ",
    "Ä & Ö",
    " ä & ö ",
    'say "hi"',
    "a,b",
    "back\\slash",
    "工房",
    " pad",
]
_ANSWERS = ["Yes", "No"] * 4 + [" yes", "NO ", "", " ", None]
_CONTRACTS = ["Month-to-month"] * 4 + [
    "One year",
    "Two year",
    " ONE YEAR",
    "Three year",
    "",
    None,
]
_TENURES = [None, -14, -1, 0, 0, 1, 2, 3, 4, 7, 12, 13, 30, 72, 73, 74, 90]
_CHARGES = [None, "0", "-5", "20.25", "20.25", "50.50", "70", "70", "99", "999999.99"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, enforcing little beyond key and required-column constraints."""
    rng = Random(seed)
    billing = [_random_event(rng, f"e{number}") for number in range(400)]
    # Ids whose UTF-16 and code point sort orders differ, and one that collides with a snapshot id.
    billing += [
        make_event(i, "tied", "2020-03-03", n + 1)
        for n, i in enumerate(["￮", "😀", ""])
    ]
    billing += [make_event("t_p1_m001", "tel_p1", "2018-11-30", 10)]
    billing += [make_event("lone", "c1", "2023-09-09", 5, None, "cancelled")]
    snapshot = [_random_customer(rng, f"p{number}") for number in range(2, 120)]
    snapshot += [make_customer(i, 5, 30, "Yes") for i in ("p1", " p1", "p1 ", "")]
    snapshot += [
        make_customer(f"far{t}", t, 30, "Yes")
        for t in (2**31 - 1, -(2**31), 95772, -1429)
    ]
    return {
        "billing_events": billing,
        "customer_snapshot": snapshot,
        "billing_feed": _with_duplicates(
            rng, [_random_delivery(rng, n) for n in range(160)]
        ),
        "snapshot_updates": _with_duplicates(
            rng, [_random_update(rng, n) for n in range(160)]
        ),
        "manual_ledger": _with_duplicates(rng, [_entry(rng) for _ in range(90)]),
        "billing_csv_lines": _make_csv_export(
            rng,
            schemas.BILLING_EVENTS,
            [_random_event(rng, f"x{rng.randrange(300)}") for _ in range(150)],
        ),
        "snapshot_csv_lines": _make_csv_export(
            rng,
            schemas.CUSTOMER_SNAPSHOT,
            [_random_customer(rng, f"q{rng.randrange(200)}") for _ in range(100)],
        ),
        "plan_prices": [*PRICE_BOOK, {"plan_name": "free", "tier": 0, "list_price": 0}],
        "contract_trial": [_random_enrolment(rng, number) for number in range(40)],
    }


def _random_enrolment(rng: Random, enrolment_id: int) -> dict:
    return {
        "enrolment_id": enrolment_id,
        "customer_id": rng.choice([None, "p1", " p1", "unknown"]),
        "assigned_contract": rng.choice(
            ["Month-to-month", "One year", " one YEAR", ""]
        ),
        "churned": rng.choice([None, True, False]),
    }


def _random_event(rng: Random, event_id: str | None) -> dict:
    customer_id = rng.choice(
        ["hot", f"c{rng.randrange(25)}", f"tel_p{rng.randrange(40)}"]
    )
    # Leave gaps between active months, and use offsets that hit the 30- and 90-day boundaries.
    month = date(rng.randrange(2019, 2023), rng.choice([1, 2, 7, 12]), 1)
    event_date = month + timedelta(rng.choice([0, 0, 27, 30, 31, 90, 91]))
    return make_event(
        event_id,
        customer_id,
        event_date,
        rng.choice(_AMOUNTS),
        rng.choice([None] * 4 + _AMOUNTS),
        rng.choice(_STATUSES * 2 + _UNKNOWN_STATUSES),
        rng.choice(_PLANS),
        customer_name=rng.choice([customer_id] * 40 + _NAMES),
        end_date=rng.choice([None, None, event_date]),
    )


def _random_customer(rng: Random, customer_id: str | None) -> dict:
    return {
        **{name: rng.choice(_ANSWERS) for name in schemas.SNAPSHOT_ATTRIBUTES},
        "senior_citizen": rng.choice([0, 0, 1, 2, None]),
        "internet_service": rng.choice(
            ["Copper", "Fibre", " fibre", "Wireless", "No", None]
        ),
        **make_customer(
            customer_id,
            rng.choice(_TENURES),
            rng.choice(_CHARGES),
            rng.choice(_ANSWERS + ["No"] * 6),
            rng.choice(_CONTRACTS),
        ),
    }


def _random_delivery(rng: Random, delivery_id: int) -> dict:
    # Some deliveries land exactly on the week boundary (Monday 00:00), and some weeks have none.
    week_start = datetime(2023, 1, 2) + timedelta(weeks=rng.choice([0, 1, 4, 5]))
    sent_at = str(
        week_start + timedelta(microseconds=rng.choice([-1, 0, 1, 4 * 10**11]))
    )
    event_id = rng.choice([f"e{rng.randrange(370, 430)}"] * 9 + ["lone", "t_p1_m001"])
    if rng.random() < 0.25:
        delivery = make_delete_delivery(delivery_id, sent_at, event_id)
    else:
        delivery = make_delivery(delivery_id, sent_at, _random_event(rng, event_id))
    return _maybe_corrupt(rng, delivery, schemas.BILLING_EVENTS)


def _random_update(rng: Random, update_id: int) -> dict:
    update = _random_customer(rng, f"p{rng.randrange(100, 135)}")
    if rng.random() < 0.4:
        update |= {"contract": None, "monthly_charges": "70", "churn": "No"}
    update |= {
        "update_id": update_id,
        "extracted_on": date(2025, rng.randrange(3, 8), 15),
    }
    return _maybe_corrupt(rng, update, schemas.CUSTOMER_SNAPSHOT)


def _entry(rng: Random) -> dict:
    entry = _random_event(rng, rng.choice("mmme") + str(rng.randrange(120)))
    entry |= {
        "event_month": rng.choice(
            [date(2021, 1, 1), date(2021, 1, 17), date(2030, 5, 1)]
        ),
        "mrr_type": rng.choice(["new", "NEW", "churn", "Churn", "expansion", " new"]),
        "mrr_delta": rng.choice(_AMOUNTS),
        "data_source": "manual",
    }
    return _maybe_corrupt(rng, entry, schemas.LEDGER)


def _maybe_corrupt(rng: Random, record: dict, spec: TableSpec) -> dict:
    """Occasionally set one column to null, or to a string at or one over its maximum length."""
    if rng.random() > 0.3:
        return record
    field = rng.choice(spec.fields)
    boundary_values = (
        ["😀" * (field.max_length + extra) for extra in (0, 1)]
        if field.max_length
        else []
    )
    return {**record, field.name: rng.choice([None, *boundary_values])}


def _with_duplicates(rng: Random, records: list) -> list:
    all_records = records + rng.choices(records, k=len(records) // 8)
    rng.shuffle(all_records)
    return all_records


def _make_csv_export(rng: Random, spec: TableSpec, records: list[dict]) -> list[dict]:
    records = _with_duplicates(rng, [_maybe_corrupt(rng, r, spec) for r in records])
    lines = []
    for record in records:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            map(record.get, spec.columns)
        )
        line = buffer.getvalue()
        if rng.random() < 0.3:
            pos = rng.randrange(len(line))
            line = (
                line[:pos] + rng.choice(['"', ",", " ", "9", "", "-"]) + line[pos + 1 :]
            )
        lines.append(line)
    lines += ["", "# a comment", ",".join(spec.columns)]
    return export_lines({"a.csv": lines[::2], "b.csv": lines[1::2], "empty.csv": []})
