import pytest

from revtally.operators.constraints import count_violations
from revtally.plans.steps import store_test_results
from revtally.schemas import LEDGER
from revtally.sources.stored import StoredTable
from tests.building import make_ledger_entry, make_dataframe, format_sorted_rows

# Deliberately invalid synthetic ledger rows: data test number n has n failures.
INVALID_ENTRIES = [
    make_ledger_entry("1a", customer_id="twice"),
    make_ledger_entry("1b", customer_id="twice", mrr_type="NEW"),
    *(make_ledger_entry(f"2-{n}", mrr_type="Churn", mrr_delta=n) for n in range(2)),
    *(make_ledger_entry(f"3-{n}", previous_mrr=n) for n in range(3)),
    *(make_ledger_entry(f"4-{n}", mrr_amount=-n) for n in range(4)),
    *(
        make_ledger_entry(f"5-{n}", mrr_type="expansion", mrr_delta=-n)
        for n in range(5)
    ),
    *(make_ledger_entry(f"6-{n}", status="CANCELLED") for n in range(6)),
    *(make_ledger_entry(f"7-{n}", mrr_type="reactivation") for n in list(range(7)) * 2),
]

# Rows with nulls, which should not fail any data test.
ENTRIES_WITH_NULLS = [
    make_ledger_entry(None, customer_id=None),
    make_ledger_entry(None, customer_id=None),
    make_ledger_entry("no-delta", mrr_type="churn", mrr_delta=None),
    make_ledger_entry("no-amount", mrr_amount=None),
]


def test_each_data_test_detects_and_stores_its_failures(spark, tmp_path):
    results_df = store_test_results(
        make_dataframe(spark, LEDGER, INVALID_ENTRIES + ENTRIES_WITH_NULLS),
        str(tmp_path),
    )
    assert format_sorted_rows(results_df) == [
        f"{number} {number} False" for number in range(1, 8)
    ]

    def read_failures(name: str):
        return StoredTable(spark, f"{tmp_path}/checks/{name}").read()

    assert format_sorted_rows(read_failures("duplicate_new")) == ["twice 2"]
    assert format_sorted_rows(read_failures("duplicate_ids")) == [
        f"7-{n} 2" for n in range(7)
    ]
    sign_failures_df = read_failures("row_failures").filter("test_name = 'churn_sign'")
    assert format_sorted_rows(sign_failures_df, "subscription_id") == ["2-0", "2-1"]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [
                make_ledger_entry("a", status=""),
                make_ledger_entry("b", status="😀" * 20),
            ],
            [],
        ),
        ([make_ledger_entry("a", status="active".ljust(21))], ["status max_length 1"]),
        (
            [make_ledger_entry("a")] * 3 + [make_ledger_entry("A")],
            ["subscription_id primary_key 2"],
        ),
        (
            [make_ledger_entry(None, mrr_delta=None)] * 2,
            ["mrr_delta not_null 2", "subscription_id not_null 2"],
        ),
    ],
)
def test_counts_schema_constraint_violations(spark, rows, expected):
    assert (
        format_sorted_rows(
            count_violations(make_dataframe(spark, LEDGER, rows), LEDGER)
        )
        == expected
    )
