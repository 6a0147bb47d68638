"""Tests that approximate aggregates stay within tolerance of the exact results."""

from collections import defaultdict

import pytest

from revtally.plans import estimates
from revtally.sources.stored import StoredTable
from tests.awkward import generate_edge_case_tables
from tests.building import write_dataset
from tests.comparing import run_reference_sql


@pytest.fixture(params=["sample", "awkward"])
def data(request, medium_data, tmp_path) -> str:
    if request.param == "sample":
        return medium_data
    return write_dataset(tmp_path / "in", **generate_edge_case_tables(seed=4))


def test_approx_customer_counts_are_within_five_percent_or_two_customers(
    spark, data, tmp_path
):
    customers_by_group = defaultdict(list)
    for row in run_reference_sql("unified_ledger", data).to_pylist():
        for period in (
            f"{row['event_month']:%Y-%m}",
            f"{row['event_month']:%Y}",
            "all",
        ):
            for mrr_type in (row["mrr_type"], "all"):
                customers_by_group[period, mrr_type].append(row["customer_id"])
    result = estimates.approx_customer_counts(spark, data, str(tmp_path)).collect()
    assert sorted((row.period, row.mrr_type) for row in result) == sorted(
        customers_by_group
    )
    for period, mrr_type, event_count, estimate in result:
        exact_count = len(set(customers_by_group[period, mrr_type]))
        assert event_count == len(customers_by_group[period, mrr_type])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
    sketches = StoredTable(spark, f"{tmp_path}/customer_sketches").read().collect()
    assert max(len(row.customers) for row in sketches) < 17_000


def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, data
):
    sizes_by_group = defaultdict(list)
    for row in run_reference_sql("unified_ledger", data).to_pylist():
        if row["mrr_delta"] is not None and row["mrr_type"] != "unchanged":
            sizes_by_group[row["data_source"], row["mrr_type"]].append(
                abs(row["mrr_delta"])
            )
    result = estimates.approx_movement_quantiles(spark, data).collect()
    expected_keys = [
        (*group, pct) for group in sizes_by_group for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert sorted(row[:3] for row in result) == sorted(expected_keys)
    for source, mrr_type, percentile, event_count, estimate in result:
        sizes = sizes_by_group[source, mrr_type]
        assert event_count == len(sizes) and estimate in sizes
        assert (
            100 * sum(size < estimate for size in sizes)
            <= (percentile + 0.5) * event_count
        )
        assert (
            100 * sum(size <= estimate for size in sizes)
            >= (percentile - 0.5) * event_count
        )
