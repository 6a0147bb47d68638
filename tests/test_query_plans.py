"""Check the physical plan properties that the jobs rely on to scale."""

import inspect
import re

import pytest

from revtally.plans import modelling
from revtally.plans.catalog import JOB_MODULES, get_module_jobs

# Only jobs that return a lazy DataFrame; the others trigger actions before returning.
JOBS = {
    name: job
    for module in set(JOB_MODULES) - {modelling}
    for name, job in get_module_jobs(module).items()
    if "out_dir" not in inspect.signature(job).parameters
}


@pytest.fixture
def plan_of(spark, small_data, configure, capsys):
    """Return a function that gets a job's physical plan, as if tables were too big to broadcast."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(name: str) -> str:
        JOBS[name](spark, small_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", sorted(JOBS))
def test_avoids_python_udfs_and_cross_joins_and_broadcasts_only_prices(plan_of, name):
    plan = plan_of(name)
    assert not re.findall("Python|Pandas|Cartesian|NestedLoop", plan)
    for broadcast in plan.split("BroadcastExchange")[1:]:
        assert "plan_prices" in re.search("FileScan.*", broadcast)[0]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stage_billing_events", 0),
        ("snapshot_active_months", 0),
        ("arr_forecast", 0),
        ("net_revenue_retention", 0),
        ("mrr_waterfall", 1),
        ("cohort_retention", 1),
        ("run_rate_reconciliation", 1),
        ("billing_chain_breaks", 1),
        ("customer_lifetime_revenue", 2),
        ("movement_rollup", 2),
        ("subscription_spans", 2),
    ],
)
def test_no_extra_shuffles_on_customer_id(plan_of, name, shuffles):
    # A conditionally selected customer ID appears in the plan as an unnamed grouping expression.
    shuffle_pattern = (
        r"Exchange hashpartitioning\(.*(customer_id|mrr_type#\d+, _groupingexpression)"
    )
    assert len(re.findall(shuffle_pattern, plan_of(name))) == shuffles


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("contract_churn")
    assert (
        "struct<tenure:int,contract:string,monthly_charges:decimal(8,2),churn:string>"
        in plan
    )
    assert "GreaterThan(monthly_charges,0.00)" in plan
    assert not re.findall("customer_name|subscription_id", plan_of("mrr_waterfall"))


@pytest.mark.parametrize(
    "name",
    [
        "ledger_census",
        "arr_forecast",
        "waterfall_restatement",
        "churn_timing",
        "cohort_retention",
    ],
)
def test_each_source_is_scanned_once(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"FileScan.*billing_events", plan)) == 1
    assert len(re.findall(r"FileScan.*customer_snapshot", plan)) <= 1


@pytest.mark.parametrize("name", ["top_mrr_movers", "billing_audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))
