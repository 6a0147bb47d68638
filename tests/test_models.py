"""Check model fits against their defining equations and predictions against holdout data."""

import zlib
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from revtally.models import (
    anomalies,
    churn_effects,
    classifier,
    next_move,
    plan_chain,
    pricing,
    propensity,
    seasonal,
    segments,
    switch_effect,
)
from revtally.models.classifier import Classifier
from revtally.operators.staging import classify_billing_events
from revtally.operators.trials import trial_effects
from revtally.plans import modelling
from revtally.plans.dataset import Dataset
from revtally.schemas import SNAPSHOT_SERVICES
from revtally.sources.inputs import create_small_dataframe
from revtally.sources.stored import StoredTable
from tests.awkward import generate_edge_case_tables
from tests.building import make_customer, make_event, format_sorted_rows, write_dataset
from tests.comparing import run_reference_sql


@pytest.fixture(params=["sample", "awkward"])
def data(request, small_data, tmp_path) -> str:
    if request.param == "sample":
        return small_data
    return write_dataset(tmp_path / "in", **generate_edge_case_tables(seed=5))


def load_paying_customers(data_dir: str) -> pd.DataFrame:
    customers = pd.read_parquet(f"{data_dir}/customer_snapshot.parquet")
    customers["monthly_charges"] = customers["monthly_charges"].astype(float)
    return customers[customers["monthly_charges"] > 0].set_index("customer_id")


def equals_normalized(column: pd.Series, value: str = "yes") -> pd.Series:
    return column.str.strip(" ").str.lower() == value


def build_features_and_labels(
    customers: pd.DataFrame,
) -> tuple[pd.DataFrame, np.ndarray]:
    labeled = customers[
        equals_normalized(customers["churn"])
        | equals_normalized(customers["churn"], "no")
    ]
    flag_columns = (
        "dependents",
        "online_security",
        "tech_support",
        "paperless_billing",
    )
    features = {
        "one_year": equals_normalized(labeled["contract"], "one year"),
        "two_year": equals_normalized(labeled["contract"], "two year"),
        "senior_citizen": labeled["senior_citizen"] == 1,
        **{name: equals_normalized(labeled[name]) for name in flag_columns},
        "charges_100": labeled["monthly_charges"] / 100,
    }
    return (
        pd.DataFrame(features).astype(float),
        equals_normalized(labeled["churn"]).to_numpy(),
    )


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positive = labels.astype(bool)
    return (scores.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def test_odds_ratios_have_zero_penalized_gradient(spark, data):
    features, churned = build_features_and_labels(load_paying_customers(data))
    result = modelling.churn_odds_ratios(spark, data).toPandas().set_index("term")
    beta = np.log(result["odds_ratio"])
    log_odds = beta["intercept"] + features @ beta[features.columns]
    residuals = churned - (1 + np.tanh(log_odds / 2)) / 2
    assert len(result) == 9 and set(result["customers"]) == {len(features)}
    assert residuals.sum() == pytest.approx(0, abs=1e-6)
    np.testing.assert_allclose(residuals @ features, beta[features.columns], atol=1e-6)


def test_hazard_ratios_have_zero_penalized_gradient(spark, data):
    customers = load_paying_customers(data).query("tenure >= 0")
    features, churned = build_features_and_labels(customers)
    x = features.to_numpy()
    tenure = customers["tenure"][features.index].to_numpy()
    result = modelling.churn_hazard_ratios(spark, data).toPandas().set_index("term")
    beta = np.log(result["hazard_ratio"])[features.columns].to_numpy()
    gradient = sum(
        x[i] - np.average(x, axis=0, weights=np.exp(x @ beta) * (tenure >= tenure[i]))
        for i in np.flatnonzero(churned)
    )
    assert set(result["customers"]) == {len(x)} and set(result["churned"]) == {
        churned.sum()
    }
    np.testing.assert_allclose(gradient, beta, atol=1e-6)


def test_regressions_handle_single_class_labels(snapshot):
    all_churned = snapshot(
        make_customer("a", 1, 10, "Yes"), make_customer("b", 2, 10, "Yes")
    )
    assert churn_effects.estimate_churn_odds_ratios(all_churned).isEmpty()
    assert churn_effects.estimate_churn_hazard_ratios(
        snapshot(make_customer("a", 1, 10))
    ).isEmpty()
    constant_feature_ratios = churn_effects.estimate_churn_hazard_ratios(
        all_churned
    ).collect()
    assert [row.hazard_ratio for row in constant_feature_ratios] == pytest.approx(
        [1.0] * 8
    )


def test_outlier_charge_does_not_overflow_hazard_fit(snapshot):
    price_sensitive_customers = [
        make_customer(str(n), 40 - n, 20 * n, "Yes") for n in range(1, 30)
    ]
    baseline = churn_effects.estimate_churn_hazard_ratios(
        snapshot(*price_sensitive_customers)
    )
    outlier = make_customer("huge", 0, "999999.99", "Yes")
    with_outlier = churn_effects.estimate_churn_hazard_ratios(
        snapshot(*price_sensitive_customers, outlier)
    )
    assert with_outlier.tail(1)[0].hazard_ratio == pytest.approx(
        baseline.tail(1)[0].hazard_ratio
    )


def test_predicted_charges_match_least_squares_on_all_rows(spark, data):
    customers = load_paying_customers(data)
    design = np.column_stack(
        [np.ones(len(customers))]
        + [equals_normalized(customers[name]) for name in SNAPSHOT_SERVICES]
        + [
            equals_normalized(customers["internet_service"], kind)
            for kind in ("copper", "fibre", "wireless")
        ]
    )
    fitted = design @ np.linalg.pinv(design) @ customers["monthly_charges"].to_numpy()
    result = (
        modelling.service_price_model(spark, data).toPandas().set_index("customer_id")
    )
    assert len(result) == len(customers)
    np.testing.assert_allclose(
        result["expected_charges"][customers.index], fitted, atol=1e-6
    )


def test_collinear_services_split_price_evenly(snapshot):
    customers = snapshot(
        make_customer("a", 1, 10),
        make_customer("b", 1, 15, phone_service="Yes"),
        make_customer("c", 1, 18, streaming_tv="Yes", streaming_movies="Yes"),
    )
    service_prices = pricing.estimate_service_prices(customers).collect()
    assert {row.service: row.monthly_price for row in service_prices} == pytest.approx(
        {
            "base_charge": 10,
            "phone_service": 5,
            "streaming_tv": 4,
            "streaming_movies": 4,
        }
    )


def test_lifetime_values_satisfy_bellman_equation(spark, data):
    result = modelling.plan_lifetime_value(spark, data).collect()
    ltv = {row.plan_state: row.lifetime_value for row in result}
    states = run_reference_sql("plan_chain_states", data).to_pylist()
    expected = {state["plan_state"]: float(state["price"]) for state in states}
    assert {row.plan_state: row.monthly_revenue for row in result} == expected
    for transition in run_reference_sql("plan_chain_moves", data).to_pylist():
        expected[transition["from_state"]] += (
            0.99 * transition["probability"] * ltv[transition["to_state"]]
        )
    assert ltv == pytest.approx(expected, rel=1e-10)


def test_state_without_outgoing_transitions_is_absorbing(spark, billing, prices):
    chain = plan_chain.fit_markov_chain(
        billing(make_event("1", "a", "2020-01-01", 1)), prices
    )
    assert plan_chain.compute_lifetime_values(
        spark, chain
    ).first().lifetime_value == pytest.approx(9900)
    assert tuple(plan_chain.project_plan_mix(spark, chain).tail(1)[0]) == (
        24,
        "starter",
        1,
        99,
    )


def test_seasonal_forecasts_match_least_squares_per_series(spark, data):
    movements = run_reference_sql("stage_billing_events", data).to_pandas()
    movements["month"] = [
        day.year * 12 + day.month - 1 for day in movements["event_month"]
    ]
    movements["mrr_delta"] = movements["mrr_delta"].astype(float)
    months = np.arange(movements["month"].min(), movements["month"].max() + 13)
    design = np.column_stack([months - months[0], np.eye(12)[months % 12]])
    priced_plans = pd.read_parquet(f"{data}/plan_prices.parquet")["plan_name"]
    is_eligible = movements["plan_name"].isin(priced_plans) & (
        movements["mrr_type"] != "unchanged"
    )
    expected = {}
    for series_key, rows in movements[is_eligible].groupby(["plan_name", "mrr_type"]):
        history = (
            rows.groupby("month")["mrr_delta"].sum().reindex(months[:-12], fill_value=0)
        )
        forecast = design[-12:] @ np.linalg.lstsq(design[:-12], history.to_numpy())[0]
        expected |= {
            (*series_key, month): mrr
            for month, mrr in zip(months[-12:], forecast, strict=True)
        }
    result = modelling.seasonal_movement_forecast(spark, data).collect()
    actual = {
        (plan, mrr_type, day.year * 12 + day.month - 1): mrr
        for plan, mrr_type, day, mrr in result
    }
    assert len(result) == len(expected)
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-5)


@pytest.mark.parametrize(("last_day", "rows"), [("2021-11-30", 0), ("2021-12-01", 12)])
def test_seasonal_forecast_requires_two_years_of_history(
    billing, prices, last_day, rows
):
    events = billing(
        make_event("1", "a", "2020-01-01", 5), make_event("2", "b", last_day, 5)
    )
    assert (
        seasonal.forecast_seasonal_movements(
            classify_billing_events(events), prices
        ).count()
        == rows
    )


def test_segments_converge_to_compact_clusters(spark, medium_data):
    result = modelling.customer_segments(spark, medium_data).toPandas()
    points = result[list(segments.FEATURES)].astype(float)
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(result["segment"]).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), result["segment"]]
    assert len(result) == len(load_paying_customers(medium_data).query("tenure >= 0"))
    assert list(centroids.index) == list(range(6))
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.3 * (points**2).to_numpy().sum()


@pytest.mark.parametrize(
    "charges",
    [["5"], ["5", "6", "7"], ["1.01", "1.02", "1.03", "1.04", "1.05", "999999.99"]],
)
def test_up_to_k_distinct_points_get_separate_segments(snapshot, charges):
    customers = snapshot(
        *(make_customer(str(n), 7, charge) for n, charge in enumerate(charges * 3))
    )
    assigned = (
        segments.assign_customer_segments(customers)
        .select("monthly_charges", "segment")
        .distinct()
    )
    assert sorted(row.segment for row in assigned.collect()) == list(
        range(len(charges))
    )


def test_classifier_fits_arbitrary_categories_and_round_trips(spark, tmp_path):
    positive_rates = {None: 0.2, "": 0.4, "a=b": 0.6, 'it\'s \\ "odd"': 0.8}
    examples = [(value, round(1000 * rate)) for value, rate in positive_rates.items()]
    examples = create_small_dataframe(spark, examples, "kind string, yes int")
    model = classifier.fit(examples, ["kind"], col("yes"), 1000 - col("yes"))
    model.save(StoredTable(spark, str(tmp_path)))
    assert Classifier.load(StoredTable(spark, str(tmp_path))) == model
    examples = examples.union(
        create_small_dataframe(spark, [("unseen", 0)], "kind string, yes int")
    )
    predicted = dict(
        examples.select("kind", classifier.sigmoid(model.log_odds())).collect()
    )
    assert predicted == pytest.approx({**positive_rates, "unseen": 0.5}, abs=0.01)


def test_classifier_fits_frequent_plans_among_many_rare_plans(spark):
    rare = [(f"plan {n}", n % 2, 1 - n % 2) for n in range(6000)]
    frequent = [("large a", 900_000, 100_000), ("large b", 100_000, 900_000)]
    df = create_small_dataframe(
        spark, rare + frequent, "plan string, yes int, no int"
    ).repartition(2)
    model = classifier.fit(df, ["plan"], col("yes"), col("no"))
    predicted = dict(df.select("plan", classifier.sigmoid(model.log_odds())).collect())
    assert [predicted["large a"], predicted["large b"]] == pytest.approx(
        [0.9, 0.1], abs=0.02
    )
    assert (
        auc(pd.Series(range(6000)) % 2, pd.Series(predicted[plan] for plan, *_ in rare))
        > 0.95
    )


def test_segmentation_raises_when_not_converged(snapshot, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        segments.assign_customer_segments(
            snapshot(*(make_customer(str(n), n, n + 1) for n in range(9)))
        )


def test_propensity_ranks_holdout_and_reports_metrics(spark, medium_data, tmp_path):
    scores = modelling.churn_propensity(spark, medium_data, str(tmp_path)).toPandas()
    assert sorted(scores["customer_id"]) == sorted(
        load_paying_customers(medium_data).index
    )
    is_holdout = [
        zlib.crc32(customer_id.encode()) % 5 == 0
        for customer_id in scores["customer_id"]
    ]
    assert list(scores["is_holdout"]) == is_holdout
    assert scores["churn_probability"].between(0, 1).all()

    holdout = scores[scores["is_holdout"]].dropna()
    holdout_auc = auc(holdout["churned"], holdout["churn_probability"])
    assert holdout_auc >= 0.70
    assert holdout["churn_probability"].mean() == pytest.approx(
        holdout["churned"].mean(), abs=0.05
    )
    report = StoredTable(spark, f"{tmp_path}/churn_propensity/quality").read().first()
    assert (report.examples, report.auc) == (
        len(holdout),
        pytest.approx(holdout_auc, abs=1e-4),
    )
    model = Classifier.load(StoredTable(spark, f"{tmp_path}/churn_propensity/model"))
    assert model.effect("contract", "month-to-month") > model.effect(
        "contract", "two year"
    )


def test_propensity_has_no_leakage_from_holdout_or_tenure(snapshot):
    # Contract predicts churn only in the holdout set; tenure predicts it in every row.
    rows = []
    for n in range(400):
        churned = n % 2 == 1
        is_holdout = zlib.crc32(str(n).encode()) % 5 == 0
        contract = ("doomed" if churned else "safe") if is_holdout else None
        rows.append(
            make_customer(
                str(n), 1 if churned else 60, 10, "Yes" if churned else "No", contract
            )
        )
    customers = propensity.build_customer_features(snapshot(*rows))
    scores = propensity.score(customers, propensity.train(customers)).where(
        "is_holdout"
    )
    assert scores.select("churn_probability").distinct().count() == 1


def test_next_move_scores_predict_post_cutoff_outcomes(spark, medium_data, tmp_path):
    events = run_reference_sql("known_events", medium_data).to_pandas()
    events = events.sort_values(["start_date", "subscription_id"])
    is_post_cutoff = events["start_date"] > events["start_date"].max() - timedelta(180)
    last_status = events[~is_post_cutoff].groupby("customer_id")["status"].last()
    paying_ids = set(last_status[last_status != "cancelled"].index)
    post_cutoff = events[is_post_cutoff]
    mrr_increased = post_cutoff["mrr_amount"].astype(float) > post_cutoff[
        "previous_mrr"
    ].astype(float)
    outcomes = {
        "cancelled_later": post_cutoff[post_cutoff["status"] == "cancelled"],
        "upgraded_later": post_cutoff[
            (post_cutoff["status"] == "active") & mrr_increased
        ],
    }

    scores = modelling.billing_next_move_scores(
        spark, medium_data, str(tmp_path)
    ).toPandas()
    assert sorted(scores["customer_id"]) == sorted(paying_ids)
    reports = StoredTable(spark, f"{tmp_path}/next_move/quality").read().collect()
    assert {report.target for report in reports} == set(outcomes)
    for report in reports:
        labels = scores[report.target]
        predicted = scores[next_move.TARGETS[report.target]]
        positive_ids = paying_ids & set(outcomes[report.target]["customer_id"])
        assert set(scores["customer_id"][labels]) == positive_ids
        assert predicted.between(0, 1).all()
        assert auc(labels, predicted) >= 0.60
        assert predicted.mean() == pytest.approx(labels.mean(), abs=0.05)
        assert report.auc == pytest.approx(auc(labels, predicted), abs=1e-3)
        model = Classifier.load(
            StoredTable(spark, f"{tmp_path}/next_move/models/{report.target}")
        )
        assert model.effect("plan", "starter") > model.effect("plan", "enterprise_plus")


def test_post_cutoff_events_do_not_leak_into_training_or_features(spark, small_data):
    events = Dataset(spark, small_data).billing
    max_date = max(
        run_reference_sql("known_events", small_data)["start_date"].to_pylist()
    )
    is_post_cutoff = col("start_date") > max_date - timedelta(180)
    perturbed = events.withColumns(
        {
            "mrr_amount": when(is_post_cutoff, 1).otherwise(col("mrr_amount")),
            "plan_name": when(is_post_cutoff, "rewritten").otherwise(col("plan_name")),
        }
    )
    original = next_move.build_customer_examples(events)
    changed = next_move.build_customer_examples(perturbed)
    assert format_sorted_rows(original.where("NOT is_test")) == format_sorted_rows(
        changed.where("NOT is_test")
    )
    features = ["customer_id", "is_test", *next_move.FEATURES]
    assert format_sorted_rows(original, *features) == format_sorted_rows(
        changed, *features
    )


def test_switch_effects_match_randomized_trial(spark, medium_data):
    predicted = modelling.contract_switch_effect(spark, medium_data).toPandas()
    arms = {
        arm.contract: arm
        for arm in trial_effects(Dataset(spark, medium_data).trial).collect()
    }
    for offer, contract in switch_effect.OFFERS.items():
        trial_effect = pytest.approx(
            arms[contract].churn_saved, abs=3 * arms[contract].standard_error
        )
        assert predicted[f"{offer}_churn_saved"].mean() == trial_effect


def test_switch_effects_recover_simulated_effect_despite_confounding(snapshot):
    # Synthetic data: seniors churn at three times the rate and tend to avoid long contracts. A
    # one-year contract has no effect, and a two-year contract halves the monthly hazard.
    rng, rows = Random(7), []
    for n in range(15_000):
        senior = n % 2
        weights = [6, 1, 1] if senior else [1, 2, 2]
        (contract,) = rng.choices(["Month-to-month", "One year", "Two year"], weights)
        hazard = (0.03 if senior else 0.01) * (0.5 if contract == "Two year" else 1)
        censor_month = rng.randrange(60)
        tenure = next(
            (month for month in range(censor_month) if rng.random() < hazard),
            censor_month,
        )
        churn = "Yes" if tenure < censor_month else "No"
        rows.append(
            make_customer(str(n), tenure, 100, churn, contract, senior_citizen=senior)
        )
    result = switch_effect.estimate_contract_switch_effect(snapshot(*rows)).toPandas()
    active_monthly = [
        r for r in rows if r["contract"] == "Month-to-month" and r["churn"] == "No"
    ]
    assert sorted(result["customer_id"]) == sorted(
        row["customer_id"] for row in active_monthly
    )
    for senior, hazard in enumerate([0.01, 0.03]):
        group = result[result["customer_id"].astype(int) % 2 == senior]
        true_effect = (1 - hazard / 2) ** 12 - (1 - hazard) ** 12
        assert group["churn_risk"].mean() == pytest.approx(
            1 - (1 - hazard) ** 12, abs=0.02
        )
        assert group["one_year_churn_saved"].mean() == pytest.approx(0, abs=0.02)
        assert group["two_year_churn_saved"].mean() == pytest.approx(
            true_effect, abs=0.02
        )
        assert group["two_year_mrr_saved"].astype(float).mean() == pytest.approx(
            100 * true_effect, abs=2
        )


def test_injected_anomalies_rank_above_normal_customers(billing, prices):
    def make_history(
        customer_id: str, upgraded_on="2020-04-01", amount=299, previous=99
    ) -> list[dict]:
        upgrade = make_event(
            f"{customer_id}-2", customer_id, upgraded_on, amount, previous, plan="pro"
        )
        return [make_event(f"{customer_id}-1", customer_id, "2020-01-01", 99), upgrade]

    events = [
        *(row for n in range(60) for row in make_history(f"usual{n}")),
        *make_history("slipped point", amount=29900),
        *make_history("hasty", upgraded_on="2020-01-01"),
        *make_history("lost event", previous=150),
    ]
    ranking = anomalies.rank_anomalous_customers(billing(*events), prices)
    assert format_sorted_rows(
        ranking.where("place <= 3"), "customer_id", "rarest_trait"
    ) == [
        "hasty timing: same day",
        "lost event continuity: previous amount disagrees",
        "slipped point price: from 64 times list",
    ]
    assert (
        format_sorted_rows(ranking.where("place > 3"), "place", "events")
        == ["4 2"] * 60
    )
