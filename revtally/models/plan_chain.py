"""Markov chain of plan transitions, used to project plan mix and customer lifetime value.

Transitions are counted in Spark. The chain has only one state per plan in the price book, plus
the churned and other states, so the linear algebra runs on the driver in NumPy.
"""

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from revtally.operators.plan_moves import (
    CHURNED_STATE,
    OTHER_STATE,
    count_state_transitions,
)
from revtally.sources.inputs import create_small_dataframe


@dataclass(frozen=True)
class PlanMarkovChain:
    """Plan states with list prices, latest customer counts and monthly transition probabilities."""

    states: list[str]
    prices: list[Decimal]
    customers: np.ndarray
    chances: np.ndarray


def fit_markov_chain(billing: DataFrame, prices: DataFrame) -> PlanMarkovChain:
    """Estimate the chain. States with no observed transitions are treated as absorbing."""
    plan_prices = prices.filter(~col("plan_name").isin(CHURNED_STATE, OTHER_STATE))
    transition_rows = (
        count_state_transitions(billing, prices)
        .join(
            plan_prices.selectExpr("plan_name AS from_state", "list_price"),
            "from_state",
            "left",
        )
        .collect()
    )
    price_by_state = {
        row.from_state: row.list_price or Decimal(0) for row in transition_rows
    }
    states = sorted(price_by_state)
    state_index = {state: i for i, state in enumerate(states)}
    customers = np.zeros(len(states))
    counts = np.zeros((len(states), len(states)))
    for row in transition_rows:
        if row.to_state is None:
            customers[state_index[row.from_state]] = row.transitions
        else:
            counts[state_index[row.from_state], state_index[row.to_state]] = (
                row.transitions
            )
    counts += np.diag(counts.sum(axis=1) == 0)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    return PlanMarkovChain(
        states,
        [price_by_state[state] for state in states],
        customers,
        transition_matrix,
    )


def project_plan_mix(
    spark: SparkSession, chain: PlanMarkovChain, months: int = 24
) -> DataFrame:
    """Project customer counts and list-price MRR by state and month, assuming no new signups."""
    rows, expected_customers = [], chain.customers
    for months_ahead in range(months + 1):
        for state, price, customers in zip(
            chain.states, chain.prices, expected_customers, strict=True
        ):
            rows.append((months_ahead, state, customers, customers * float(price)))
        expected_customers = expected_customers @ chain.chances
    schema = "months_ahead int, plan_state string, expected_customers double, expected_mrr double"
    return create_small_dataframe(spark, rows, schema)


def compute_lifetime_values(
    spark: SparkSession, chain: PlanMarkovChain, discount: float = 0.99
) -> DataFrame:
    """Compute expected lifetime revenue per state, with ``discount`` as the monthly discount factor."""
    revenue = np.array(chain.prices, dtype=float)
    lifetime_values = np.linalg.solve(
        np.eye(len(revenue)) - discount * chain.chances, revenue
    )
    rows = list(zip(chain.states, chain.prices, lifetime_values, strict=True))
    schema = "plan_state string, monthly_revenue decimal(10,2), lifetime_value double"
    return create_small_dataframe(spark, rows, schema)
