"""Estimate each service's contribution to the monthly bill with least squares regression.

The service indicators have at most 1,024 combinations. Spark aggregates customers to a count and
mean charge per combination; weighting by count gives exactly the same fit as using every customer.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from revtally.functions.snapshot import is_paying, normalized_equals
from revtally.schemas import SNAPSHOT_SERVICES
from revtally.sources.inputs import create_small_dataframe

# Internet service types, in lowercase.
INTERNET_TYPES = ("copper", "fibre", "wireless")

PRICE_TERMS = ("base_charge", *SNAPSHOT_SERVICES, *INTERNET_TYPES)


def expected_charges(snapshot: DataFrame) -> DataFrame:
    """Return each paying customer's actual charge and the charge predicted from their services."""
    customers = _build_indicators(snapshot)
    prices, _ = _fit_prices(customers)
    charges_sql = " + ".join(
        f"{t} * {price!r}D"
        for t, price in zip(PRICE_TERMS, prices.tolist(), strict=True)
    )
    return customers.selectExpr(
        "customer_id", "monthly_charges", f"{charges_sql} AS expected_charges"
    )


def estimate_service_prices(snapshot: DataFrame) -> DataFrame:
    """Return the fitted monthly price and customer count for each price term that has customers.

    Services that are always sold together split their combined price equally.
    """
    prices, customer_counts = _fit_prices(_build_indicators(snapshot))
    rows = list(zip(PRICE_TERMS, prices, map(int, customer_counts), strict=True))
    schema = "service string, monthly_price double, customers bigint"
    return create_small_dataframe(snapshot.sparkSession, rows, schema).filter(
        "customers > 0"
    )


def _build_indicators(snapshot: DataFrame) -> DataFrame:
    indicators = {
        "base_charge": lit(True),
        **{service: normalized_equals(service) for service in SNAPSHOT_SERVICES},
        **{
            internet_type: normalized_equals("internet_service", internet_type)
            for internet_type in INTERNET_TYPES
        },
    }
    return snapshot.filter(is_paying()).withColumns(
        {t: indicators[t].cast("int") for t in PRICE_TERMS}
    )


def _fit_prices(customers: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-norm least squares prices and customer counts for ``PRICE_TERMS``."""
    bundles = (
        customers.groupBy(*PRICE_TERMS)
        .agg(count("*"), F.sum("monthly_charges"))
        .collect()
    )
    bundle_matrix = np.array(bundles, dtype=float).reshape(-1, len(PRICE_TERMS) + 2)
    design_matrix = bundle_matrix[:, :-2]
    counts = bundle_matrix[:, -2]
    total_charges = bundle_matrix[:, -1]
    weights = np.sqrt(counts)
    prices, *_ = np.linalg.lstsq(
        design_matrix * weights[:, None], total_charges / weights, rcond=1e-10
    )
    return prices, counts @ design_matrix
