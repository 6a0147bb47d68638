"""Anomaly detection on customer billing histories, for revenue assurance.

Each event has four categorical features (``aspect``): the plan transition, the price relative to
list price, the time since the previous event, and continuity with that event's amount. The
surprisal of a feature value (``trait``) is the negative log of its relative frequency within the
feature. Values are counted once per customer, so that a high-volume account cannot skew the
baseline toward its own behavior.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    desc,
    expr,
    ln,
    row_number,
    sqrt,
)

from revtally.functions.billing import movement_type
from revtally.operators.hot_keys import broadcast_if_small, with_previous_row
from revtally.operators.partitioning import repartition_by_size
from revtally.operators.plan_moves import plan_state
from revtally.operators.series import cumulative_window
from revtally.sources.workspace import materialize, scratch
from revtally.vocabulary import CHURN

# SQL expression for each feature. Cardinality stays low regardless of the size of the event log.
_ASPECT_EXPRESSIONS = {
    "move": "concat(move, ' from ', coalesce(preceding.state, 'nothing'), ' to ', state)",
    "price": """CASE WHEN list_price IS NULL OR list_price <= 0 THEN 'no list price'
                     WHEN mrr_amount <= 0 THEN 'not positive'
                     WHEN mrr_amount = list_price THEN 'at list price'
                     WHEN mrr_amount < list_price
                     THEN concat('from ', 10 * (mrr_amount * 10 div list_price), '% of list')
                     ELSE concat('from ', bigint(pow(2, floor(log2(mrr_amount div list_price)))),
                                 ' times list') END""",
    "timing": """CASE WHEN preceding IS NULL THEN 'first event'
                      WHEN gap = 0 THEN 'same day'
                      ELSE concat('from ', bigint(pow(2, floor(log2(gap)))), ' days on') END""",
    "continuity": """CASE WHEN previous_mrr IS NULL THEN 'no previous amount'
                          WHEN previous_mrr = preceding.mrr_amount THEN 'previous amount agrees'
                          ELSE 'previous amount disagrees' END""",
}

# Scores are rounded to this many decimal places, which also bounds the number of distinct scores.
_SCORE_PLACES = 3


def rank_anomalous_customers(billing: DataFrame, prices: DataFrame) -> DataFrame:
    """Rank all customers by ``anomaly_score``, including their event count and rarest trait.

    The score is the total excess surprisal of the customer's traits divided by the square root of
    the trait count, so that a long but typical history scores near 0. Tied scores share the same
    rank (``place``).
    """
    with scratch(billing.sparkSession) as checkpoint:
        traits = checkpoint(_extract_customer_traits(billing, prices))
        trait_rarity = broadcast_if_small(checkpoint(_score_trait_rarity(traits)))
        trait_labels = trait_rarity.selectExpr(
            "rarity", "aspect || ': ' || trait AS rarest_trait"
        )
        scores = (
            traits.join(trait_rarity, ["aspect", "trait"])
            .groupBy("customer_id")
            .agg(
                F.round(F.sum("excess") / sqrt(count("*")), _SCORE_PLACES).alias(
                    "score"
                ),
                expr(f"sum(events) div {len(_ASPECT_EXPRESSIONS)} AS events"),
                F.max("rarity").alias("rarity"),
            )
            .join(trait_labels, "rarity")
        )
        scores = materialize(scores)
    higher_score_count = F.sum("count").over(cumulative_window(desc("score"))) - col(
        "count"
    )
    ranks = scores.groupBy("score").count().withColumn("place", higher_score_count + 1)
    return scores.join(broadcast_if_small(materialize(ranks)), "score").selectExpr(
        "place", "customer_id", "score AS anomaly_score", "events", "rarest_trait"
    )


def _extract_customer_traits(billing: DataFrame, prices: DataFrame) -> DataFrame:
    """Count ``events`` per ``customer_id``, ``aspect`` and ``trait``."""
    order_cols = ["start_date", "subscription_id"]
    events = (
        billing.join(broadcast_if_small(prices), "plan_name", "left")
        .withColumn("move", movement_type())
        .withColumn("state", plan_state(col("move") == CHURN))
        .select(
            "customer_id",
            *order_cols,
            "move",
            "state",
            "mrr_amount",
            "previous_mrr",
            "list_price",
        )
    )
    # Pre-aggregate within each slice, so that a high-volume customer shuffles few rows to its task.
    partial_counts = (
        with_previous_row(events, "customer_id", order_cols, keep_slice=True)
        .withColumn("gap", date_diff("start_date", "preceding.start_date"))
        .selectExpr(
            "customer_id",
            "slice",
            *(f"{sql} AS {name}" for name, sql in _ASPECT_EXPRESSIONS.items()),
        )
        .groupBy("customer_id", "slice", *_ASPECT_EXPRESSIONS)
        .count()
    )
    # Unlike ``unpivot``, ``stack`` preserves the partitioning, which avoids another shuffle.
    stack_args = ", ".join(f"'{aspect}', {aspect}" for aspect in _ASPECT_EXPRESSIONS)
    return (
        repartition_by_size(partial_counts.drop("slice"), "customer_id")
        .selectExpr(
            "customer_id",
            "count",
            f"stack({len(_ASPECT_EXPRESSIONS)}, {stack_args}) AS (aspect, trait)",
        )
        .groupBy("customer_id", "aspect", "trait")
        .agg(F.sum("count").alias("events"))
    )


def _score_trait_rarity(traits: DataFrame) -> DataFrame:
    """Compute each trait's ``excess`` surprisal over its aspect's mean, ranked as ``rarity``."""
    aspect_window = Window.partitionBy("aspect")
    return (
        traits.groupBy("aspect", "trait")
        .count()
        .withColumn("share", col("count") / F.sum("count").over(aspect_window))
        .withColumn(
            "excess", expr("sum(share * ln(share))").over(aspect_window) - ln("share")
        )
        .withColumn(
            "rarity", row_number().over(Window.orderBy("excess", "aspect", "trait"))
        )
        .select("aspect", "trait", "excess", "rarity")
    )
