"""Entity resolution: link billing accounts into companies via connected components on names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, trim

from revtally.functions.billing import delta_cents, type_is
from revtally.functions.money import from_cents
from revtally.operators.hot_keys import (
    join_salted,
    add_salt,
    collect_salts,
    with_group_totals,
)
from revtally.sources.workspace import CheckpointFn, materialize, scratch
from revtally.vocabulary import NEW


def linked_accounts(billing: DataFrame) -> DataFrame:
    """Assign each customer their company's id (its minimum customer id) and account count.

    Accounts are linked if they ever used the same name, ignoring case and surrounding spaces. Each
    links only to the name's minimum account id, so a name used n times yields n edges, not n * n.
    """
    normalized_name = lower(trim("customer_name")).alias("name")
    min_id = F.min("customer_id").alias("parent")
    account_count = count("*").alias("accounts")
    with scratch(billing.sparkSession) as checkpoint:
        names = checkpoint(billing.select("customer_id", normalized_name).distinct())
        salted_names = add_salt(names.filter(col("name") != ""), "customer_id")
        shared_names = (
            salted_names.groupBy("name")
            .agg(min_id, account_count, collect_salts())
            .filter("accounts > 1")
        )
        edges = join_salted(salted_names, shared_names, "name").selectExpr(
            "customer_id AS node", "parent"
        )
        components = connected_components(edges.filter("node != parent"), checkpoint)
        companies = with_group_totals(components, "root", "node", account_count)
        return materialize(
            names.select("customer_id")
            .distinct()
            .join(
                companies.withColumnRenamed("node", "customer_id"),
                "customer_id",
                "left",
            )
            .selectExpr(
                "customer_id",
                "coalesce(root, customer_id) AS company_id",
                "coalesce(accounts, 1) AS company_accounts",
            )
        )


def company_signups(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Split each month's signups between first-time companies and those that signed up earlier.

    ``accounts`` is the result of ``linked_accounts``.
    """
    account_signups = (
        movements.filter(type_is(NEW))
        .groupBy("customer_id", "event_month")
        .agg(F.sum(delta_cents()).alias("cents"))
    )
    first_month = F.min("event_month").over(Window.partitionBy("company_id"))
    return (
        account_signups.join(accounts, "customer_id")
        .groupBy("company_id", "event_month")
        .agg(F.sum("cents").alias("cents"))
        .withColumn("is_first", col("event_month") == first_month)
        .groupBy("event_month")
        .agg(
            expr("count_if(is_first) AS new_companies"),
            from_cents("sum(if(is_first, cents, 0))").alias("new_company_mrr"),
            expr("count_if(NOT is_first) AS known_companies"),
            from_cents("sum(if(is_first, 0, cents))").alias("known_company_mrr"),
        )
    )


def connected_components(
    edges: DataFrame, checkpoint_result: CheckpointFn = materialize
) -> DataFrame:
    """Find each node's ``root``, the minimum node in its component, from edges ``node > parent``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), until every component is a star. Each iteration roughly halves
    the length of any path and never adds edges. Iterations are checkpointed to shared storage, and
    the result is materialized with ``checkpoint_result``.
    """
    with scratch(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges)
        while True:
            edges = checkpoint(_small_star(_large_star(edges)))
            if edges.filter("moved").isEmpty():
                break
        roots = edges.select(col("parent").alias("node"), "parent").distinct()
        return checkpoint_result(
            edges.select("node", "parent").union(roots).toDF("node", "root")
        )


def _with_min_neighbour(pairs: DataFrame) -> DataFrame:
    """Add a ``least`` column with the minimum ``neighbour`` of each pair's ``centre``."""
    pairs = add_salt(pairs, "neighbour")
    min_neighbours = pairs.groupBy("centre").agg(
        F.min("neighbour").alias("least"), collect_salts()
    )
    return join_salted(pairs, min_neighbours, "centre")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    pairs = edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )
    return (
        _with_min_neighbour(pairs)
        .filter("neighbour > centre")
        .selectExpr("neighbour", "least(centre, least)", "least < centre")
        .toDF("node", "parent", "moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    pairs = edges.selectExpr("node AS centre", "parent AS neighbour", "moved")
    return (
        _with_min_neighbour(pairs)
        .selectExpr(
            "*", "if(neighbour = least, centre, neighbour) AS node", "least AS parent"
        )
        .groupBy("node", "parent")
        .agg(expr("bool_or(moved OR neighbour != least) AS moved"))
    )
