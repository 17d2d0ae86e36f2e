"""Group customers into connected components based on the schools they paid for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.customers.levels import compute_net_billings
from earnspan.functions.money import round_to_cents_or_zero
from earnspan.operators.graph import connected_components
from earnspan.operators.joins import lookup_join
from earnspan.revenue.invoices import AMOUNT_USD
from earnspan.sources.scratch import materialize


def build_account_groups(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each invoiced customer with its group's smallest customer id, size and net billings."""
    customer_invoices = invoices.filter(F.col("customer_id").isNotNull())
    payers = materialize(
        customer_invoices.groupBy("subscription_id", "customer_id").agg(
            F.sum(AMOUNT_USD).alias(AMOUNT_USD)
        ),
        "payers",
    )
    edges = _build_shared_school_edges(payers.drop(AMOUNT_USD), subscriptions)
    components = connected_components(edges).toDF("customer_id", "group_id")
    members = (
        compute_net_billings(payers)
        .join(components, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        round_to_cents_or_zero(F.sum("net_usd")).alias("group_net_usd"),
    )
    return lookup_join(
        members, groups, ["group_id"], "inner", keyed_like=components
    ).select("customer_id", *groups.columns)


def _build_shared_school_edges(
    payers: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Build edges connecting each school's payers without generating all pairs.

    Each payer is linked to the subscription's lead, the payer with the smallest customer id. Each
    subscription lead is then linked to the smallest lead id for the same school.
    """
    leads = payers.groupBy("subscription_id").agg(
        F.min("customer_id").alias("lead"), (F.count("*") > 1).alias("is_shared")
    )
    subscription_schools = subscriptions.select("subscription_id", "school_id").dropna()
    invoiced_subscriptions = materialize(
        lookup_join(subscription_schools, leads, ["subscription_id"], "inner"),
        "paid-for",
    )

    subscription_leads = (
        invoiced_subscriptions.filter("is_shared")
        .select("subscription_id", "lead")
        .distinct()
    )
    school_leads = invoiced_subscriptions.groupBy("school_id").agg(
        F.min("lead").alias("customer_id")
    )
    edge_dfs = [
        lookup_join(payers, subscription_leads, ["subscription_id"], "inner"),
        lookup_join(invoiced_subscriptions, school_leads, ["school_id"], "inner"),
    ]
    subscription_edges, school_edges = (
        df.selectExpr("customer_id AS a", "lead AS b") for df in edge_dfs
    )
    return subscription_edges.unionByName(school_edges)
