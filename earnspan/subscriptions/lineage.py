"""Subscription lineage. A school's plan change starts a new subscription the day after the old ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.operators.graph import find_roots
from earnspan.operators.joins import lookup_join
from earnspan.operators.rows import with_optimizer_barrier
from earnspan.revenue.invoices import START, select_subscription_charges
from earnspan.sources.scratch import materialize

_PREDECESSOR_JOIN_KEYS = ("school_id", "subscription_type", "start_date")


def with_predecessors(subscriptions: DataFrame) -> DataFrame:
    """Return each valid subscription's ID and start date, with its predecessor's as a struct.

    A predecessor has the same school and type and ends the day before the subscription starts.
    Candidates are deduplicated before the join, keeping the lowest ID for each join key.
    """
    subscriptions = materialize(
        subscriptions.select(
            "subscription_id", *_PREDECESSOR_JOIN_KEYS, "billed_until_date"
        ),
        "terms",
    )
    predecessors = subscriptions.groupBy(
        "school_id",
        "subscription_type",
        F.date_add("billed_until_date", 1).alias("next_day"),
    ).agg(F.min(F.struct("subscription_id", "start_date")).alias("predecessor"))
    linked_df = lookup_join(
        subscriptions,
        predecessors.withColumnRenamed("next_day", "start_date"),
        _PREDECESSOR_JOIN_KEYS,
    )
    return linked_df.select("subscription_id", "start_date", "predecessor")


def trace_lineage(subscriptions: DataFrame) -> DataFrame:
    """Return each valid subscription's root subscription and depth (number of plan changes)."""
    linked_df = materialize(with_predecessors(subscriptions), "predecessors")
    node = F.struct("subscription_id", "start_date")
    edges = linked_df.filter(F.col("predecessor").isNotNull()).select(
        node.alias("node"), F.col("predecessor").alias("parent")
    )
    roots = find_roots(edges).select("node.subscription_id", "root", "depth")
    root = F.coalesce("root", node)
    return linked_df.join(roots, "subscription_id", "left").select(
        "subscription_id",
        F.col("predecessor.subscription_id").alias("predecessor_id"),
        root["subscription_id"].alias("root_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        root["start_date"].alias("root_start_date"),
    )


def count_product_transitions(
    subscriptions: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Count plan changes by the last product billed before the change and the first after it."""
    sort_key = F.struct(START, "product_id")
    first_last_products = with_optimizer_barrier(
        select_subscription_charges(
            invoices.filter(F.col("product_id").isNotNull()), "product_id"
        )
        .groupBy("subscription_id")
        .agg(
            F.min(sort_key)["product_id"].alias("first"),
            F.max(sort_key)["product_id"].alias("last"),
        )
    )
    plan_changes = (
        with_predecessors(subscriptions)
        .select(
            "subscription_id",
            F.col("predecessor.subscription_id").alias("predecessor_id"),
        )
        .dropna()
    )
    # Pre-aggregate to one row per predecessor and product, regardless of the number of successors.
    successor_counts = (
        plan_changes.join(first_last_products, "subscription_id", "left")
        .groupBy(
            F.col("predecessor_id").alias("subscription_id"),
            F.col("first").alias("to_product_id"),
        )
        .count()
    )
    return (
        successor_counts.join(first_last_products, "subscription_id", "left")
        .groupBy(F.col("last").alias("from_product_id"), "to_product_id")
        .agg(F.sum("count").alias("n_changes"))
    )
