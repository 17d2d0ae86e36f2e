"""Profiling of key uniqueness, relationship cardinality and join coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.operators.joins import lookup_join
from earnspan.revenue.attribution import deduplicate_with_count, join_multiplicity
from earnspan.sources.billing import Billing


def count_by_value(df: DataFrame, column: str) -> DataFrame:
    """Count rows per column value, including null, as ``n_rows``, most frequent first."""
    return sort_by_count_desc(deduplicate_with_count(df, column, name="n_rows"))


def sort_by_count_desc(counts: DataFrame) -> DataFrame:
    """Sort a (key, count) DataFrame by descending count.

    Nearly all counts are equal, and range partitioning sends equal values to one task. Adding the
    key as a secondary sort column avoids that skew.
    """
    key_col, count_col = counts.columns
    return counts.orderBy(F.desc(count_col), key_col)


def count_distinct_per_key(df: DataFrame, key: str, **columns: str) -> DataFrame:
    """Count each column's distinct non-null values per key, using its keyword as the alias."""
    # Spark expands each row once per distinct aggregate, so deduplicate first to expand fewer rows.
    deduplicated = df.select(key, *columns.values()).distinct()
    count_fn = F.count_distinct if len(columns) > 1 else F.count
    return deduplicated.groupBy(key).agg(
        *[count_fn(column).alias(name) for name, column in columns.items()]
    )


def compute_join_coverage(billing: Billing) -> DataFrame:
    """Count total rows and matches per dimension when joining invoices to all four dimensions.

    Each table is pre-aggregated to counts per key. Multiplying these gives the joined row counts
    without materializing the full join.
    """
    subscription_schools = deduplicate_with_count(
        billing.subscriptions, "subscription_id", "school_id", name="n_links"
    )
    schools = deduplicate_with_count(billing.schools, "school_id", name="n_schools")
    subscriptions = (
        lookup_join(
            subscription_schools,
            schools,
            ["school_id"],
            keyed_like=billing.subscriptions,
        )
        .groupBy("subscription_id")
        .agg(
            F.sum(F.col("n_links") * join_multiplicity("n_schools")).alias(
                "n_subscriptions"
            ),
            F.sum(F.col("n_links") * F.col("n_schools")).alias("n_schools"),
        )
    )
    dimensions = {
        "subscription_id": subscriptions,
        "customer_id": deduplicate_with_count(
            billing.customers, "customer_id", name="n_customers"
        ),
        "product_id": deduplicate_with_count(
            billing.products, "product_id", name="n_products"
        ),
    }
    joined = deduplicate_with_count(billing.invoices, *dimensions, name="n_invoices")
    for join_key, dimension in dimensions.items():
        joined = lookup_join(
            joined, dimension, [join_key], keyed_like=billing.invoices
        ).drop(join_key)

    def count_joined_rows(**match_cols: str) -> Column:
        """Count joined rows. Pass ``dimension=count_column`` to count only that column's matches."""
        row_count = F.col("n_invoices")
        for table in ("subscriptions", "customers", "products"):
            row_count *= (
                F.col(match_cols[table])
                if table in match_cols
                else join_multiplicity(f"n_{table}")
            )
        return F.coalesce(F.sum(row_count), F.lit(0))

    return joined.agg(
        count_joined_rows().alias("total_invoices"),
        count_joined_rows(subscriptions="n_subscriptions").alias(
            "matched_subscriptions"
        ),
        count_joined_rows(products="n_products").alias("matched_products"),
        count_joined_rows(subscriptions="n_schools").alias("matched_schools"),
        count_joined_rows(customers="n_customers").alias("matched_customers"),
    )
