"""Deterministic sampling that an auditor can reproduce using only SHA-256."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnspan.functions.calendars import month_of
from earnspan.operators.rows import with_optimizer_barrier


def stratified_sample(invoices: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Sample the ids with the smallest hashes per issue month and kind (invoice or credit note).

    The sample is independent of row order and duplicates. Spark applies the limit within each task
    before the shuffle, so a full stratum is never shuffled to a single partition.
    """
    stratum_keys = ["month", "kind"]
    kind = F.when(F.col("amount_usd") < 0, "credit_note").otherwise("invoice")
    population = (
        with_optimizer_barrier(
            invoices.select("invoice_id", "invoice_date", "amount_usd")
        )
        .dropna()
        .select(
            month_of("invoice_date").alias("month"), kind.alias("kind"), "invoice_id"
        )
        .distinct()
    )
    hash_window = Window.partitionBy(*stratum_keys).orderBy(F.sha2("invoice_id", 256))
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    ranked = population.withColumn("draw", F.row_number().over(hash_window))
    return ranked.filter(F.col("draw") <= per_stratum).join(stratum_sizes, stratum_keys)
