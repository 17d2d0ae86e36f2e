"""Test the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from earnspan.catalog import discover_queries
from earnspan.operators.joins import lookup_join
from earnspan.quality.report import source_report
from earnspan.session import session_settings
from earnspan.sources.billing import Billing
from earnspan.sources.scratch import materialize
from tests.support import get_physical_plan

QUERIES = discover_queries()


@pytest.fixture
def final_plan(spark, messy_dir):
    """Return a function that runs a query by name and extracts only its final AQE plan."""

    def get_final_plan(name: str) -> str:
        result_df = QUERIES[name](spark, messy_dir)
        result_df.collect()
        return get_physical_plan(result_df).partition("== Initial Plan ==")[0]

    return get_final_plan


def test_small_dimensions_are_broadcast_based_on_size(final_plan):
    plan = final_plan("enrich_invoices")
    assert "SortMergeJoin" not in plan and "_salt" not in plan


def test_dimension_estimated_as_small_stays_broadcast(spark):
    padded_df = spark.range(20_000).selectExpr("repeat('0', 200) || id AS key")
    compressible_df = materialize(padded_df, "keys").distinct()
    facts_df = spark.range(300_000).selectExpr("string(id % 2) AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        joined_df = lookup_join(facts_df, compressible_df, ["key"], "inner")
        joined_df.collect()
    assert "SortMergeJoin" not in get_physical_plan(joined_df)


def test_large_dimensions_use_salted_join_instead_of_broadcast(
    final_plan, as_on_a_cluster
):
    plan = final_plan("enrich_invoices")
    assert "Broadcast" not in plan
    for join_key in ("school_id", "subscription_id"):
        assert re.search(rf"Join \[{join_key}#\d+, _salt#\d+\]", plan)


def test_source_report_scans_invoices_twice(spark, messy_dir):
    plan = get_physical_plan(source_report(Billing.from_folder(spark, messy_dir)))
    assert len(re.findall(r"FileScan parquet \[invoice_id", plan)) == 2
    assert plan.count("FileScan") == 2 * 5 + 4


def test_scans_prune_unused_columns(final_plan):
    assert "ReadSchema: struct<product_id:string,amount_usd:string>" in final_plan(
        "product_price_range"
    )
    assert "ReadSchema: struct<amount_usd:string>" in final_plan("amount_profile")


def test_filter_on_parsed_columns_does_not_repeat_parsing(final_plan):
    assert final_plan("active_customers_daily").count("RLIKE") == 3


def test_id_filter_is_pushed_down_to_scan(final_plan):
    assert "PushedFilters: [IsNotNull(customer_id)]" in final_plan("mrr_by_customer")


@pytest.mark.parametrize(
    "name", ["check_reconciliation", "top_customers_by_month", "audit_sample"]
)
def test_invoice_scan_is_reused(final_plan, as_on_a_cluster, name):
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*amount_usd", final_plan(name))) == 1
    )


def test_semi_join_filters_to_top_customer_names_before_shuffle(
    final_plan, as_on_a_cluster
):
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi", final_plan("top_customers_by_month")
    )


@pytest.mark.parametrize("name", ["key_frequency", "customers_per_subscription"])
def test_sort_on_mostly_tied_counts_avoids_skew(
    spark, messy_dir, as_on_a_cluster, name
):
    partition_ids = (
        QUERIES[name](spark, messy_dir).selectExpr("spark_partition_id()").collect()
    )
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 4


@pytest.mark.parametrize("name", ["top_customers_by_month", "audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(final_plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", final_plan(name))
