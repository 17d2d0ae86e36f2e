"""Tests that applying a delivery shuffles only affected rows and matches a full build."""

from __future__ import annotations

import pytest

from earnspan.operators.joins import sparse_lookup_join
from earnspan.plans import feeds
from earnspan.plans.build import MART, SLICES
from earnspan.plans.restate import apply_delivery
from earnspan.revenue.attribution import enrich
from earnspan.revenue.mart import mart_from_slices, compute_monthly_slices
from earnspan.sources.billing import Billing
from tests.messy_data import HEADER
from tests.support import (
    VALID_PARENT_TABLES,
    assert_same_rows,
    change,
    make_file_lines,
    invoice,
    make_raw_df,
    rows_of,
    count_shuffled_rows,
    crash_before_commit,
    write_sources,
)


def make_january_invoice(amount: str, invoice_id: str | None):
    return invoice("2024-01-01", "2024-01-31", amount, invoice_id=invoice_id)


def write_and_load_billing(spark, base_dir, invoices, **tables) -> Billing:
    data_dir = write_sources(
        base_dir / "data", **{**VALID_PARENT_TABLES, "invoices": invoices, **tables}
    )
    return Billing.from_folder(spark, data_dir)


def make_change_log(spark, *changes):
    entries = [
        change(n, "2026-01-05", operation, values)
        for n, (operation, values) in enumerate(changes)
    ]
    return make_raw_df(spark, "invoice_changes", entries)


def test_single_correction_does_not_shuffle_unchanged_invoices(
    spark, tmp_path, warehouse, as_on_a_cluster
):
    billing = write_and_load_billing(
        spark, tmp_path, [make_january_invoice("1", str(n % 100)) for n in range(5000)]
    )
    apply_delivery(billing, warehouse)
    change_log = make_change_log(spark, ("update", make_january_invoice("7", "0")))
    assert (
        count_shuffled_rows(
            spark, lambda: apply_delivery(billing, warehouse, log=change_log)
        )
        < 1000
    )
    assert rows_of(warehouse[MART].read().select("mrr_usd")) == [(4957,)]


def test_next_run_recovers_interrupted_deliveries(spark, tmp_path, warehouse):
    billing = write_and_load_billing(
        spark,
        tmp_path,
        [make_january_invoice("1", key) for key in ("a", "a", "b", None)],
    )
    apply_delivery(billing, warehouse)
    original_files = set(warehouse[SLICES].read().inputFiles())
    # Synthetic delivery with one existing invoice and one new invoice.
    csv_lines = [
        HEADER,
        "b,,,,,2024-01-01,2024-01-31,9",
        "c,,,,,2024-01-01,2024-01-31,300",
    ]
    lines_df = make_raw_df(spark, "invoice_csv_lines", make_file_lines("f", csv_lines))
    with crash_before_commit(warehouse[MART]):
        apply_delivery(billing, warehouse, lines=lines_df)
    assert original_files < set(warehouse[SLICES].read().inputFiles())
    change_log = make_change_log(
        spark,
        ("update", make_january_invoice("20", "a")),
        ("delete", {"invoice_id": "b"}),
    )
    with crash_before_commit(warehouse[SLICES]):
        apply_delivery(billing, warehouse, log=change_log)

    mart = apply_delivery(billing, warehouse, lines=lines_df)
    slices = warehouse[SLICES].read()
    assert rows_of(slices.select("invoice_id", "mrr_usd")) == [
        (None, 1),
        ("a", 20),
        ("c", 300),
    ]
    assert_same_rows(
        slices,
        compute_monthly_slices(enrich(feeds.get_current_billing(billing, warehouse))),
    )
    assert_same_rows(mart, mart_from_slices(slices))


def test_dimension_update_propagates_to_unchanged_invoices(spark, tmp_path, warehouse):
    for country in ("Arvenia", "Elsewhere"):
        customers = [{"customer_id": "cus", "country": country}]
        billing = write_and_load_billing(
            spark, tmp_path, [make_january_invoice("1", "a")], customers=customers
        )
        assert rows_of(apply_delivery(billing, warehouse).select("country")) == [
            (country,)
        ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("words", [8, 2**20])
def test_sparse_lookup_join_is_exact_regardless_of_filter_saturation(
    spark, as_on_a_cluster, monkeypatch, how, words
):
    monkeypatch.setattr("earnspan.operators.joins._FILTER_WORDS", words)
    facts = spark.range(3000).selectExpr("id", "nullif(id % 1000, 5) AS key")
    dimension = spark.range(150).selectExpr("nullif(id % 100, 7) AS key", "id AS label")
    assert_same_rows(
        sparse_lookup_join(facts, dimension, "key", how),
        facts.join(dimension, "key", how),
    )
