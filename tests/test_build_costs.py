"""Tests that a validated build avoids unnecessary shuffles and joins of the invoices."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from earnspan.operators import joins
from earnspan.operators.skew import has_hot_key
from earnspan.plans import checked
from earnspan.plans.build import MART
from earnspan.quality.screening import validate_sources
from earnspan.revenue.attribution import Attribution
from earnspan.sources.billing import Billing
from tests.support import (
    VALID_PARENT_TABLES,
    make_billing,
    invoice,
    rows_of,
    count_shuffled_rows,
    write_sources,
)

NUM_VALID_INVOICES = 5000


def make_january_invoice(
    invoice_id: str | None, amount: str | None = "31", **overrides
) -> dict:
    return invoice(
        "2024-01-01", "2024-01-31", amount, invoice_id=invoice_id, **overrides
    )


@pytest.fixture
def screen(spark, tmp_path, as_on_a_cluster):
    """Validate invoices among many valid ones; return valid ids, rejections and shuffled row count."""

    def run_validation(*invoices: dict) -> tuple[list[tuple], list[tuple], int]:
        valid_invoices = [
            make_january_invoice(f"sound-{n}") for n in range(NUM_VALID_INVOICES)
        ]
        data_dir = write_sources(
            tmp_path, **VALID_PARENT_TABLES, invoices=[*valid_invoices, *invoices]
        )
        billing = Billing.from_folder(spark, data_dir)
        results = []
        # Hot-key sampling is bounded but covers all of a table this small, so run it before measuring.
        assert not has_hot_key(billing.invoices, "invoice_id")
        n_shuffled = count_shuffled_rows(
            spark, lambda: results.append(validate_sources(billing))
        )
        valid_df = results[0].kept.invoices
        rejected_df = results[0].quarantined["invoices"]
        assert (
            valid_df.filter("invoice_id LIKE 'sound-%'").count() == NUM_VALID_INVOICES
        )
        other_ids_df = valid_df.filter("invoice_id NOT LIKE 'sound-%'").select(
            "invoice_id"
        )
        return (
            rows_of(other_ids_df),
            rows_of(rejected_df.select("invoice_id", "reasons")),
            n_shuffled,
        )

    return run_validation


def test_validation_shuffles_only_ids_of_valid_invoices(screen):
    valid_ids, rejected, n_shuffled = screen(
        *[make_january_invoice("copied"), make_january_invoice(None)] * 2,
        make_january_invoice("disputed"),
        make_january_invoice("disputed", customer_id="unknown"),
        make_january_invoice("orphan", subscription_id="unknown", product_id="unknown"),
        make_january_invoice("unpriced", None),
    )
    assert valid_ids == [("copied",)]
    assert rejected == [
        (None, ["missing_invoice_id"]),
        ("disputed", ["conflicting_invoice_id"]),
        ("disputed", ["conflicting_invoice_id", "orphaned_customer_id"]),
        ("orphan", ["orphaned_subscription_id", "orphaned_product_id"]),
        ("unpriced", ["missing_amount_usd"]),
    ]
    assert n_shuffled < 1.5 * NUM_VALID_INVOICES


def test_validation_keeps_valid_invoices_despite_bloom_filter_false_positives(
    screen, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    valid_ids, rejected, _ = screen(
        *[make_january_invoice(f"copied-{n}") for n in range(200)] * 2
    )
    assert len(valid_ids) == 200 and rejected == []


def test_validated_build_runs_attribution_once_and_detects_lost_revenue(
    spark, warehouse
):
    # Each of the 60 months earns under half a cent, so every mart row rounds to zero.
    tiny_invoice = invoice("2020-01-01", "2024-12-31", "0.20")
    billing = make_billing(spark, **VALID_PARENT_TABLES, invoices=[tiny_invoice])
    with patch.object(
        Attribution, "apply", autospec=True, side_effect=Attribution.apply
    ) as mock_apply:
        result = checked.build_if_valid(billing, warehouse)
    assert [tuple(failure[:4]) for failure in result.failures] == [
        ("mart", "mrr_usd", "reconciles", 1)
    ]
    assert warehouse[MART].read().count() == 60
    assert mock_apply.call_count == 1
