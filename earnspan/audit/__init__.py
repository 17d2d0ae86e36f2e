"""Billing audits: missed and double billing, credit notes, prices and samples."""
