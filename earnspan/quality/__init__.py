"""Data-quality rules, the checks that enforce them, and revenue reconciliation."""
