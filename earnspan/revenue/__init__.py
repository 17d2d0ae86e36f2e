"""Revenue recognition: the MRR mart and related reports, built from amortized invoices."""
