"""Recurring-revenue analytics on Apache Spark.

Invoices are cast to typed columns, attributed to a country and a use case, amortized over their
billing periods, and aggregated into Monthly Recurring Revenue (MRR). Supporting packages validate,
correct, audit and explain the result.
"""

__version__ = "0.1.0"
