"""Exploratory profiling of the billing data: keys, joins, amounts, periods and estimates."""
