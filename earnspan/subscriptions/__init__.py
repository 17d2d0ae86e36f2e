"""Subscription lifecycle analytics: churn, survival, plan changes and renewals."""
