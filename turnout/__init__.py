"""Turnout: Spark pipelines that derive per-fan match attendance from a club's raw source data."""
