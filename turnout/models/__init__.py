"""Scoring models, fitted on weighted counts aggregated by Spark."""
