"""Joins, windows and sampling that handle data skew."""
