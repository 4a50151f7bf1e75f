"""Synthetic datasets and comparison helpers for the tests."""
