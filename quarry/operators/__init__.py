"""Reusable DataFrame operators: statistics, order statistics, splits, metrics, grid joins."""
