"""Backtests, each configured by the JSON file of the same name."""
