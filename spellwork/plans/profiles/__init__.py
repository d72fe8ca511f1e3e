"""Descriptive statistics of the register."""
