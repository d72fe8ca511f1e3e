"""Data-quality and leakage checks."""
