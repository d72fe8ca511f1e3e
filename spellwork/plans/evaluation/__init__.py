"""Evaluation and comparison of stored scores from earlier runs."""
