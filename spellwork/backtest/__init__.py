"""Run backtests over a configured grid of splits, feature sets and models, and store the results."""
