"""Feature engineering queries."""
