"""Streaming jobs, backfilled from the stored register."""
