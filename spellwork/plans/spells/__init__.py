"""Spells, their labels, splits and snapshots."""
