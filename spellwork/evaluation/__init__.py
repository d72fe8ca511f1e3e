"""Evaluate how well model scores rank spells, and compare experiment runs."""
