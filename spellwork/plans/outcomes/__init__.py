"""Spell outcomes and the events leading to them."""
