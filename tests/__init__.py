"""Tests for the spellwork library."""
