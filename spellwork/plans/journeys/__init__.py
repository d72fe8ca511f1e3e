"""Person-level histories across spells."""
