"""Generic DataFrame transformations with no register-specific logic."""
