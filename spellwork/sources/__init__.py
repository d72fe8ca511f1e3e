"""Schema definitions and utilities for reading, loading and publishing tables and files."""
