"""Incremental updates to stored tables. Every merge in this package is idempotent."""
