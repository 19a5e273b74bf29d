"""Incremental updates to the stored tables between full rebuilds."""
