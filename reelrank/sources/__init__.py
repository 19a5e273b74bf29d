"""Readers and writers for input tables, CSV files, zip archives, stored tables and databases."""
