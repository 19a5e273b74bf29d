"""Batch search: run a table of searches, each with its own parameters, in a single job."""
