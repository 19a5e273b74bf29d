"""User and movie models, persisted and evaluated against a baseline on held-out data."""
