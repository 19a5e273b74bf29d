"""Core pipeline: load and stage the inputs, build the serving table, and search it."""
