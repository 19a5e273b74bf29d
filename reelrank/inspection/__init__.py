"""Standalone jobs for inspecting each step of the load, build and search pipelines.

Each job returns the output of one step, which helps to debug where a movie was dropped or how it
got its rank. The jobs add no logic: they call the same functions as the full pipeline.
"""
