"""Catalog and vote reports: audits, alternative rankings, genres, audiences and estimates."""
