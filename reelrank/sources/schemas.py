"""Schemas and maximum string lengths, in characters, for the staging and serving tables."""

STAGED_MOVIES_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
STAGED_MEANS_SCHEMA = "movie_id BIGINT, rating FLOAT"
SERVING_SCHEMA = "movie_id BIGINT, title STRING, year SMALLINT, genre STRING, genre_key STRING, rating FLOAT"

# Staging truncates longer values; the serving table rejects the row.
STAGED_TEXT_WIDTH = 200
SERVING_TITLE_WIDTH = 190
SERVING_GENRE_WIDTH = 60
