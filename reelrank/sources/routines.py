"""SQL table functions for searching a serving table and listing its genres."""

from pyspark.sql import SparkSession

from reelrank.functions.text import ACCENTED_LETTERS, BASE_LETTERS

# Spark runs ORDER BY ... LIMIT by merging per-task heaps in one task, which suits small limits.
MAX_HEAP_SIZE = 1_000


def _collation_key_sql(sql_expr: str) -> str:
    return (
        f"translate(upper(rtrim({sql_expr})), '{ACCENTED_LETTERS}', '{BASE_LETTERS}')"
    )


_RANK_ORDER_SQL = (
    f"rating DESC, year DESC, {_collation_key_sql('title')}, movie_id, genre"
)

# Spark inlines the arguments as constants, so filters are pushed down to the scan and only one of
# the two ranking strategies remains in the plan:
#
# * For small n, the top rows of each task are merged.
# * Otherwise, matches are bucketed into narrow rating bands. Each band is ranked independently and
#   offset by the row count of the preceding bands, so no task sorts a whole genre. Ratings such as
#   4.0 have many ties; they fall on the upper bound of their band and are further split by year.
_RATED_FILMS_DDL = f"""rated_films(
    n INT DEFAULT NULL,
    pattern STRING DEFAULT NULL,
    year_from INT DEFAULT NULL,
    year_to INT DEFAULT NULL,
    genre_name STRING DEFAULT NULL)
RETURNS TABLE (
    row_no BIGINT, movie_id BIGINT, title STRING, genre STRING, year SMALLINT, rating DOUBLE)
COMMENT 'The first n matches in catalog order. A null argument does not filter.'
RETURN
WITH matches AS (
    SELECT movie_id, title, genre, genre_key, year, rating
    FROM {{catalog}}
    WHERE (genre_name IS NULL OR genre_key = {_collation_key_sql("genre_name")})
      AND (year_from IS NULL OR year >= year_from)
      AND (year_to IS NULL OR year <= year_to)
      AND (pattern IS NULL OR title RLIKE pattern)),
leaders AS (
    SELECT * FROM matches
    WHERE n <= {MAX_HEAP_SIZE}
    ORDER BY genre_key, {_RANK_ORDER_SQL}
    LIMIT {MAX_HEAP_SIZE}),
banded AS (
    SELECT *, ceil(rating * 1e3) AS band,
           if(rating * 1e3 = ceil(rating * 1e3), year, -1) AS band_year
    FROM matches
    WHERE n IS NULL OR n > {MAX_HEAP_SIZE}),
bands AS (
    SELECT genre_key, band, band_year,
           sum(count(*)) OVER (ORDER BY genre_key, band DESC, band_year DESC) - count(*) AS ahead
    FROM banded
    GROUP BY genre_key, band, band_year),
placed AS (
    SELECT movie_id, title, genre, year, rating,
           row_number() OVER (ORDER BY genre_key, {_RANK_ORDER_SQL}) AS row_no
    FROM leaders
    UNION ALL
    SELECT movie_id, title, genre, year, rating,
           ahead + row_number() OVER (PARTITION BY genre_key, band, band_year ORDER BY {_RANK_ORDER_SQL})
    FROM banded JOIN bands USING (genre_key, band, band_year)
    WHERE n IS NULL OR ahead < n)
SELECT row_no, movie_id, title, genre, year, rint(CAST(rating AS DOUBLE) * 10) / 10
FROM placed
WHERE n IS NULL OR row_no <= n
"""

_ALL_GENRES_DDL = """all_genres()
RETURNS TABLE (row_no BIGINT, genre_key STRING, genre STRING)
COMMENT 'The genres that can be searched, in the order of a search without a genre list.'
RETURN
SELECT row_number() OVER (ORDER BY genre_key), genre_key, min(genre)
FROM {catalog}
GROUP BY genre_key
"""


def define_routines(
    spark: SparkSession, catalog: str, database: str | None = None
) -> None:
    """Create or replace ``rated_films`` and ``all_genres`` over the table or view ``catalog``.

    The functions are persisted in ``database`` if given, and are session-scoped otherwise.
    """
    ddl_prefix = f"FUNCTION {database}." if database else "TEMPORARY FUNCTION "
    for ddl in (_RATED_FILMS_DDL, _ALL_GENRES_DDL):
        spark.sql(f"CREATE OR REPLACE {ddl_prefix}{ddl.format(catalog=catalog)}")
