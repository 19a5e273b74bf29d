"""Independent DuckDB reference queries for the core jobs, run against the input tables.

The queries favour readability over performance. Tests compare each job's output with its query.
"""

from reelrank.functions.text import ACCENTED_LETTERS, BASE_LETTERS


def collation_key_sql(text_expr: str) -> str:
    """Return SQL for a string's collation key. DuckDB's ``upper`` does not expand the sharp s."""
    uppercased = f"upper(replace(rtrim({text_expr}, ' '), 'ß', 'SS'))"
    return f"translate({uppercased}, '{ACCENTED_LETTERS}', '{BASE_LETTERS}')"


def stored(mean_expr: str) -> str:
    """Return SQL that rounds a mean to five decimals and casts it to a 32-bit float."""
    return f"(round_even(({mean_expr})::DOUBLE * 100000, 0) / 100000)::FLOAT"


DISPLAY_RATING = "round_even(rating::DOUBLE * 10, 0) / 10"
TIE_BREAK = f"year DESC, {collation_key_sql('title')}, movie_id"
RANK_ORDER = f"rating DESC, {TIE_BREAK}"
YEAR_SUFFIX_PATTERN = r"'[\t-\r\x{85}\pZ]\(([0-9]{4})\)[\t\p{Zs}]*$'"
BEFORE_SNAPSHOT = "received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'"
TRUNCATED_TEXT_COLUMNS = (
    "left(coalesce(title, ''), 200) AS title, left(coalesce(genres, ''), 200) AS genres"
)


def dedupe_movies_sql(records: str, order_by: str) -> str:
    """Return SQL that keeps the first record per movie id, in the staging schema."""
    return f"""(
        SELECT movie_id, {TRUNCATED_TEXT_COLUMNS} FROM {records} WHERE movie_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY {order_by}) = 1)"""


def mean_ratings_sql(votes: str) -> str:
    """Return SQL for each movie's mean rating, at storage precision, and vote count."""
    return f"""(
        SELECT movie_id, {stored("avg(rating)")} AS rating, count(*) AS n_votes
        FROM {votes} GROUP BY movie_id)"""


def dated(movies: str) -> str:
    """Return SQL that extracts the year from the title and drops movies without one."""
    return f"""(
        SELECT * REPLACE (regexp_replace(title, {YEAR_SUFFIX_PATTERN}, '') AS title),
               regexp_extract(title, {YEAR_SUFFIX_PATTERN}, 1)::SMALLINT AS year
        FROM {movies} WHERE regexp_matches(title, {YEAR_SUFFIX_PATTERN}))"""


def genre_tokens_sql(movies: str) -> str:
    """Return SQL that unnests the genre list, skipping movies with the no-genres placeholder."""
    return f"""(
        SELECT * EXCLUDE (genres), unnest(string_split(genres, '|')) AS genre
        FROM {movies} WHERE {collation_key_sql("genres")} <> '(NO GENRES LISTED)')"""


def catalog_sql(movies: str, means: str) -> str:
    """Return SQL that builds catalog rows from staged movies and their mean ratings."""
    rated_movies = f"(SELECT * FROM {movies} JOIN {means} USING (movie_id))"
    return f"""(
        SELECT *, {collation_key_sql("genre")} AS genre_key FROM {genre_tokens_sql(dated(rated_movies))}
        WHERE rtrim(genre, ' ') <> '' AND length(title) <= 190 AND length(genre) <= 60)"""


def parse_lines_sql(lines: str, n_fields: int, checks: str) -> str:
    """Return SQL that parses non-header lines into unquoted fields ``f`` and an error ``reason``."""
    field_pattern = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
    return f"""(
        SELECT *, CASE WHEN NOT regexp_full_match(line_text, '{field_pattern}(?:,{field_pattern})*') THEN 'quote'
                       WHEN len(f) <> {n_fields} THEN 'field_count' {checks} END AS reason
        FROM (SELECT *, [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
                         FOR x IN regexp_extract_all(line_text || ',', '({field_pattern}),', 1)] AS f
              FROM {lines} WHERE line_no <> 1))"""


def _bad_id_sql(position: int) -> str:
    return f"WHEN NOT regexp_full_match(f[{position}], ' *[0-9]{{1,18}} *') THEN 'movie_id' "


_BAD_RATING = (
    r"WHEN NOT regexp_full_match(f[3], ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN 'rating'"
)

SERVING_COLUMNS = "movie_id, title, year, genre, genre_key, rating"

WITH_CATALOG = f"""WITH RECURSIVE
    staged AS {dedupe_movies_sql("movies", "line_no")},
    votes AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND isfinite(rating)),
    complete_votes AS (SELECT * FROM votes WHERE user_id IS NOT NULL AND rated_at IS NOT NULL),
    current_votes AS (
        SELECT user_id, movie_id, rating, rated_at FROM complete_votes
        QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1),
    means AS {mean_ratings_sql("votes")},
    rated AS (SELECT movie_id, title, genres, rating FROM staged JOIN means USING (movie_id)),
    catalog AS (SELECT {SERVING_COLUMNS} FROM {catalog_sql("staged", "means")}),
    entries AS (SELECT DISTINCT genre_key, movie_id, title, year, rating FROM catalog)"""

WITH_FILES = f"""WITH
    movie_checks AS {parse_lines_sql("movie_lines", 3, _bad_id_sql(1))},
    rating_checks AS {parse_lines_sql("rating_lines", 4, _bad_id_sql(2) + _BAD_RATING)},
    movie_records AS (
        SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS movie_id, f[2] AS title,
               f[3] AS genres
        FROM movie_checks WHERE reason IS NULL),
    rating_records AS (
        SELECT file_name, line_no, TRY_CAST(f[2] AS BIGINT) AS movie_id,
               TRY_CAST(f[3] AS DOUBLE) AS rating
        FROM rating_checks WHERE reason IS NULL),
    accepted_movies AS (
        SELECT * FROM movie_records
        WHERE file_name NOT IN (SELECT file_name FROM movie_checks WHERE reason IS NOT NULL)),
    accepted_votes AS (
        SELECT * FROM rating_records
        WHERE file_name NOT IN (SELECT file_name FROM rating_checks WHERE reason IS NOT NULL)),
    staged AS {dedupe_movies_sql("accepted_movies", "file_name, line_no")},
    means AS {mean_ratings_sql("accepted_votes")}"""

RESULT_COLUMNS = f"row_no, genre, title, year, {DISPLAY_RATING} AS rating"
FILM_COLUMNS = f"row_no, movie_id, title, genre, year, {DISPLAY_RATING} AS rating"
HAS_WAR = "contains(title, 'war')"
_EARLY_NINETIES_WAR = f"{HAS_WAR} AND year BETWEEN 1990 AND 1995"


def search_sql(
    columns: str, n: int | None = None, where: str = "true", genres: str = ""
) -> str:
    genre_names = (
        f"string_split('{genres}', '|')" if genres else "list(DISTINCT genre_key)"
    )
    return f"""{WITH_CATALOG},
        names AS (SELECT list_sort({genre_names}) AS names {"" if genres else "FROM catalog"}),
        blocks AS (
            SELECT unnest(names) AS requested, generate_subscripts(names, 1)::INT AS block_no
            FROM names),
        hits AS (
            SELECT *, row_number() OVER (PARTITION BY block_no ORDER BY {RANK_ORDER}, genre) AS place
            FROM blocks JOIN catalog ON genre_key = {collation_key_sql("requested")} WHERE {where})
        SELECT {columns} FROM (
            SELECT *, row_number() OVER (ORDER BY block_no, place) AS row_no
            FROM hits WHERE place <= {n or "place"})"""


def ordered_catalog_sql(columns: str, where: str = "true", keep: str = "true") -> str:
    return f"""{WITH_CATALOG}
        SELECT {columns} FROM (
            SELECT *, row_number() OVER (ORDER BY genre_key, {RANK_ORDER}, genre) AS row_no
            FROM catalog WHERE {where})
        WHERE {keep}"""


BAD_CSV_LINES = f"""{WITH_FILES}
    SELECT 'movies' AS source, file_name, line_no, line_text, reason
    FROM movie_checks WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'ratings', file_name, line_no, line_text, reason
    FROM rating_checks WHERE reason IS NOT NULL"""
MOVIES_FROM_FILES = f"{WITH_FILES} SELECT * FROM staged"
MEANS_FROM_FILES = f"{WITH_FILES} SELECT movie_id, rating FROM means"
CATALOG_FROM_FILES = (
    f"{WITH_FILES} SELECT {SERVING_COLUMNS} FROM {catalog_sql('staged', 'means')}"
)

STAGED_MOVIES = f"{WITH_CATALOG} SELECT * FROM staged"
STAGED_MEANS = f"{WITH_CATALOG} SELECT movie_id, rating FROM means"
BOTH_STAGING_TABLES = f"""{WITH_CATALOG}
    SELECT movie_id, title, genres, rating FROM staged FULL JOIN means USING (movie_id)"""

CATALOG = f"{WITH_CATALOG} SELECT * FROM catalog"
CATALOG_WITH_IDS = ordered_catalog_sql(
    "row_no AS id, movie_id, title, year, genre, rating"
)
CATALOG_GENRES = (
    f"{WITH_CATALOG} SELECT genre_key, min(genre) AS genre FROM catalog GROUP BY 1"
)
GENRE_LIST = f"SELECT row_number() OVER (ORDER BY genre_key) AS row_no, * FROM ({CATALOG_GENRES})"

FULL_RANKING = search_sql(RESULT_COLUMNS)
TOP_THREE_PER_GENRE = search_sql(RESULT_COLUMNS, 3)
WAR_TITLES_IN_TWO_GENRES = search_sql(
    RESULT_COLUMNS, 10, f"{HAS_WAR} AND year >= 1990", "Drama|Children"
)
WAR_TITLES_OF_EARLY_NINETIES = search_sql(RESULT_COLUMNS, 10, _EARLY_NINETIES_WAR)
FREE_TEXT_GENRE_SEARCH = search_sql(
    f"block_no, requested, {RESULT_COLUMNS}",
    2,
    genres="drama|War|Drama|War| Comedy|Melodrame|Cooking|",
)

FIRST_HUNDRED_ROWS = ordered_catalog_sql(FILM_COLUMNS, keep="row_no <= 100")
WAR_DRAMAS_OF_EARLY_NINETIES = ordered_catalog_sql(
    FILM_COLUMNS, f"{_EARLY_NINETIES_WAR} AND genre_key = 'DRAMA'", "row_no <= 10"
)


def to_csv_sql(query: str) -> str:
    return f"""
        SELECT 1::BIGINT AS row_no, 'genre,title,year,rating' AS line
        UNION ALL
        SELECT row_no + 1, printf('%s,"%s",%d,%.1f', genre, replace(title, '"', '""'), year, rating)
        FROM ({query})"""


FULL_RANKING_AS_CSV = to_csv_sql(FULL_RANKING)

WAR_TITLES_OF_EACH_GENRE = search_sql(
    f"genre_key, place, movie_id, title, genre, year, {DISPLAY_RATING} AS rating",
    3,
    HAS_WAR,
)
