"""Small synthetic test datasets, including deliberately malformed records."""

import io
import math
import random
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelrank.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

_TITLES = [
    "Steward",
    "steward",
    "Stéward",
    "Stewards",
    "Stewart",
    "Warden",
    "Reward, The",
    "The Reward",
    "THE REWARD ",
    "Award, An",
    "Straße",
    "STRASSE",
    'Say "Hi", The',
    "Two\nLines",
    "Back\\slash",
    "мир",
    "мор",
    "🎬 war",
    "🎭 war",
    "￮ war",
    "Remake (1984)",
    "",
    " ",
    "A",
    "x" * 190,
    "y" * 191,
    "z" * 200,
]
_TITLE_SUFFIXES = [" (1990)", " (1993)", " (1995)"] * 8 + [
    " (2010)",
    " (1989) \t",
    " (1993)",
    "\n(1993)　",
    " (0000)",
    " (9999)",
    "",
    "(1993)",
    " (1993-1995)",
    " (1993) cut",
    " (1993)\n",
    " (１９９３)",
]
_GENRES = ["Drama", "Comedy", "Children", "War"] * 5 + [
    "drama",
    "Drama ",
    " Comedy",
    "Mélodrame",
    "MELODRAME",
    "Romance",
    "",
    " ",
    "\t",
    "a/b=c",
    "(no genres listed)",
    "(No Genres Listed) ",
    "ß" * 60,
    "g" * 61,
]
_RATINGS = (
    [step / 2 for step in range(1, 11)] * 4
    + [4.0, 5.0] * 15
    + [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -1.0,
        0.0,
        7.0,
        3.25,
    ]
)
_DAYS = [
    "1969-12-31",
    "2022-11-06",
    "2023-03-31",
    "2023-12-25",
    "2023-12-31",
    "2024-01-01",
]
_PATTERNS = [None] * 6 + [
    "war",
    "(?i)war",
    "^S",
    ", The$",
    "",
    "é",
    '"',
    "NULL",
    "(war",
    "*war",
]
_GENRE_LISTS = [
    None,
    None,
    "",
    "Drama",
    "drama|War|Drama",
    " Comedy|Melodrame|",
    "Cooking",
    "|",
]

_VALID_MOVIE_LINES = [
    '007,"Say ""Hi"", The (2005)",War',
    ' 8 ,Plain "quoted" (1999),Drama|Drama',
    '"9","",""',
    "10,Back\\slash (2001),A\\|B",
    '11, "Spaced" (1990), Drama',
    "7,Second (1999),Drama",
    "12,,",
    f"13,{'é' * 250},Drama",
    "999999999999999999,#Hash (2000),War",
    "14,Bare\rreturn (2000),War\r",
]
_INVALID_MOVIE_LINES = [
    "",
    "1,Short",
    "1,Long,A,B",
    '1,"Open (1999),Drama',
    '1,"Closed"late,Drama',
    "id,title,genres",
    "12.0,Float (1999),War",
    "-1,Signed (1999),War",
    "1234567890123456789,Wide (1999),War",
    '"',
    ",None (1999),War",
    "\t1,Tab (1999),War",
    "１,Full (1999),War",
    ' "1",Spaced (1999),War',
]
_VALID_RATING_LINES = [
    "1,7,4.0,1",
    ",007, 3 ,",
    '"guest, 1","8","-1.50","noon"',
    "1,10,+5,1",
    "1,7,4.0,1",
    "#,11,0,x",
    "2,14,2.5,1",
    "2,999999999999999999,1,1",
]
_INVALID_RATING_LINES = [
    "1,7,good,1",
    "1,7,NaN,1",
    "1,7,,1",
    "1,7,4.,1",
    "1,7,.5,1",
    "1,7,1e1,1",
    "1,x,y,1",
]


def at(day: str, **offset: float) -> datetime:
    """Return midnight UTC on ``day`` plus ``timedelta(**offset)``."""
    return datetime.fromisoformat(day).replace(tzinfo=UTC) + timedelta(**offset)


def write_tables(directory: Path, **tables: list[tuple]) -> str:
    """Write the input tables as Parquet and return the directory. Omitted tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, **files: str) -> str:
    """Write each keyword argument's text to ``<name>.csv`` and return the directory."""
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def make_dataset_zip(
    movies: str | bytes, ratings: str, compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive with the movies and ratings CSV files that a rebuild reads."""
    return make_zip(
        {"dataset/movies.csv": movies, "dataset/ratings.csv": ratings}, compression
    )


def to_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Flatten files into (file name, line number, line) rows, numbering lines from 1."""
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def add_dirty_votes(ratings: list[tuple]) -> list[tuple]:
    """Append duplicates of some rows, plus variants with null IDs or null or non-finite ratings."""
    dirty_rows = []
    for user, movie, rating, *timestamps in ratings[::25]:
        dirty_rows += [
            (user, movie, rating, *timestamps),
            (None, movie, rating, *timestamps),
        ]
        dirty_rows += [(user, None, rating, *timestamps)]
        dirty_rows += [
            (user, movie, invalid, *timestamps)
            for invalid in (None, math.nan, math.inf)
        ]
    return ratings + dirty_rows


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all input tables with ties, nulls, edge-case text and skewed movie and user keys."""
    rng = random.Random(seed)
    choice = rng.choice
    movie_ids = [*range(-2, 110), 2**62]

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.04 else value

    def make_movie_id() -> int | None:
        return maybe_null(choice([7, choice(movie_ids[:14]), choice(movie_ids)]))

    def make_movie_fields() -> tuple:
        genres = "|".join(rng.choices(_GENRES, k=rng.randint(1, 4)))
        return maybe_null(choice(_TITLES) + choice(_TITLE_SUFFIXES)), maybe_null(genres)

    def make_timestamp() -> datetime:
        return at(
            choice(_DAYS),
            minutes=30 * rng.randrange(50),
            microseconds=choice([0, 0, 0, 1]),
        )

    def add_delay(event_time: datetime) -> datetime:
        return event_time + timedelta(hours=choice([0, 0, 0, -1, 168, 169, 2000]))

    def make_vote() -> tuple:
        user_id = choice([1, rng.randrange(45), rng.randrange(90)])
        event_time = make_timestamp()
        return (
            maybe_null(user_id),
            make_movie_id(),
            choice(_RATINGS),
            maybe_null(event_time),
            add_delay(event_time),
        )

    def make_change(change_id: int) -> tuple:
        op = choice(["insert", "update", "update", "delete", "DELETE"])
        event_time = make_timestamp()
        fields = (
            (None, None)
            if op == "delete"
            else choice([make_movie_fields(), ("Same (2000)", "War")])
        )
        return (
            change_id,
            choice([make_movie_id(), make_movie_id(), 500]),
            op,
            *fields,
            event_time,
            add_delay(event_time),
        )

    def make_search_args() -> tuple:
        top_n = choice([None, None, -1, 0, 1, 2, 3, 10, 2**31 - 1])
        years = [
            choice([None, None, None, -(2**31), 1990, 1993, 1995, 2**31 - 1])
            for _ in range(2)
        ]
        return top_n, choice(_PATTERNS), *years, choice(_GENRE_LISTS)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    votes = [make_vote() for _ in range(2200)]
    votes += [(*row[:4], add_delay(row[4])) for row in votes[:60]]
    votes += [
        (user, movie, 0.0, make_timestamp(), make_timestamp())
        for user in range(4)
        for movie in (500, 501)
    ]
    ids = [*movie_ids[3:], 300, 301, *[make_movie_id() for _ in range(130)]]
    return {
        "movies": [
            (line_no, key, *make_movie_fields())
            for line_no, key in zip(rng.sample(range(999), len(ids)), ids)
        ],
        "ratings": add_duplicates(votes),
        "movie_changes": add_duplicates(
            [make_change(change_id) for change_id in rng.sample(range(999), 200)]
        ),
        "search_log": add_duplicates(
            [
                (search_id, make_timestamp(), *make_search_args())
                for search_id in range(150)
            ]
        ),
        "saved_searches": [(search_id, *make_search_args()) for search_id in range(60)],
        "dataset_archives": [
            (archive_id, make_timestamp(), choice([None, b"", b"first", b"second"]))
            for archive_id in range(-3, 12)
        ],
        "movie_lines": to_line_rows(
            {
                "b +%é.csv": ['﻿"open header', *_VALID_MOVIE_LINES * 9],
                "B.csv": ["15,Header (1999),War", "10,Earlier File (2001),War"],
                "a/bad.csv": ["", "20,Lost (1999),War", *_INVALID_MOVIE_LINES],
                "_empty.csv": ["movie_id,title,genres"],
            }
        ),
        "rating_lines": to_line_rows(
            {
                "1": ["1,7,0.5,1", *_VALID_RATING_LINES * 12],
                "01": ["header", "1,8,5,1", *_INVALID_RATING_LINES, ""],
                "c.csv": ["", "3,8,4.5,1"],
                "": ["header", "4,10,1,1"],
                'long, "odd" [name]\n' * 20: ["header", "4,14,1,1"],
            }
        ),
    }
