from dataclasses import astuple, replace
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.errors import InvalidPatternError
from reelrank.inspection.searching import genre_leaders
from reelrank.plans.catalog import (
    build_catalog,
    catalog_movies,
    read_catalog,
    read_catalog_movies,
)
from reelrank.plans.routines import register_routines, sql_search_after_rebuild
from reelrank.plans.search import (
    Search,
    get_first_matches,
    filter_catalog,
    search,
    get_search_hits,
)
from reelrank.searches.answers import answers
from reelrank.searches.matching import (
    PATTERNS_PER_SCAN,
    normalize_searches,
    match_patterns,
    group_catalog_by_movie,
)
from reelrank.sources.export import CsvExport
from reelrank.sources.inputs import SCHEMAS
from reelrank.sources.warehouse import Warehouse
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.samples import at, write_tables

MOVIES = [
    (1, "Older (1990)", "Drama", [4] * 11 + [4.5]),
    (2, "Newer (2010)", "Drama", [4]),
    (1, "Duplicate Key (1991)", "Drama", []),
    (3, "Quarter (2000)", "Near", [4, 4.5]),
    (4, "Down (2000)", "Near", [3.5] * 9 + [4]),
    (5, "Up (2001)", "Near", [3.5] * 9 + [3]),
    (6, "Zebra (2000)", "Tie", [3]),
    (7, "apple (2000)", "Tie", [3]),
    (8, "Éclair (2000)", "Tie", [3]),
    (9, "Trailing (1999) ", "War", [2]),
    (10, "Remake (1984) (2001)", "War||Drama|", [1]),
    (11, 'Say "Hi", The (2005)', "War", [5]),
    (12, "Twice (2002)", "Twin|Twin", [2.5]),
    (13, "No Year", "Drama", [5]),
    (16, "Placeholder (2000)", "(no genres listed)", [5]),
    (17, "Blank Genres (2000)", "", [5]),
    (18, "Unrated (2000)", "Western", []),
]

FULL_RANKING = """\
genre,title,year,rating
Drama,"Older",1990,4.0
Drama,"Newer",2010,4.0
Drama,"Remake (1984)",2001,1.0
Near,"Quarter",2000,4.2
Near,"Down",2000,3.5
Near,"Up",2001,3.5
Tie,"apple",2000,3.0
Tie,"Éclair",2000,3.0
Tie,"Zebra",2000,3.0
Twin,"Twice",2002,2.5
Twin,"Twice",2002,2.5
War,"Say ""Hi"", The",2005,5.0
War,"Trailing",1999,2.0
War,"Remake (1984)",2001,1.0
"""

SEARCH_CASES = [
    (Search(n=1), [1, 3, 7, 12, 11]),
    (Search(n=1, genres=""), [1, 3, 7, 12, 11]),
    (Search(n=0), []),
    (Search(n=-1), []),
    (Search(n=1, year_from=2000, genres="Drama"), [2]),
    (Search(year_from=1999, year_to=2001, genres="War"), [9, 10]),
    (Search(year_from=2005, year_to=1999), []),
    (Search(year_to=100_000, genres="War"), [11, 9, 10]),
    (Search(pattern="^Z"), [6]),
    (Search(pattern="zebra"), []),
    (Search(pattern="2001"), []),
    (Search(pattern="' OR ''='"), []),
    (Search(n=1, genres="War|Drama"), [1, 11]),
    (Search(n=1, genres="drama|War"), [11, 1]),
    (Search(n=2, genres="Drama|Drama"), [1, 2, 1, 2]),
    (Search(n=5000, genres="Tie"), [7, 8, 6]),
    (Search(genres="Western"), []),
]


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("search")
    received_at = at("2024-01-01")
    data_dir = write_tables(
        base_dir,
        movies=[(line_no, *movie[:3]) for line_no, movie in enumerate(MOVIES)],
        ratings=[
            (None, key, vote, None, received_at)
            for key, _, _, votes in MOVIES
            for vote in votes
        ],
    )
    return build_catalog(spark, data_dir)


def read_exported_text(export):
    return "".join(
        part.read_text("utf-8") for part in sorted(Path(export.folder).glob("part-*"))
    )


@pytest.mark.parametrize(("query", "movie_ids"), SEARCH_CASES, ids=str)
def test_search_returns_expected_hits_in_order(catalog, query, movie_ids):
    assert [
        hit.movie_id for hit in get_search_hits(catalog, query).collect()
    ] == movie_ids


@pytest.mark.parametrize("per_scan", [PATTERNS_PER_SCAN, 1])
def test_batch_search_matches_individual_searches(spark, catalog, per_scan):
    rows = [
        (search_id, *astuple(query))
        for search_id, (query, _) in enumerate(SEARCH_CASES)
    ]
    searches_df = normalize_searches(
        spark.createDataFrame(rows, SCHEMAS["saved_searches"])
    )
    hits_df = answers(
        searches_df,
        match_patterns(group_catalog_by_movie(catalog), searches_df, per_scan),
    )
    assert collect_sorted_rows(hits_df, "search_id", "row_no", "movie_id") == [
        (search_id, row_no, movie_id)
        for search_id, (_, movie_ids) in enumerate(SEARCH_CASES)
        for row_no, movie_id in enumerate(movie_ids, start=1)
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["Drama", "drama", "War", "Twin", "Cooking"]),
        min_size=1,
        max_size=3,
    ),
    st.builds(Search, st.integers(1, 3), year_from=st.none() | st.integers(1989, 2011)),
)
def test_search_concatenates_top_n_of_each_genre_ranking(catalog, genres, query):
    def get_movie_ids(search_query):
        return [
            hit.movie_id for hit in get_search_hits(catalog, search_query).collect()
        ]

    rankings = [
        get_movie_ids(replace(query, n=None, genres=genre)) for genre in sorted(genres)
    ]
    expected_ids = [movie_id for ranking in rankings for movie_id in ranking[: query.n]]
    assert get_movie_ids(replace(query, genres="|".join(genres))) == expected_ids


def test_catalog_grouped_by_movie_matches_direct_read(spark, awkward_dir):
    direct_df = read_catalog_movies(spark, awkward_dir)
    grouped_df = catalog_movies(read_catalog(spark, awkward_dir))
    assert collect_sorted_rows(grouped_df, *direct_df.columns) == collect_sorted_rows(
        direct_df
    )


def test_invalid_pattern_raises_even_on_empty_catalog(catalog):
    with pytest.raises(InvalidPatternError):
        search(catalog.limit(0), Search(pattern="(war"))


@pytest.mark.usefixtures("as_if_large")
def test_export_preserves_ranking_order_across_part_files(spark, catalog, out):
    export = CsvExport(spark, out)
    export.write(search(catalog))
    assert len(list(Path(export.folder).glob("part-*"))) > 1
    assert read_exported_text(export) == FULL_RANKING
    export.write(search(catalog, Search(n=0)))
    assert read_exported_text(export) == "genre,title,year,rating\n"
    assert export.folder == out and len(list(Path(out).rglob("part-*"))) == 1


def test_export_refuses_to_overwrite_directory_with_unrelated_files(
    spark, catalog, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        CsvExport(spark, str(tmp_path)).write(search(catalog))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.parametrize(
    ("arguments", "query"),
    [
        ("", Search()),
        ("4", Search(n=4)),
        ("0", Search(n=0)),
        ("5000, genre_name => 'war'", Search(n=5000, genres="War")),
        ("NULL, 'e', 2000, 2005, NULL", Search(None, "e", 2000, 2005)),
        ("2, NULL, NULL, NULL, 'tié  '", Search(n=2, genres="Tie")),
        ("NULL, NULL, 2005, 1999, 'War'", Search(n=0)),
        ("genre_name => 'Cooking'", Search(n=0)),
    ],
)
def test_sql_routine_matches_dataframe_search(spark, catalog, arguments, query):
    register_routines(catalog)
    result_df = spark.sql(f"SELECT * FROM rated_films({arguments})")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        get_first_matches(catalog, query)
    )


def test_sql_routine_with_small_n_uses_single_pruned_scan(spark, catalog):
    register_routines(catalog)
    plan = get_physical_plan(
        spark.sql("SELECT * FROM rated_films(10, genre_name => 'drama')")
    )
    assert plan.count("PushedFilters") == 1 and "EqualTo(genre_key,DRAMA)" in plan
    assert "TakeOrderedAndProject" in plan


def test_filters_are_pushed_down_to_table_scan(catalog):
    plan = get_physical_plan(
        filter_catalog(catalog, Search(year_from=1990, genres="drama|War"))
    )
    pushed_filters = next(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert (
        "In(genre_key, [DRAMA,WAR])" in pushed_filters
        and "GreaterThanOrEqual(year,1990)" in pushed_filters
    )


def test_top_n_limits_before_shuffle_and_prunes_vote_columns(spark, small_dir):
    plan = get_physical_plan(genre_leaders(spark, small_dir))
    assert "row_number(), 3, Partial" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "Python" not in plan and "SinglePartition" not in plan


def test_matches_1000_patterns_without_a_join(spark):
    catalog = spark.range(1200).selectExpr(
        "id AS movie_id",
        "concat('{It\\'s} ', id) AS title",
        "smallint(1990 + id % 2) AS year",
        "float(3) AS rating",
        "inline(array(('War' AS genre, 'WAR' AS genre_key), ('Art' AS genre, 'ART' AS genre_key)))",
    )
    rows = [(n, None, rf"\{{It's}} {n}$", 1991, None, "war") for n in range(1000)]
    searches_df = normalize_searches(
        spark.createDataFrame(rows, SCHEMAS["saved_searches"])
    )
    matches_df = match_patterns(group_catalog_by_movie(catalog), searches_df)
    expected = [(n, rows[n][2], "WAR") for n in range(1, 1000, 2)]
    assert (
        collect_sorted_rows(matches_df, "movie_id", "pattern", "genre_key") == expected
    )
    assert "Join" not in get_physical_plan(matches_df)


def test_stored_routines_read_latest_data_from_their_own_warehouse(
    spark, small_dir, warehouse
):
    def get_genre_keys():
        client_session = spark.newSession()
        client_session.sql(f"USE {warehouse.name}_serving")
        return {
            row.genre_key
            for row in client_session.sql("SELECT * FROM all_genres()").collect()
        }

    sql_search_after_rebuild(spark, small_dir, warehouse.folder)
    initial_genres = get_genre_keys()
    Warehouse(spark).register()
    new_rows = [(-1, "A", 2000, "New", "NEW", 5.0)]
    warehouse.catalog.upsert(
        spark.createDataFrame(new_rows, warehouse.catalog.read().schema)
    )
    assert "DRAMA" in initial_genres and get_genre_keys() == initial_genres | {"NEW"}
