"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from reelrank.cli import main
from reelrank.streaming.votes import RatingFileMeans
from tests.comparing import collect_sorted_rows
from tests.samples import write_files, make_zip

MOVIES_CSV = (
    'id,title,genres\n1,"Steward, The (1992)",Drama|War\n2,Warden (1993),Drama\n'
)
RATINGS_CSV = "user,id,rating,time\n1,1,4.0,1\n2,1,4.5,1\n1,2,5.0,1\n"


@pytest.fixture
def command(spark, capsys):
    def run(*args):
        exit_code = main([str(arg) for arg in args], spark)
        return exit_code, *capsys.readouterr()

    return run


@pytest.fixture
def files(tmp_path):
    input_dir = write_files(tmp_path / "files", movies=MOVIES_CSV, ratings=RATINGS_CSV)
    return (
        "--movies",
        f"{input_dir}/movies.csv",
        "--ratings",
        f"{input_dir}/ratings.csv",
    )


def test_search_rebuilds_only_when_requested(command, tmp_path, out):
    archive = tmp_path / "download.zip"
    archive.write_bytes(
        make_zip({"films/movies.csv": MOVIES_CSV, "films/ratings.csv": RATINGS_CSV})
    )
    rebuild_args = "--rebuild-from", archive, "--member-folder", "films"
    _, stdout, _ = command("search", out, "-n", 1, *rebuild_args)
    assert stdout.splitlines() == [
        "genre,title,year,rating",
        'Drama,"Warden",1993,5.0',
        'War,"Steward, The",1992,4.2',
    ]
    _, stdout, _ = command("search", out, "--pattern", "war", "--genres", "drama")
    assert stdout.splitlines()[1:] == ['Drama,"Steward, The",1992,4.2']


def test_rebuild_then_export(command, files, tmp_path, out):
    command("rebuild", out, *files)
    _, export_dir, _ = command(
        "search", out, "--year-from", 1993, "--output", tmp_path / "export"
    )
    text = "".join(
        part.read_text() for part in sorted(Path(export_dir.strip()).glob("part-*"))
    )
    assert text == 'genre,title,year,rating\nDrama,"Warden",1993,5.0\n'


def test_watch_ingests_only_new_files(command, tmp_path, out, warehouse):
    for name in ("first", "second"):
        command(
            "watch",
            out,
            "--ratings",
            write_files(tmp_path / "landing", **{name: RATINGS_CSV}),
        )
    assert collect_sorted_rows(RatingFileMeans(warehouse).read()) == [
        (1, 4, 4.25),
        (2, 2, 5.0),
    ]


@pytest.mark.parametrize(
    ("pattern", "complaint"), [("(war", "pattern"), ("war", "no catalog")]
)
def test_errors_are_reported_without_partial_output(command, out, pattern, complaint):
    exit_code, stdout, stderr = command("search", out, "--pattern", pattern)
    assert (exit_code, stdout) == (1, "") and complaint in stderr


def test_errors_are_appended_to_log_file(command, tmp_path, out):
    log_file = tmp_path / "errors.log"
    for pattern in ("(first", "(second"):
        assert (
            command("--log-file", log_file, "search", out, "--pattern", pattern)[0] == 1
        )
    log_text = log_file.read_text()
    assert log_text.count("ERROR the command failed") == 2
    assert "'(first'" in log_text and "'(second'" in log_text


def test_lists_jobs_and_prints_job_help(command, capsys):
    assert "genre_standing" in command("jobs")[1]
    with pytest.raises(SystemExit):
        command("run", "vote_bursts", "--help")
    help_text = capsys.readouterr().out
    assert "rank manipulation" in help_text and "--prior-days" in help_text


def test_jobs_run_by_name_and_read_upstream_output(command, small_dir, out, warehouse):
    assert command("run", "build_catalog", small_dir, "--output-dir", out)[0] == 0
    args = "-n", 2, "--pattern", "", "--genres", "Drama", "--output-dir", out
    assert command("run", "search_with_filters", "not read", *args)[0] == 0
    assert warehouse.table("results/search_with_filters").read().count() == 2


def test_job_parameters_are_exposed_as_options(command, small_dir, out, warehouse):
    args = "-n", 1, "--since", "2000-01-01", "--output-dir", out
    command("run", "ranking_movers", small_dir, *args)
    movers_df = warehouse.table("results/ranking_movers").read()
    assert set(collect_sorted_rows(movers_df, "old_place", "new_place", "status")) == {
        (None, 1, "entered")
    }
    assert command("run", "stage_rating_means", small_dir, "--strict")[0] == 1
