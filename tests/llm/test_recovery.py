"""Tests that corpus jobs recover from lost shuffle output or failed tasks, as on executor loss."""

import pytest

from reelrank.llm import queries
from reelrank.llm.files import new_file
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(
    "job",
    [queries.tokenize_documents, queries.archive_pages, queries.cut_repeated_passages],
)
def test_recomputed_stages_give_the_same_result(spark, small_dir, request, job):
    baseline = collect_sorted_rows(job(spark, small_dir))
    request.getfixturevalue("as_if_large")
    request.getfixturevalue("losing_shuffle_output")
    assert collect_sorted_rows(job(spark, small_dir)) == baseline


def test_partial_file_stays_hidden_and_retry_overwrites_committed_file(tmp_path):
    target = tmp_path / "part"
    with pytest.raises(InterruptedError), new_file(str(target)) as file:
        file.write(b"half")
        raise InterruptedError
    assert all(path.name.startswith(".") for path in tmp_path.iterdir())
    for content in (b"first attempt", b"second"):
        with new_file(f"file:{target}") as file:
            file.write(content)
    assert target.read_bytes() == b"second"
