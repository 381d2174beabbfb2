"""Test the landing queries against a plain Python reference implementation."""

import pytest

from tallyhouse.plans.landing import queries
from tests.support import plain_landing
from tests.support.compare import assert_rows
from tests.support.datasets import read_table_rows


@pytest.fixture
def files(data_dir):
    return read_table_rows(data_dir, "landing_files")


def test_landing_files_to_store(result_of, files):
    assert_rows(
        result_of(queries.landing_files_to_store),
        plain_landing.reference_stored_attributes(files),
    )


def test_newest_file_to_store(result_of, files):
    latest_files = plain_landing.select_data_files(files)[-1:]
    assert_rows(
        result_of(queries.newest_file_to_store),
        plain_landing.reference_stored_attributes(latest_files),
    )


def test_plays_bulk_copy(result_of, files):
    play_files = [file for file in files if file["object_key"].startswith("plays/")]
    assert_rows(
        result_of(queries.plays_bulk_copy),
        plain_landing.reference_copied_plays(play_files),
    )
    assert_rows(
        result_of(queries.rejected_play_lines).drop("reason"),
        plain_landing.reference_rejected_lines(play_files),
    )


def test_unreadable_landing_files(result_of, files):
    unreadable_files = [
        file
        for file in plain_landing.select_data_files(files)
        if plain_landing.records(file["file_text"]) is None
    ]
    expected = [
        (file["object_key"], file["last_modified"]) for file in unreadable_files
    ]
    assert_rows(result_of(queries.unreadable_landing_files).drop("problem"), expected)


def test_landing_schema_inference(result_of, files):
    assert_rows(
        result_of(queries.landing_schema_inference),
        plain_landing.reference_inferred_columns(files),
    )
