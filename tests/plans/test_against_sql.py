"""Test that every query with a reference SQL statement matches DuckDB's result for that statement."""

import importlib

import pytest

from tests.support.compare import assert_matches_sql, discover_queries

DOMAINS = (
    "aircraft",
    "campaign",
    "education",
    "landing",
    "music",
    "search",
    "text",
    "web",
)
PACKAGES = [
    *(f"tallyhouse.plans.{domain}" for domain in DOMAINS),
    "tallyhouse.streaming",
]


def iter_queries_with_sql():
    for package in PACKAGES:
        statements = vars(importlib.import_module(f"{package}.sql"))
        for query in discover_queries(f"{package}.queries"):
            if sql := statements.get(query.__name__.upper()):
                yield pytest.param(query, sql, id=query.__name__)


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(result_of, data_dir, query, sql):
    assert_matches_sql(result_of(query), data_dir, sql)
