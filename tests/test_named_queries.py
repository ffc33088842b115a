"""Every named query against its statement in SQL: on dirty, sample and empty tables."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, physical_plan
from trackspark.plans import models, streams
from trackspark.plans.catalog import discover_queries

QUERIES = discover_queries()
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


def get_reference_sql(name):
    """The constant of the same name in the ``_sql`` module beside the query, if there is one."""
    topic = QUERIES[name].__module__
    if topic == models.__name__:
        return None
    return getattr(importlib.import_module(f"{topic}_sql"), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_agrees_with_sql(spark, dirty_dir, sample_dir, empty_dir, name):
    def compare(folder):
        result = QUERIES[name](spark, folder)
        assert not UNSCALABLE_OPERATORS.search(physical_plan(result))
        assert_matches_sql(result, folder, get_reference_sql(name))

    # Jobs this small leave most cores idle, but a session's first stream must start alone.
    threads = 1 if QUERIES[name].__module__ == streams.__name__ else 3
    with ThreadPoolExecutor(threads) as pool:
        list(pool.map(compare, [dirty_dir, sample_dir, empty_dir]))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_finds_nothing_in_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_every_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
