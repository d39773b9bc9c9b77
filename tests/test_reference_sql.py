"""Each query that has reference SQL returns exactly the rows of that SQL,
on the regular tables and on the small tables with nulls and repeats."""

from __future__ import annotations

import os

import pytest

from storyhook.plans import catalog_jobs, post_jobs, reader_jobs, report_jobs, topic_jobs
from storyhook.plans.oracle import oracle_queries
from tests.conftest import data_root, duck, rows_of_duck, rows_of_spark

JOBS = {
    name: found
    for module in (catalog_jobs, post_jobs, reader_jobs, report_jobs, topic_jobs)
    for name, found in vars(module).items()
    # A module also holds what it imports, under names that queries may share.
    if getattr(found, "__module__", None) == module.__name__
}
SQL = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    expected = rows_of_duck(duck(path), SQL[name])
    got = rows_of_spark(JOBS[name](spark, path))
    assert len(got) == len(expected)
    assert got == expected
