"""Streams whose files come in several runs, in any order and more than once
end with the result of one pass over the whole table."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from storyhook.plans import catalog_jobs
from storyhook.session import run_dir
from storyhook.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


def _landings(spark, data_dir, name):
    """A folder to which each step adds rows; the last step brings all rows of
    the first one again."""
    folder = run_dir(spark, "landing")
    table = tables.read_table(spark, data_dir, name)
    part = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(2))
    for rows in (table.where(part == 1), table.where(part == 0), table.where(part == 1)):
        rows.write.mode("append").parquet(folder)
        yield tables.stream_files(spark, folder, tables.LINE_SCHEMA, files_per_batch=1)


def test_a_month_that_became_empty_is_emptied(spark, small):
    out, empty = run_dir(spark, "backfill-test"), run_dir(spark, "empty-feeds")
    both = catalog_jobs.backfill_periods(spark, small, out_dir=out)
    august = both.where("period = '201508'").count()
    assert august and both.where("period = '201509'").count()
    for name in (tables.EVENT_LINES, tables.MENTION_LINES):
        tables.read_table(spark, small, name).limit(0).write.parquet(f"{empty}/{name}.parquet")
    left = catalog_jobs.backfill_periods(spark, empty, ["201509"], out)
    assert left.where("period = '201509'").count() == 0
    assert left.where("period = '201508'").count() == august
