"""Round trips through the stores: Parquet catalog, bucketed catalog and a JDBC
table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from storyhook.plans import catalog_jobs
from storyhook.session import run_dir
from storyhook.sources import stores


def test_catalog_parquet_round_trip(spark, sf001):
    built = catalog_jobs.catalog_frame(spark, sf001)
    path = run_dir(spark, "catalog-test")
    stores.append_catalog(built, path)
    back = stores.read_catalog(spark, path).select(*built.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, built.collect()))
    # A date-bounded read prunes partitions; a URL filter reaches the scan.
    q = back.where((F.col("event_date") == "2015-08-12") & (F.col("url") == "x"))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "EqualTo(url,x)" in plan


def test_jdbc_round_trip_with_pushdown(spark, sf001):
    # Embedded in-memory Derby: no server, no port.
    url = "jdbc:derby:memory:storyhook_test;create=true"
    props = {
        "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
        "createTableColumnTypes": "url VARCHAR(4000), keywords VARCHAR(4000)",
    }
    rows = catalog_jobs.catalog_frame(spark, sf001).select(
        "event_id", "event_date", "event_day", "keywords", "url", "n_mentions", "n_reports", "coverage_minutes"
    )
    stores.write_jdbc(rows, url, "CATALOG", props, mode="overwrite")
    read_props = {"driver": props["driver"]}
    back = stores.read_jdbc(spark, url, "CATALOG", read_props)
    assert back.count() == rows.count()
    some_url = rows.where(F.col("url").isNotNull()).first()["url"]
    hit = back.where((F.col("url") == some_url) & F.col("event_day").between(1, 31))
    plan = hit._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "url" in plan.split("PushedFilters")[1]
    assert hit.count() == rows.where((F.col("url") == some_url) & F.col("event_day").between(1, 31)).count()
