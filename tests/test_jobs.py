"""Job-level properties on the given tables: accuracy of the approximate
queries, order independence of the upsert store, and plan shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from storyhook.plans import approx_jobs, catalog_jobs, post_jobs
from storyhook.plans.common import mentions
from storyhook.session import run_dir
from storyhook.sources import tables
from tests.conftest import data_root


def test_approx_distinct_sources_within_bounds(spark, sf001):
    est = approx_jobs.approx_distinct_sources(spark, sf001)
    exact = mentions(spark, sf001).groupBy("event_id").agg(F.count_distinct("source_name").alias("n"))
    rows = est.join(exact, "event_id", "full_outer").collect()
    assert all(r["est_sources"] is not None and r["n"] is not None for r in rows)
    big = [r for r in rows if r["n"] > 100]
    for r in rows:
        if r["n"] <= 100:
            assert r["est_sources"] == r["n"]
        else:
            assert abs(r["est_sources"] - r["n"]) <= 0.2 * r["n"]
    assert sum(abs(r["est_sources"] - r["n"]) <= 0.05 * r["n"] for r in big) >= 0.95 * len(big)


def test_approx_quantiles_rank_bound(spark, sf001):
    vals = sorted(
        r["coverage_minutes"] for r in catalog_jobs.mention_rollup(spark, sf001).collect()
        if r["coverage_minutes"] is not None
    )
    n = len(vals)
    for r in approx_jobs.approx_coverage_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["est_minutes"]]
        assert any(abs(k - r["quantile"] * n) <= 0.01 * n for k in ranks)


def test_approx_top_links_bounds(spark, sf001):
    exact = {r["url"]: r["n_posts"] for r in post_jobs.top_linked_urls(spark, sf001, k=10_000_000).collect()}
    n = sum(exact.values())
    est = approx_jobs.approx_top_links(spark, sf001).collect()
    kth = sorted(exact.values(), reverse=True)[19]
    for r in est:
        assert abs(exact[r["url"]] - r["est_posts"]) <= 0.001 * n
    listed = {r["url"] for r in est}
    for u, c in exact.items():
        if c > kth + 0.002 * n:
            assert u in listed


def test_backfill_period_is_independent(spark, sf001):
    out = run_dir(spark, "backfill-test")
    both = catalog_jobs.backfill_periods(spark, sf001, out_dir=out)
    sept_all = sorted(tuple(r) for r in both.where(F.col("period") == "201509").collect())
    out2 = run_dir(spark, "backfill-test")
    only = catalog_jobs.backfill_periods(spark, sf001, periods=["201509"], out_dir=out2)
    assert sorted(tuple(r) for r in only.collect()) == sept_all
    # Re-running one period leaves the others in place.
    again = catalog_jobs.backfill_periods(spark, sf001, periods=["201509"], out_dir=out)
    assert again.where(F.col("period") == "201508").count() == both.where(F.col("period") == "201508").count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_or_python_rows(spark, sf001):
    for job in (post_jobs.match_posts_day_of_month, post_jobs.match_all_links, catalog_jobs.catalog_frame,
                post_jobs.unmatched_link_hosts, catalog_jobs.first_match):
        plan = _plan(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan


def test_period_filter_reaches_scan(spark, sf001):
    plan = _plan(catalog_jobs.scan_period(spark, sf001, "20150901"))
    assert "StringStartsWith(file_name,20150901)" in plan
