"""Stored answers for readers, on the small feeds and on lines made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storyhook.operators import articles, tracing, volume
from storyhook.plans import reader_jobs, report_jobs
from storyhook.session import run_dir
from storyhook.sources.tables import LINE_SCHEMA, MENTION_LINES, read_table
from tests.conftest import duck, rows_of_duck

EXACT_VOLUME = """
WITH f AS (SELECT DISTINCT file_name, line_no, string_split(line, chr(9)) AS f FROM mention_lines),
m AS (SELECT * FROM f WHERE len(f) = 16 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
SELECT left(file_name, n) AS period, count(*), count(DISTINCT CAST(f[1] AS BIGINT)), count(DISTINCT nullif(f[5], '')), count(DISTINCT nullif(f[6], ''))
FROM m, (SELECT unnest([4, 6, 8, 14]) AS n) GROUP BY 1
"""


def _close(estimate: int, true: int) -> bool:
    return abs(estimate - true) <= (2 if true <= 100 else 0.05 * true)


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_volume_is_exact_in_reports_and_close_in_the_rest(spark, folder):
    want = {period: rest for period, *rest in rows_of_duck(duck(folder), EXACT_VOLUME)}
    got = {r["period"]: tuple(r)[1:] for r in reader_jobs.news_volume(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 100
    assert all(got[p][0] == want[p][0] for p in want)
    assert all(_close(e, t) for p in want for e, t in zip(got[p][1:], want[p][1:]))


@pytest.fixture
def long_list(spark):
    """2500 made-up articles on event 1, each mentioned once or twice, and one
    article on each of events 2 to 40."""
    n = F.col("id")
    one = spark.range(2500).select(F.lit(1).cast("long").alias("event_id"), F.format_string("http://n.example/%05d", n).alias("mention_url"),
                                   F.when(n % 5 > 0, F.timestamp_seconds(1440000000 + n % 100)).alias("mention_ts"))
    again = one.where("mention_url like '%7'")
    others = spark.range(2, 41).select(n.alias("event_id"), F.lit("http://n.example/other").alias("mention_url"), F.lit(None).cast("timestamp").alias("mention_ts"))
    return one.union(again).union(others).withColumn("source_name", F.lit("unused")).repartition(6)


def test_a_long_list_is_numbered_by_several_tasks_and_read_by_page(spark, long_list):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would join tasks this small
    try:
        found = articles.event_articles(long_list)
        tasks = spark.read.parquet(found.inputFiles()[0].rsplit("/", 1)[0]).where("event_id = 1").select(F.shiftright("place", 33)).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert tasks > 1
    rows = [tuple(r) for r in found.where("event_id = 1").orderBy("pos").collect()]
    assert [r[1] for r in rows] == list(range(1, 2501))
    assert rows == sorted(rows, key=lambda r: (r[4] is None, r[4] and r[4].timestamp(), r[2]))
    assert sum(r[3] for r in rows) == 2750 and found.where("event_id > 1 and pos = 1").count() == 39

    store = run_dir(spark, "articles-test")
    articles.store_articles(found, store)
    page = articles.read_positions(spark, store, 1, 1001, 1020)
    assert [tuple(r) for r in page.collect()] == rows[1000:1020]
    assert len(page.inputFiles()) == 1
    assert [tuple(r) for r in articles.read_positions(spark, store, 1, 990, 1010).collect()] == rows[989:1010]
    assert articles.read_positions(spark, store, 1, 5001, 5010).count() == 0


def test_articles_of_no_mentions(spark, long_list):
    assert articles.event_articles(long_list.limit(0)).count() == 0


@pytest.mark.parametrize("link, event, exact", [
    ("http://N.example/a", 1, True),
    ("https://n.example/A/?utm=1&x=2#top", 1, False),
    ("n.example/a//", 1, False),
    ("http://n.example/b?id=1&utm=3", 2, False),  # loses as little as possible
    ("http://n.example/b?id=2", 3, False),
    ("http://n.example/b", 3, True),
    ("http://n.example/late", None, None),
    ("", None, None),
    (None, None, None),
])
def test_links_altered_when_shared(spark, link, event, exact):
    # Events and links made up for this test.
    events = spark.createDataFrame([
        (1, "http://N.example/a", "2015-08-10"), (2, "http://n.example/b?id=1", "2015-08-10"), (3, "http://n.example/b", "2015-08-10"),
        (4, "http://n.example/late", "2015-08-13"), (5, "http://n.example/late", "2015-08-04"), (6, None, "2015-08-10"),
    ], "event_id long, url string, day string").select("event_id", "url", F.to_date("day").alias("event_date"))
    post = spark.createDataFrame([(9, "2015-08-12 23:59:59", [None, link])], "post_id long, at string, urls array<string>")
    found = tracing.trace(post.select("post_id", F.to_timestamp("at").alias("posted_at"), "urls"), tracing.trace_index(events)).collect()
    assert [(r["event_id"], r["is_exact"], r["link"]) for r in found] == ([(event, exact, link)] if event else [])


def test_a_traced_post_is_read_from_one_bucket(spark, sf001):
    store = run_dir(spark, "trace-test")
    traces = reader_jobs.trace_posts(spark, sf001, store)
    some = traces.where("not is_exact").first()
    found = reader_jobs.traced_post(spark, store, some["post_id"])
    assert found.collect() == [some] and len(found.inputFiles()) == 1


def test_an_event_that_everyone_reports_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(report_jobs, "SOURCES_PER_BLOCK", 7)
    folder = run_dir(spark, "followers-test")
    mention = lambda event, source, second: "\t".join([str(event), "20150812090000", f"201508121000{second:02d}", "1", source, "u"] + [""] * 10)
    lines = [mention(1, f" S{n:02d}.example", n // 2) for n in range(40)] + [mention(2, "s00.example", 5), mention(2, "s01.example", 4), mention(3, "s00.example", 1)]
    spark.createDataFrame([("20150812100000-00.mentions.csv", n, line) for n, line in enumerate(lines + lines[:5])], LINE_SCHEMA).write.parquet(f"{folder}/mention_lines.parquet")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in report_jobs.source_followers(spark, folder).collect()}
    assert len(got) == 40 * 39 // 2
    assert got["s00.example", "s01.example"] == (2, 0, 1)
    assert got["s00.example", "s39.example"] == (1, 1, 0)
