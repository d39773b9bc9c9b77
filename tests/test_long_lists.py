"""Posts on an event with very many reports. All records are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from storyhook.operators.matching import with_events
from storyhook.session import run_dir
from storyhook.sources.tables import stream_files


def test_posts_on_a_widely_reported_event_are_dealt_to_several_tasks(spark):
    catalog = spark.createDataFrame([(1, 50, ["a"] * 50), (2, 3, ["b"] * 3), (3, None, None)], "event_id long, n_reports long, mention_urls array<string>")
    matched = spark.range(300).select("id", (F.col("id") % 4 + 1).alias("event_id"))
    found = with_events(matched, catalog, long_lists=10)
    got = {(r["id"], r["event_id"], r["n_reports"], len(r["mention_urls"] or [])) for r in found.collect()}
    want = {1: (1, 50, 50), 2: (2, 3, 3), 3: (3, None, 0), 4: (4, None, 0)}
    assert got == {(n, *want[n % 4 + 1]) for n in range(300)} and found.count() == 300
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = found.where("event_id = 1").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert tasks > 1


def _events(spark, name):
    """Events whose lists take next to no space in a file."""
    urls = F.array_repeat(F.lit("https://news.example/a"), 20_000).alias("mention_urls")
    path = run_dir(spark, name)
    spark.range(5).select(F.col("id").alias("event_id"), F.lit(20_000).cast("long").alias("n_reports"), urls).write.parquet(path)
    return spark.read.parquet(path)


def _sent_to_all(df):
    """What the plan of ``df``, once it has run, sends to every executor."""
    assert df.count() == len(df.collect())
    lines = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    return [" ".join(lines[n : n + 3]) for n, line in enumerate(lines) if "BroadcastExchange" in line]


def test_long_lists_are_not_sent_to_every_executor(spark):
    matched = spark.range(20).select("id", (F.col("id") % 6).alias("event_id"))
    found = with_events(matched, _events(spark, "long-lists"))
    assert not [sent for sent in _sent_to_all(found) if "mention_urls" in sent]
    assert {(r["id"], len(r["mention_urls"] or [])) for r in found.collect()} == {(n, 20_000 * (n % 6 < 5)) for n in range(20)}
