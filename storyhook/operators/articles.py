"""The articles on each event, in the order they appeared.

A popular event has millions of articles, so its list is never one row or one
task's work. Articles are sorted across all tasks; counts per event and task
then tell each task the number its part of a list starts with. The list is
stored in pages, each in a bucket of its own choice: reading one page touches
one bucket, and a long list is spread over all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storyhook.session import run_dir
from storyhook.sources.buckets import BUCKETS, BucketStore

PAGE_ROWS = 1000
ARTICLE_SCHEMA = "event_id bigint, pos bigint, mention_url string, n_mentions bigint, first_mention_ts timestamp, page string"


def numbered(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """Add ``pos``, numbering the rows of each ``key`` from 1 in ``order``,
    which must leave no ties. No task needs to hold all rows of a key."""
    path, order = run_dir(rows.sparkSession, "numbered"), (F.col(key).asc(), *order)
    # The place grows from task to task and, by one, from row to row.
    laid_out = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    laid_out.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    task = F.shiftright("place", 33)
    placed = rows.sparkSession.read.parquet(path).withColumn("task", task)
    parts = placed.groupBy(key, "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(key).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(key, "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(starts, [key, "task"]).withColumn("pos", F.col("place") + F.col("shift")).select("pos", *rows.columns)


def event_articles(mentions: DataFrame) -> DataFrame:
    """``event_id, pos, mention_url, n_mentions, first_mention_ts``: each
    distinct URL that mentions an event, numbered by its first mention (URLs
    without a time last), then by URL. Mentions without a URL are left out."""
    articles = mentions.where(F.col("mention_url").isNotNull()).groupBy("event_id", "mention_url").agg(
        F.count("*").alias("n_mentions"), F.min("mention_ts").alias("first_mention_ts")
    )
    found = numbered(articles, "event_id", F.col("first_mention_ts").asc_nulls_last(), F.col("mention_url").asc())
    return found.select("event_id", "pos", "mention_url", "n_mentions", "first_mention_ts")


def _page(event_id: Column, pos: Column) -> Column:
    return F.concat_ws(":", event_id, F.floor((pos - 1) / PAGE_ROWS))


def store_articles(articles: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Store numbered articles in pages, replacing what is at ``path``."""
    store = BucketStore(articles.sparkSession, path, buckets)
    store.rewrite("articles", articles.withColumn("page", _page(F.col("event_id"), F.col("pos"))), "page")
    store.commit()


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """All stored articles."""
    return BucketStore(spark, path).read("articles", ARTICLE_SCHEMA).drop("page")


def read_positions(spark: SparkSession, path: str, event_id: int, first: int, last: int) -> DataFrame:
    """The articles of one event from position ``first`` to ``last``, in order.
    Only the buckets and row groups that hold their pages are read."""
    store = BucketStore(spark, path)
    pages = [f"{event_id}:{n}" for n in range((first - 1) // PAGE_ROWS, (last - 1) // PAGE_ROWS + 1)]
    buckets = store.buckets_in(spark.createDataFrame([(p,) for p in pages], "page string"), "page")
    found = store.read("articles", ARTICLE_SCHEMA, buckets).where(F.col("page").isin(pages) & F.col("pos").between(first, last))
    return found.drop("page").orderBy("pos")
