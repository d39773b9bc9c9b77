"""Stored answers for readers: the articles on an event, how much news a period
brought, and the event behind a post. Each job builds its store and returns
what it holds; the operators' read functions then fetch single entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyhook.operators import articles, tracing
from storyhook.operators import volume as news
from storyhook.operators.catalog import latest_versions
from storyhook.plans.common import LOOKBACK_COLUMNS, events, mentions
from storyhook.plans.post_jobs import LINK_COLUMNS
from storyhook.session import configure, run_dir
from storyhook.sources import posts, tables
from storyhook.sources.buckets import BucketStore

TRACE_SCHEMA = "post_id bigint, posted_at timestamp, link string, is_exact boolean, event_id bigint, event_date date"


def event_articles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The distinct articles on each event in the order they appeared, stored
    in pages (see :func:`storyhook.operators.articles.read_positions`)."""
    store = store or run_dir(spark, "articles")
    articles.store_articles(articles.event_articles(mentions(spark, data_dir, "event_id", "mention_url", "mention_ts")), store)
    return articles.read_articles(spark, store)


def news_volume(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Mentions, and about how many events, sources and articles, of every
    year, month, day and 15-minute batch. Files that ``store`` already has are
    not read into it again."""
    configure(spark)
    store = store or run_dir(spark, "volume")
    news.add_files(tables.read_table(spark, data_dir, tables.MENTION_LINES), store)
    return news.volume(spark, store)


def trace_posts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The event behind each post of both post tables, by any of its links,
    also altered ones; stored by post id (see :func:`traced_post`)."""
    configure(spark)
    lines = [tables.read_table(spark, data_dir, name).select("file_name", "line_no", "line") for name in (tables.POST_LINES, tables.STORY_POST_LINES)]
    scanned = posts.scan_posts(lines[0].unionByName(lines[1]), dedupe=False).select("file_name", "line_no", "is_valid", *LINK_COLUMNS)
    # The copy from the smallest file name and line; copies of it are equal.
    first = F.min_by(F.struct("posted_at", "urls"), F.struct("file_name", "line_no")).alias("kept")
    once = posts.extract_posts(scanned).where("post_id is not null").groupBy("post_id").agg(first).select("post_id", "kept.*")
    index = tracing.trace_index(latest_versions(events(spark, data_dir, *LOOKBACK_COLUMNS)))
    traces = BucketStore(spark, store or run_dir(spark, "traces"))
    traces.rewrite("traces", tracing.trace(once, index), "post_id")
    traces.commit()
    return traces.read("traces", TRACE_SCHEMA)


def traced_post(spark: SparkSession, store: str, post_id: int) -> DataFrame:
    """The stored event of one post, read from the one bucket it is in."""
    traces = BucketStore(spark, store)
    bucket = traces.buckets_in(spark.range(1).select(F.lit(post_id).cast("long").alias("post_id")), "post_id")
    return traces.read("traces", TRACE_SCHEMA, bucket).where(F.col("post_id") == post_id)
