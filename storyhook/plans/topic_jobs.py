"""Jobs over the post topic and the result topic: decoding, the pages that
read them, and redelivery handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyhook.functions.records import ENRICHED_ARITY, POST_ARITY
from storyhook.functions.text import coverage_label, nonempty_parts
from storyhook.functions.times import parse_topic_time
from storyhook.plans.common import messages
from storyhook.sources import tables
from storyhook.sources.topics import decode, qualified_posts


def _decoded(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return decode(messages(spark, data_dir, name))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded(spark, data_dir, tables.MATCH_MESSAGES).where(F.col("n_elements") == ENRICHED_ARITY)


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of both topics decoded into named columns."""
    parts = [_decoded(spark, data_dir, t) for t in (tables.POST_MESSAGES, tables.MATCH_MESSAGES)]
    cols = ["topic", "partition", "offset", "n_elements", "post_time", "urls", "text", "event_id"]
    return parts[0].select(*cols).unionByName(parts[1].select(*cols))


def filter_linked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post records with a time and at least one link."""
    q = qualified_posts(_decoded(spark, data_dir, tables.POST_MESSAGES))
    return q.select("partition", "offset", "posted_at", "urls", "text")


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched posts as text, post time and event id: the timeline page."""
    return _enriched(spark, data_dir).select(
        "partition", "offset", "text", parse_topic_time("post_time").alias("posted_at"), "event_id"
    )


# Event shown by the detail page when none is given.
DETAIL_EVENT_ID = 400000001


def event_detail(spark: SparkSession, data_dir: str, event_id: int = DETAIL_EVENT_ID) -> DataFrame:
    """The detail view of one event's enriched posts."""
    e = _enriched(spark, data_dir).where(F.col("event_id") == F.lit(event_id))
    urls = nonempty_parts("mention_urls_text")
    return e.select(
        "partition", "offset", "text",
        parse_topic_time("post_time").alias("posted_at"),
        "keywords", "n_mentions", "n_reports",
        coverage_label("coverage_minutes").alias("coverage_label"),
        nonempty_parts("source_names_text").alias("source_names"),
        F.coalesce(F.size(urls), F.lit(0)).alias("n_mention_urls"),
    )


# Records per page of the preview and result pages.
PAGE_SIZE = 10


def preview_posts(spark: SparkSession, data_dir: str, n: int = PAGE_SIZE) -> DataFrame:
    """The oldest ``n`` post records, then only those with a time and a link:
    the limit comes first, so fewer than ``n`` rows can remain."""
    d = _decoded(spark, data_dir, tables.POST_MESSAGES)
    is_post = F.col("n_elements") == POST_ARITY
    d = d.select(
        "partition", "offset",
        F.when(is_post, parse_topic_time("post_time")).alias("posted_at"),
        F.when(is_post, F.col("urls")).alias("urls"),
        F.when(is_post, F.col("text")).alias("text"),
    )
    head = d.orderBy(
        F.col("posted_at").asc_nulls_last(), F.col("text").asc_nulls_last(),
        F.col("partition").asc(), F.col("offset").asc(),
    ).limit(n)
    return head.where(F.col("posted_at").isNotNull() & (F.size("urls") > 0)).select(
        "partition", "offset", "posted_at", F.get(F.col("urls"), 0).alias("first_url"), "text"
    )


def head_results(spark: SparkSession, data_dir: str, n: int = PAGE_SIZE) -> DataFrame:
    """Up to ``n`` of the oldest result records, whatever their content."""
    oldest = messages(spark, data_dir, tables.MATCH_MESSAGES).orderBy("msg_ts", "partition", "offset").limit(n)
    full = F.col("n_elements") == ENRICHED_ARITY
    head = decode(oldest)
    return head.select(
        "partition", "offset", "msg_ts",
        F.when(full, F.col("post_time")).alias("post_time"),
        F.when(full, F.col("text")).alias("text"),
        F.when(full, F.col("event_id")).alias("event_id"),
    )


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per enriched post and mentioning URL, as the results page lays
    them out; a post without mention URLs keeps one row."""
    e = _enriched(spark, data_dir)
    return e.select(
        "partition", "offset",
        F.posexplode_outer(nonempty_parts("mention_urls_text")).alias("pos", "mention_url"),
        "post_time", F.get(F.col("urls"), 0).alias("first_link"), "text", "event_id", "keywords",
        "n_mentions", "n_articles", "n_reports", "coverage_minutes",
        F.col("source_names_text").alias("source_names"),
    ).select(
        "partition", "offset", "pos", "post_time", "first_link", "text", "event_id", "keywords",
        "n_mentions", "n_articles", "n_reports", "coverage_minutes", "source_names", "mention_url",
    )


def unpack_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tab-joined mention URLs of enriched records as a list and a count."""
    e = _enriched(spark, data_dir)
    urls = nonempty_parts("mention_urls_text")
    return e.select(
        "partition", "offset", urls.alias("mention_urls"), F.coalesce(F.size(urls), F.lit(0)).alias("n_urls")
    )


def dedupe_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered result records dropped: per distinct value, the first
    delivery (smallest time, then partition, then offset)."""
    m = messages(spark, data_dir, tables.MATCH_MESSAGES)
    kept = F.min(F.struct("msg_ts", "partition", "offset")).alias("k")
    return m.groupBy("value").agg(kept, F.count(F.lit(1)).alias("n_deliveries")).select(
        "k.partition", "k.offset", "k.msg_ts", "n_deliveries"
    )
