"""Jobs over raw posts: parsing, links, matching against the catalog and
the reports built on the matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storyhook.functions.records import encode_post_record
from storyhook.functions.text import link_host
from storyhook.functions.times import lookback_day_range, to_topic_time
from storyhook.operators import catalog as cat
from storyhook.operators import matching
from storyhook.operators.filters import filter_domain as keep_listed_hosts
from storyhook.plans.common import LOOKBACK_COLUMNS, events, extracted_posts, mentions, scanned_posts
from storyhook.session import configure, run_dir
from storyhook.sources import posts as post_source
from storyhook.sources import stores, tables

# What matching needs of a scanned post.
LINK_COLUMNS = ("id", "created_at", "expanded_urls")
MATCH_COLUMNS = ["file_name", "line_no", "post_id", "posted_at", "first_url", "event_id", "event_date"]


def scan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts read with an explicit schema; broken lines stay visible."""
    return scanned_posts(spark, data_dir).select(
        "file_name", "line_no", "is_valid", "id", "created_at", "full_text", "expanded_urls"
    )


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid post reduced to id, time, links and text."""
    return extracted_posts(spark, data_dir).select("file_name", "line_no", "post_id", "posted_at", "urls", "text")


def parse_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_source.post_time_columns(scanned_posts(spark, data_dir, "created_at"))


def expand_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_source.expand_urls(scanned_posts(spark, data_dir, "expanded_urls"))


def primary_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """First link of each post (a later link never stands in) and its number
    of links."""
    p = extracted_posts(spark, data_dir, "expanded_urls")
    return p.select(
        "file_name", "line_no",
        F.get(F.col("urls"), 0).alias("first_url"),
        F.coalesce(F.when(F.col("urls").isNotNull(), F.size("urls")), F.lit(0)).alias("n_links"),
    )


def lookback_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated post's lookback window, as dates and as the historical
    zero-padded day-of-month range."""
    p = extracted_posts(spark, data_dir, "created_at").where(F.col("posted_at").isNotNull())
    day = F.to_date("posted_at")
    day_from, day_to = lookback_day_range(day)
    return p.select(
        "file_name", "line_no",
        F.date_sub(day, matching.LOOKBACK_DAYS).alias("date_from"), day.alias("date_to"),
        day_from.alias("day_from"), day_to.alias("day_to"),
    )


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extracted post as the 3-element JSON record of the post topic."""
    p = extracted_posts(spark, data_dir, "created_at", "expanded_urls", "full_text")
    return p.select(
        "file_name", "line_no",
        encode_post_record(to_topic_time("posted_at"), "urls", "text").alias("value"),
    )


def filter_domain(spark: SparkSession, data_dir: str, hosts: DataFrame | None = None) -> DataFrame:
    """Posts whose first link points to a listed news host (or a subdomain
    of one); with an empty list every post with a first link passes."""
    p = extracted_posts(spark, data_dir, "expanded_urls").select(
        "file_name", "line_no", F.get(F.col("urls"), 0).alias("first_url")
    ).where(F.col("first_url").isNotNull())
    if hosts is None:
        hosts = tables.read_table(spark, data_dir, tables.HOST_ALLOWLIST)
    return keep_listed_hosts(p, "first_url", hosts.select("host"))


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each post captured more than once, by post id: the copy
    from the smallest file name, then line number."""
    p = extracted_posts(spark, data_dir).where(F.col("post_id").isNotNull())
    kept = F.min_by(F.struct("file_name", "line_no", "posted_at", "urls", "text"), F.struct("file_name", "line_no"))
    return p.groupBy("post_id").agg(kept.alias("k"), F.count(F.lit(1)).alias("n_copies")).select(
        "post_id", "k.file_name", "k.line_no", "k.posted_at", "k.urls", "k.text", "n_copies"
    )


def top_linked_urls(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` URLs linked by the most distinct post lines, exactly."""
    links = scanned_posts(spark, data_dir, "expanded_urls").where(F.col("is_valid")).select(
        F.explode(F.array_distinct(F.filter("expanded_urls", lambda u: u.isNotNull()))).alias("url")
    )
    counts = links.groupBy("url").agg(F.count(F.lit(1)).alias("n_posts"))
    top = counts.orderBy(F.col("n_posts").desc(), F.col("url").asc()).limit(k)
    w = Window.orderBy(F.col("n_posts").desc(), F.col("url").asc())
    return top.select(F.row_number().over(w).alias("rank"), "url", "n_posts")


# ---------------------------------------------------------------- matching

def lookback_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.lookback_index(cat.latest_versions(events(spark, data_dir, *LOOKBACK_COLUMNS)))


def matches(spark: SparkSession, data_dir: str, posts: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Linked posts joined to the lookback index on first link and day. They
    come without their text unless ``posts`` have it."""
    p = posts if posts is not None else extracted_posts(spark, data_dir, *LINK_COLUMNS)
    return matching.match_first_links(p, lookback_index(spark, data_dir), how=how)


def match_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link every raw post whose first URL names a catalog event of the week
    before it, store the enriched posts and return the matches.

    The stored table holds the post columns, then the catalog columns of the
    event. Mentions are rolled up for linked events only.
    """
    work = run_dir(spark, "matched_posts")
    matches(spark, data_dir, extracted_posts(spark, data_dir)).select(
        "file_name", "line_no", "post_id", "posted_at", "urls", "text", "first_url", "event_id",
    ).write.parquet(f"{work}/posts")
    m = spark.read.parquet(f"{work}/posts")
    linked = (df.join(m.select("event_id"), "event_id", "left_semi") for df in (events(spark, data_dir), mentions(spark, data_dir)))
    stores.write_table(cat.event_catalog(*linked).drop("file_name", "line_no"), f"{work}/events")
    enriched = matching.with_events(m, spark.read.parquet(f"{work}/events")).select(
        "file_name", "line_no", "post_id", "posted_at", "urls", "text", "first_url",
        *[c for c in cat.CATALOG_COLUMNS if c not in ("file_name", "line_no")],
    )
    path = out_dir or run_dir(spark, "enriched_posts")
    stores.write_table(enriched, path, long_rows=True)
    return spark.read.parquet(path).select(*MATCH_COLUMNS)


def match_posts_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical matching mode on days of the month only."""
    index = matching.day_of_month_index(cat.latest_versions(events(spark, data_dir, *LOOKBACK_COLUMNS)))
    m = matching.match_first_links_day_of_month(extracted_posts(spark, data_dir, *LINK_COLUMNS), index)
    return m.select(*MATCH_COLUMNS)


def match_all_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of a post matched to its event of the preceding week."""
    m = matching.match_every_link(extracted_posts(spark, data_dir, *LINK_COLUMNS), lookback_index(spark, data_dir))
    return m.select("file_name", "line_no", "pos", "post_id", "posted_at", "link", "event_id", "event_date")


def event_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts link each matched event, and over what period."""
    return matches(spark, data_dir).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("post_id").alias("n_distinct_posts"),
        F.min("posted_at").alias("first_post_at"),
        F.max("posted_at").alias("last_post_at"),
    )


def daily_top_events(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every day, the ``k`` events most linked by posts of that day."""
    per_day = matches(spark, data_dir).groupBy(F.col("post_day").alias("day"), "event_id").agg(
        F.count(F.lit(1)).alias("n_posts")
    )
    w = Window.partitionBy("day").orderBy(F.col("n_posts").desc(), F.col("event_id").asc())
    return (
        per_day.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "event_id", "n_posts")
    )


def match_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched posts by days between the event and the post."""
    m = matches(spark, data_dir)
    return m.groupBy(F.datediff("post_day", "event_date").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("n_matches")
    )


def _posts_with_match(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """All extracted posts with ``linked`` and the matched ``event_id`` (null
    when none); one left join, so every report below needs no second pass.
    ``more`` names further columns of the scan."""
    p = extracted_posts(spark, data_dir, *LINK_COLUMNS, *more)
    ix = lookback_index(spark, data_dir).withColumnRenamed("url", "first_url").withColumnRenamed("day", "post_day")
    linked = F.col("posted_at").isNotNull() & (F.coalesce(F.size("urls"), F.lit(0)) > 0)
    p = p.withColumn("linked", F.coalesce(linked, F.lit(False))).withColumn(
        "first_url", F.when(F.col("linked"), F.get(F.col("urls"), 0))
    ).withColumn("post_day", F.when(F.col("linked"), F.to_date("posted_at")))
    return p.join(ix, ["first_url", "post_day"], "left")


def unmatched_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts of the first links that found no event."""
    p = _posts_with_match(spark, data_dir).where(F.col("linked") & F.col("event_id").isNull())
    return p.groupBy(link_host("first_url").alias("host")).agg(F.count(F.lit(1)).alias("n_posts"))


def match_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: posts, posts with links and the share of those matched."""
    p = _posts_with_match(spark, data_dir).where(F.col("posted_at").isNotNull())
    out = p.groupBy(F.to_date("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if("linked").alias("n_linked"),
        F.count_if(F.col("event_id").isNotNull()).alias("n_matched"),
    )
    return out.withColumn(
        "match_rate", F.when(F.col("n_linked") > 0, F.col("n_matched") / F.col("n_linked"))
    )


def user_event_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per posting account: posts, matched posts and distinct events; the
    per-user results are stored as a table."""
    p = _posts_with_match(spark, data_dir, "user_id").where(F.col("user_id").isNotNull())
    out = p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("event_id").isNotNull()).alias("n_matched"),
        F.count_distinct("event_id").alias("n_events"),
        F.max("posted_at").alias("last_post_at"),
    )
    path = out_dir or run_dir(spark, "user_activity")
    stores.write_table(out, path)
    return spark.read.parquet(path)


def text_event_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with a time but no usable link (no link, a null first link, or
    no URL match) assigned to the most likely event of their lookback week,
    by text similarity to the posts the URL match linked to each event."""
    from storyhook.operators.text_match import assign, train

    path = run_dir(spark, "posts_with_match")
    _posts_with_match(spark, data_dir, "full_text").select(
        "file_name", "line_no", "post_id", "posted_at", "text", "event_id", "event_date").write.parquet(path)
    p = spark.read.parquet(path)
    linked = p.where(F.col("event_id").isNotNull())
    train(linked.select("text", "event_id", "event_date")).write.parquet(f"{path}-model")
    model = spark.read.parquet(f"{path}-model")
    unlinked = p.where(F.col("posted_at").isNotNull() & F.col("event_id").isNull()).select(
        "file_name", "line_no", "post_id", "posted_at", "text"
    )
    best = assign(unlinked, model)
    return unlinked.join(best, ["file_name", "line_no"]).select(
        "file_name", "line_no", "post_id", "posted_at", "event_id", "score"
    )
