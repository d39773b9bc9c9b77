"""Reports that bring the news feeds and the posts together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storyhook.functions.records import ENRICHED_ARITY
from storyhook.functions.text import event_keywords
from storyhook.functions.times import parse_topic_time
from storyhook.operators.catalog import latest_versions
from storyhook.operators.filters import host_suffixes, listed_hosts
from storyhook.plans.common import LOOKBACK_COLUMNS, events, extracted_posts, mentions, messages, repeated_mentions
from storyhook.plans.post_jobs import matches
from storyhook.plans.story_jobs import story_clusters
from storyhook.session import run_dir
from storyhook.sources import tables
from storyhook.sources.topics import decode


def news_post_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event and day, how many news mentions and how many linking
    posts it drew, and the totals up to that day."""
    news = mentions(spark, data_dir, "event_id", "mention_ts").where(F.col("mention_ts").isNotNull()).select(
        "event_id", F.to_date("mention_ts").alias("day"), F.lit(1).alias("news"), F.lit(0).alias("posts")
    )
    # A record delivered again has the same value: one post.
    records = decode(messages(spark, data_dir, tables.MATCH_MESSAGES)).where(F.col("n_elements") == ENRICHED_ARITY)
    posts = records.select(
        "event_id", F.to_date(parse_topic_time("post_time")).alias("day"), F.sha2("value", 256).alias("post")
    ).where(F.col("event_id").isNotNull() & F.col("day").isNotNull()).distinct()
    both = news.unionByName(posts.select("event_id", "day", F.lit(0).alias("news"), F.lit(1).alias("posts")))
    per_day = both.groupBy("event_id", "day").agg(
        F.sum("news").alias("n_mentions"), F.sum("posts").alias("n_posts")
    )
    so_far = Window.partitionBy("event_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "*", F.sum("n_mentions").over(so_far).alias("mentions_so_far"), F.sum("n_posts").over(so_far).alias("posts_so_far")
    )


def _source() -> Column:
    """A mention's source, without blanks around it and in lower case."""
    return F.lower(F.trim("source_name"))


def source_corroboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per news source: how many events it mentions, how many of these other
    sources mention too, and whether the source is on the host list."""
    source = _source()
    pairs = mentions(spark, data_dir, "event_id", "source_name").where(source != "").select("event_id", source.alias("source")).distinct()
    shared = pairs.groupBy("event_id").agg((F.count(F.lit(1)) > 1).alias("shared"))
    sources = pairs.join(shared, "event_id").groupBy("source").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if("shared").alias("n_corroborated")
    )
    hosts = listed_hosts(tables.read_table(spark, data_dir, tables.HOST_ALLOWLIST))
    listed = (
        pairs.select("source").distinct().select("source", F.explode(host_suffixes("source")).alias("suffix"))
        .join(hosts, "suffix", "left_semi").select("source", F.lit(True).alias("listed")).distinct()
    )
    return sources.join(listed, "source", "left").select(
        "source", "n_events", "n_corroborated", (F.col("n_corroborated") / F.col("n_events")).alias("share"),
        F.coalesce("listed", F.lit(False)).alias("is_listed"),
    )


# Sources of one event that a task pairs with all others at most, on average.
SOURCES_PER_BLOCK = 500


def source_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two sources that report an event in common: how many such
    events there are, and how often each of the two was first.

    The sources of an event are dealt into blocks of bounded size, so that an
    event which everyone reports is compared by many tasks."""
    source, path = _source(), run_dir(spark, "first-reports")
    repeated_mentions(spark, data_dir).where((source != "") & F.col("mention_ts").isNotNull()).groupBy(
        "event_id", source.alias("source")
    ).agg(F.min("mention_ts").alias("at")).write.parquet(path)
    reports = spark.read.schema("event_id bigint, source string, at timestamp").parquet(path)
    blocks = reports.groupBy("event_id").agg(F.count("*").alias("n")).where("n > 1").select(
        "event_id", F.ceil(F.col("n") / SOURCES_PER_BLOCK).alias("blocks")
    )
    shared = reports.join(blocks, "event_id")
    a = shared.select(
        "event_id", F.col("source").alias("source_a"), F.col("at").alias("a_at"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    )
    b = shared.select("event_id", F.col("source").alias("source_b"), F.col("at").alias("b_at"), F.pmod(F.xxhash64("source"), "blocks").alias("block"))
    return a.join(b, ["event_id", "block"]).where("source_a < source_b").groupBy("source_a", "source_b").agg(
        F.count("*").alias("n_shared"), F.count_if(F.col("a_at") < F.col("b_at")).alias("n_a_first"), F.count_if(F.col("b_at") < F.col("a_at")).alias("n_b_first")
    )


def words(text: Column) -> Column:
    """Runs of letters, combining marks and digits of any script, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))


def search_platforms(spark: SparkSession, data_dir: str, text: str = "port strike") -> DataFrame:
    """Events whose keywords and article URL hold every word of ``text``, or
    that are linked by posts whose text does."""
    wanted = words(F.lit(text))

    def hit(column: Column) -> Column:
        return (F.size(wanted) > 0) & (F.size(F.array_except(wanted, words(F.coalesce(column, F.lit(""))))) == 0)

    catalog = latest_versions(events(spark, data_dir, *LOOKBACK_COLUMNS, "actor1", "actor2")).select(
        "event_id", "event_date", event_keywords("actor1", "actor2").alias("keywords"), "url"
    )
    posts = extracted_posts(spark, data_dir).where(hit(F.col("text")))
    linking = matches(spark, data_dir, posts).groupBy("event_id").agg(F.count(F.lit(1)).alias("n_posts"))
    found = catalog.withColumn("in_news", hit(F.concat_ws(" ", "keywords", "url"))).join(linking, "event_id", "left")
    return found.withColumn("n_posts", F.coalesce("n_posts", F.lit(0).cast("long"))).where(
        F.col("in_news") | (F.col("n_posts") > 0)
    )


def story_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each story with its number of events, first and last event date, and the
    number of posts that link to it."""
    stories = story_clusters(spark, data_dir).select("event_id", "cluster_id")
    dates = latest_versions(events(spark, data_dir, "event_id", "batch_time", "event_date")).select("event_id", "event_date")
    sizes = stories.join(dates, "event_id", "left").groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
    )
    # A post without an id is known by its line.
    post = F.coalesce(F.col("post_id").cast("string"), F.concat_ws(":", "file_name", "line_no"))
    linking = (
        matches(spark, data_dir).select("event_id", post.alias("post")).join(stories, "event_id")
        .groupBy("cluster_id").agg(F.count_distinct("post").alias("n_posts"))
    )
    return sizes.join(linking, "cluster_id", "left").withColumn("n_posts", F.coalesce("n_posts", F.lit(0).cast("long")))
