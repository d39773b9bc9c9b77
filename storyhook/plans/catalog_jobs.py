"""Jobs over the event and mention feeds: scans, the catalog, its store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from storyhook.functions.text import coverage_label as coverage_label_expr
from storyhook.functions.text import event_keywords as keywords_expr
from storyhook.functions.text import pack_list
from storyhook.functions.times import span_legacy, span_minutes
from storyhook.operators import catalog as cat
from storyhook.operators.rollup import ROLLUP_COLUMNS, mention_rollup as rollup_of
from storyhook.plans.common import LOOKBACK_COLUMNS, events, mentions
from storyhook.plans.upsert_jobs import lookup, lookup_rows
from storyhook.session import configure, run_dir
from storyhook.sources import feeds, stores, tables
from storyhook.sources.buckets import BucketStore


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events, one row per well-formed events line."""
    return events(spark, data_dir).select(*feeds.EVENT_COLUMNS)


def scan_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed mentions, one row per well-formed mention line."""
    return mentions(spark, data_dir).select(*feeds.MENTION_COLUMNS)


def scan_period(spark: SparkSession, data_dir: str, prefix: str = "201509") -> DataFrame:
    """The batch files of both feeds selected by a year, month, day or batch
    prefix, with their number of distinct lines."""
    configure(spark)
    parts = []
    for feed, name in ((feeds.EVENTS, tables.EVENT_LINES), (feeds.MENTIONS, tables.MENTION_LINES)):
        lines = feeds.select_period(tables.read_table(spark, data_dir, name), prefix, feed)
        parts.append(
            lines.groupBy("file_name").agg(F.count_distinct("line_no").alias("n_lines"))
            .select(F.lit(feed).alias("feed"), "file_name", "n_lines")
        )
    return parts[0].unionByName(parts[1])


def malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    ev = feeds.malformed_lines(
        tables.read_table(spark, data_dir, tables.EVENT_LINES), feeds.EVENTS, feeds.EVENT_FIELDS
    )
    me = feeds.malformed_lines(
        tables.read_table(spark, data_dir, tables.MENTION_LINES), feeds.MENTIONS, feeds.MENTION_FIELDS
    )
    return ev.unionByName(me)


def drop_malformed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set malformed lines of both feeds aside in a quarantine table, so the
    scans go on without them; returns the quarantine."""
    path = out_dir or run_dir(spark, "quarantine")
    found = malformed(spark, data_dir)
    stores.write_table(found, path, partition_by=["feed"])
    # Clean feeds leave a table without files to take a schema from.
    return spark.read.schema(found.schema).parquet(path).select("feed", "file_name", "line_no", "n_fields", "reason")


def mention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event rollup of all mention lines, orphan event ids included."""
    return rollup_of(mentions(spark, data_dir)).select(*ROLLUP_COLUMNS)


def catalog_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as a plan, without storing it."""
    return cat.build_catalog(events(spark, data_dir), mentions(spark, data_dir))


def build_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the event catalog and append it to a table partitioned by
    ``event_date``; returns the stored rows."""
    path = out_dir or run_dir(spark, "catalog")
    stores.append_catalog(catalog_frame(spark, data_dir), path)
    return stores.read_catalog(spark, path).select(*cat.CATALOG_COLUMNS)


def backfill_periods(
    spark: SparkSession, data_dir: str, periods: list[str] | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Build the catalog month by month, each month from its own batch files.

    A month is a 6-digit prefix of file names; its mentions only meet its own
    events. Each month overwrites its own folder, so that running it again
    replaces that month only, also when it has become empty.
    """
    configure(spark)
    ev = tables.read_table(spark, data_dir, tables.EVENT_LINES)
    me = tables.read_table(spark, data_dir, tables.MENTION_LINES)
    if periods is None:
        # One short text for each month. Other names belong to no month.
        named = ev.where(F.col("file_name").rlike("^[0-9]{6}"))
        periods = [r["p"] for r in named.select(F.substring("file_name", 1, 6).alias("p")).distinct().collect()]
    path = out_dir or run_dir(spark, "catalog_by_period")
    for period in periods:
        if not (len(period) == 6 and period.isdigit()):
            raise ValueError(f"a period is a 6-digit yyyyMM prefix, got {period!r}")
        month = cat.build_catalog(
            feeds.scan_events(feeds.select_period(ev, period)), feeds.scan_mentions(feeds.select_period(me, period))
        )
        stores.write_table(month, f"{path}/period={period}")
    stored = spark.read.schema(f"period string, {stores.CATALOG_SCHEMA}").parquet(path)
    return stored.select("period", *cat.CATALOG_COLUMNS)


def event_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir, "actor1", "actor2").select("file_name", "line_no", keywords_expr("actor1", "actor2").alias("keywords"))


def event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir, "event_date").select("file_name", "line_no", F.dayofmonth("event_date").alias("event_day"))


def mention_span_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return mentions(spark, data_dir, "event_time", "mention_time").select(
        "file_name", "line_no", span_legacy("event_time", "mention_time").alias("span_legacy")
    )


def mention_span_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mentions(spark, data_dir, "event_ts", "mention_ts").select(
        "file_name", "line_no", span_minutes("event_ts", "mention_ts").alias("span_minutes")
    )


def pack_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event, its sorted mention URLs as one tab-joined text."""
    urls = mentions(spark, data_dir, "event_id", "mention_url").groupBy("event_id").agg(
        F.array_sort(F.collect_list("mention_url")).alias("mention_urls")
    )
    return urls.select("event_id", pack_list("mention_urls").alias("urls_text"))


def coverage_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each events line's event was covered, in words."""
    longest = mentions(spark, data_dir, "event_id", "event_ts", "mention_ts").groupBy("event_id").agg(
        F.max(span_minutes("event_ts", "mention_ts")).alias("coverage_minutes")
    )
    return events(spark, data_dir, "event_id").join(longest, "event_id", "left").select(
        "file_name", "line_no", coverage_label_expr("coverage_minutes").alias("coverage_label")
    )


def repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events published in more than one line, and whether counts changed."""
    counts = F.struct("n_mentions", "n_sources", "n_articles")
    return (
        events(spark, data_dir, "event_id", "batch_time", "n_mentions", "n_sources", "n_articles")
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
            (F.count_distinct(counts) > 1).alias("counts_changed"),
        )
        .where(F.col("n_lines") >= 2)
    )


def orphan_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of events absent from the events feed, per event id."""
    per_event = mentions(spark, data_dir, "event_id", "source_name", "mention_ts").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("source_name").alias("n_sources"),
        F.min("mention_ts").alias("first_mention_ts"),
    )
    known = events(spark, data_dir, "event_id").select("event_id")
    return per_event.join(known, "event_id", "left_anti")


def late_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event, mention lines filed in another month than the event's
    first line, which a month-by-month build never joins to it."""
    months = (
        events(spark, data_dir, "event_id", "batch_time")
        .groupBy("event_id")
        .agg(F.min_by(F.substring("file_name", 1, 6), F.struct("batch_time", "file_name")).alias("event_month"))
    )
    per_month = (
        mentions(spark, data_dir, "event_id")
        .groupBy("event_id", F.substring("file_name", 1, 6).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_month.join(months, "event_id", "inner")
    return (
        joined.groupBy("event_id", "event_month")
        .agg(
            F.sum("n").cast("long").alias("n_mentions"),
            F.sum(F.when(F.col("month") != F.col("event_month"), F.col("n")).otherwise(0)).cast("long").alias("n_other_month"),
        )
        .where(F.col("n_other_month") > 0)
    )


def url_event_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article URLs cited by several events."""
    return (
        events(spark, data_dir, "event_id", "event_date", "url")
        .where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.count_distinct("event_id").alias("n_events"),
            F.count_distinct("event_date").alias("n_days"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
        .where(F.col("n_events") >= 2)
    )


def source_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per news source: mention lines, distinct events, and the lower median
    of how many minutes after the event it mentions it."""
    m = mentions(spark, data_dir, "event_id", "event_ts", "mention_ts", "source_name").where(F.col("source_name").isNotNull())
    m = m.withColumn("span_minutes", span_minutes("event_ts", "mention_ts"))
    return m.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.count_distinct("event_id").alias("n_events"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY span_minutes)").cast("long").alias("median_span_minutes"),
    )


def coverage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of events per band of coverage length."""
    ids = events(spark, data_dir, "event_id").select("event_id").distinct()
    longest = (
        mentions(spark, data_dir, "event_id", "event_ts", "mention_ts")
        .withColumn("span_minutes", span_minutes("event_ts", "mention_ts"))
        .groupBy("event_id")
        .agg(F.max("span_minutes").alias("c"), F.lit(True).alias("has_mentions"))
    )
    c = F.col("c")
    band = (
        F.when(F.col("has_mentions").isNull(), F.lit("no mentions"))
        .when(c.isNull(), F.lit("unknown"))
        .when(c < 60, F.lit("<1h"))
        .when(c < 1440, F.lit("1h-1d"))
        .when(c < 10080, F.lit("1d-7d"))
        .otherwise(F.lit(">=7d"))
    )
    return ids.join(longest, "event_id", "left").groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_events"))


def first_reporting_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event, the source that mentioned it first and how many minutes
    after the event was first seen."""
    m = (
        mentions(spark, data_dir, "event_id", "event_ts", "mention_ts", "source_name")
        .where(F.col("mention_ts").isNotNull() & F.col("source_name").isNotNull())
        .withColumn("lead_minutes", span_minutes("event_ts", "mention_ts"))
    )
    first = F.min(
        F.struct(
            "mention_ts", "source_name", F.col("lead_minutes").isNull().alias("no_lead"), "lead_minutes"
        )
    ).alias("f")
    return m.groupBy("event_id").agg(first).select(
        "event_id",
        F.col("f.source_name").alias("first_source"),
        F.col("f.mention_ts").alias("first_mention_ts"),
        F.col("f.lead_minutes").alias("lead_minutes"),
    )


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each article URL and post day, the event a post of that day
    linking that URL is matched to."""
    from storyhook.operators.matching import lookback_index

    latest = cat.latest_versions(events(spark, data_dir, *LOOKBACK_COLUMNS))
    return lookback_index(latest).select("url", "day", "event_id", "event_date")


# Defaults of the query page: a fixed article URL and days 11 to 14.
LOOKUP_URL = "https://northjournal.example/world/2015/08/12/harbor-blast-leaves-port-closed-7qk2"
LOOKUP_FIRST_DAY = 11
LOOKUP_LAST_DAY = 14


def store_lookups(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store what lookups by URL need to know of every events line."""
    store = BucketStore(spark, path)
    store.rewrite("urls", lookup_rows(cat.project_events(events(spark, data_dir, *LOOKBACK_COLUMNS, "actor1", "actor2"))), "url")
    store.commit()


def lookup_url(
    spark: SparkSession, data_dir: str, url: str = LOOKUP_URL,
    first_day: int = LOOKUP_FIRST_DAY, last_day: int = LOOKUP_LAST_DAY, store: str | None = None,
) -> DataFrame:
    """The one catalog event recorded for ``url`` in a range of days of the
    month. ``store`` is a stored catalog (see :func:`store_lookups` and
    ``upsert_jobs.apply_batch``); without one it is built from the feeds."""
    if store is None:
        store = run_dir(spark, "lookups")
        store_lookups(spark, data_dir, store)
    return lookup(spark, store, url, first_day, last_day)


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input file of the three raw feeds: rows, distinct lines, malformed
    lines and lines with unreadable values."""
    from storyhook.functions.text import null_if_empty, signed_int
    from storyhook.functions.times import parse_compact_time, parse_post_created_at

    configure(spark)

    def per_line(lines: DataFrame, feed: str, malformed_flag, bad_flag) -> DataFrame:
        flagged = lines.select(
            "file_name", "line_no",
            malformed_flag.alias("bad_line"),
            F.when(~malformed_flag, bad_flag).otherwise(F.lit(False)).alias("bad_value"),
        )
        # Copies of a line carry the same flags: fold them map-side first.
        lines_once = flagged.groupBy("file_name", "line_no").agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("bad_line").alias("bad_line"),
            F.max("bad_value").alias("bad_value"),
        )
        return lines_once.groupBy("file_name").agg(
            F.lit(feed).alias("feed"),
            F.sum("copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if("bad_line").alias("n_malformed"),
            F.count_if("bad_value").alias("n_bad_values"),
        )

    def bad_text(c, test):
        c = null_if_empty(c)
        return c.isNotNull() & test(c).isNull()

    ev = feeds.line_check(tables.read_table(spark, data_dir, tables.EVENT_LINES), feeds.EVENT_FIELDS)
    f = F.col("fields")
    ev_bad = (
        bad_text(F.get(f, 1), lambda c: F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd")))
        | bad_text(F.get(f, 31), signed_int)
        | bad_text(F.get(f, 32), signed_int)
        | bad_text(F.get(f, 33), signed_int)
    )
    me = feeds.line_check(tables.read_table(spark, data_dir, tables.MENTION_LINES), feeds.MENTION_FIELDS)
    me_bad = bad_text(F.get(f, 1), parse_compact_time) | bad_text(F.get(f, 2), parse_compact_time)
    from storyhook.sources.posts import scan_posts

    po = scan_posts(tables.read_table(spark, data_dir, tables.POST_LINES), dedupe=False)
    po_bad = F.col("created_at").isNotNull() & parse_post_created_at("created_at").isNull()
    parts = [
        per_line(ev, feeds.EVENTS, F.col("reason").isNotNull(), F.coalesce(ev_bad, F.lit(False))),
        per_line(me, feeds.MENTIONS, F.col("reason").isNotNull(), F.coalesce(me_bad, F.lit(False))),
        per_line(po, "posts", ~F.col("is_valid"), F.coalesce(po_bad, F.lit(False))),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("feed", "file_name", "n_rows", "n_lines", "n_malformed", "n_bad_values")
