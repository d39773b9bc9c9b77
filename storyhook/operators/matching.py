"""Matching post links to catalog events.

A post links an event when its link equals the event's article URL exactly
and the event is dated within the week before the post (both ends included).
Among several candidates the latest event date wins, then the lowest id.

Instead of a range join, the catalog side is expanded once into a *lookback
index*: each event is listed under the eight post days it can serve, and each
``(url, day)`` keeps its single winner with a map-side ``max`` over
``(event_date, -event_id)``. Matching is then an equi-join of posts on
``(link, post day)``: no range predicate, no ranking over the post side, and
no state when posts arrive as a stream. The index holds only keys (at most
eight rows per event); catalog payload is joined to matches afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOOKBACK_DAYS = 7
# An event with more reports than this has long lists, and its posts are dealt
# to so many tasks.
LONG_LISTS = 10_000
LONG_PARTS = 16


def _winner(date_col: str = "event_date", id_col: str = "event_id") -> Column:
    return F.max(F.struct(F.col(date_col), (-F.col(id_col)).alias("neg_id"))).alias("best")


def _unpack_winner(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys, (-F.col("best.neg_id")).alias("event_id"), F.col("best.event_date").alias("event_date")
    )


def lookback_index(events: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """``(url, day, event_id, event_date)``: for every URL and post day, the
    event a post of that day linking that URL is matched to.

    ``events`` holds one row per event with ``url`` and ``event_date``.
    """
    ev = events.where(F.col("url").isNotNull() & F.col("event_date").isNotNull()).select(
        "url", "event_id", "event_date"
    )
    expanded = ev.withColumn(
        "day", F.explode(F.sequence(F.col("event_date"), F.date_add("event_date", days)))
    )
    return _unpack_winner(expanded.groupBy("url", "day").agg(_winner()), ["url", "day"])


def day_of_month_index(events: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """``(url, dom, event_id, event_date)`` for the historical lookback, which
    compares only days of the month: an event of day ``e`` serves posts of
    days ``e`` to ``min(e + 7, 31)`` of any month."""
    ev = events.where(F.col("url").isNotNull() & F.col("event_date").isNotNull()).select(
        "url", "event_id", "event_date", F.dayofmonth("event_date").alias("event_day")
    )
    expanded = ev.withColumn(
        "dom",
        F.explode(F.sequence(F.col("event_day"), F.least(F.col("event_day") + days, F.lit(31)))),
    )
    return _unpack_winner(expanded.groupBy("url", "dom").agg(_winner()), ["url", "dom"])


def linked_posts(posts: DataFrame) -> DataFrame:
    """Posts with a time and at least one link, with ``first_url`` and the
    post's UTC ``post_day``."""
    return (
        posts.where(F.col("posted_at").isNotNull() & (F.size("urls") > 0))
        .withColumn("first_url", F.get(F.col("urls"), 0))
        .withColumn("post_day", F.to_date("posted_at"))
    )


def match_first_links(posts: DataFrame, index: DataFrame, how: str = "inner") -> DataFrame:
    """Join linked posts on their first link and day to the lookback index.
    With ``how="left"`` unmatched posts are kept with a null ``event_id``."""
    p = linked_posts(posts)
    ix = index.withColumnRenamed("url", "first_url").withColumnRenamed("day", "post_day")
    return p.join(ix, ["first_url", "post_day"], how)


def match_first_links_day_of_month(posts: DataFrame, index: DataFrame) -> DataFrame:
    """The historical matching mode, on days of the month only."""
    p = linked_posts(posts).withColumn("dom", F.dayofmonth("post_day"))
    ix = index.withColumnRenamed("url", "first_url")
    return p.join(ix, ["first_url", "dom"], "inner")


def match_every_link(posts: DataFrame, index: DataFrame) -> DataFrame:
    """Every link of a dated post, by position, joined to the lookback index."""
    p = (
        posts.where(F.col("posted_at").isNotNull())
        .select("*", F.posexplode("urls").alias("pos", "link"))
        .where(F.col("link").isNotNull())
        .withColumn("post_day", F.to_date("posted_at"))
    )
    ix = index.withColumnRenamed("url", "link").withColumnRenamed("day", "post_day")
    return p.join(ix, ["link", "post_day"], "inner")


def with_events(matched: DataFrame, catalog: DataFrame, long_lists: int = LONG_LISTS) -> DataFrame:
    """Matches with the catalog columns of their event.

    Each post gets a copy of its event's lists, which are tens of MB long for
    the most reported events. The posts on such an event are dealt to several
    tasks, each with a copy of the event, so that no task writes them all.
    Compressed files hide how long lists are, so Spark is told not to send
    them to every executor. ``matched`` is read twice and should be stored."""
    long = catalog.where(F.col("n_reports") > long_lists).select("event_id", F.lit(True).alias("_long"))
    part = F.when(F.col("_long"), F.pmod(F.xxhash64(*matched.columns), F.lit(LONG_PARTS)).cast("int")).otherwise(0)
    dealt = matched.join(long, "event_id", "left").select(*matched.columns, part.alias("_part"))
    needed = dealt.select("event_id", "_part").distinct().join(catalog.hint("merge"), "event_id")
    return dealt.join(needed.hint("merge"), ["event_id", "_part"], "left").drop("_part")


def lookup_url(catalog: DataFrame, url: str, first_day: int, last_day: int) -> DataFrame:
    """The one catalog row recorded for ``url`` whose day of month lies in
    ``[first_day, last_day]``: latest event date, then lowest event id, then
    latest batch. The URL and day filters reach the scan of a stored catalog."""
    hits = catalog.where(
        (F.col("url") == F.lit(url)) & F.col("event_day").between(first_day, last_day)
    )
    order = [F.col("event_date").desc_nulls_last(), F.col("event_id").asc()]
    if "batch_time" in catalog.columns:
        order.append(F.col("batch_time").desc_nulls_last())
    return hits.orderBy(*order).limit(1).select("event_id", "url", "keywords")
