"""Tracing posts to events by any of their links, altered ones included.

Sharing alters links: tracking parameters are added, the scheme or the case
changes, a slash comes or goes. A link names an event *exactly* if it equals
the event's URL, and *loosely* if both are equal without their scheme, case and
final slashes, after the link lost none, one or more of its parameters.

Every form of a link is a key of its own, and so are both forms of an event's
URL. One equi-join on key and day then finds all candidates, and each post
keeps the best with a map-side minimum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyhook.operators.matching import lookback_index

_EXACT, _LOOSE = "=", "~"


def loose_form(url: Column) -> Column:
    """A URL in lower case without all up to ``://`` and without final ``/``."""
    return F.rtrim(F.regexp_replace(F.lower(url), r"(?s)\A.*?://", ""), F.lit("/"))


def _exact_key(url: Column) -> Column:
    return F.concat(F.lit(_EXACT), url)


def _loose_key(url: Column) -> Column:
    return F.concat(F.lit(_LOOSE), loose_form(url))


def trace_index(events: DataFrame) -> DataFrame:
    """For the exact and loose form of every event URL and each post day, the
    event that a post is traced to (see :func:`lookback_index`)."""
    keys = F.explode(F.array(_exact_key(F.col("url")), _loose_key(F.col("url"))))
    return lookback_index(events.where("url is not null").select(keys.alias("url"), "event_id", "event_date"))


def link_keys(link: Column) -> Column:
    """All keys of a link as ``is_loose, lost, key``; ``lost`` counts the parts
    left out at its end, each beginning with ``?``, ``&`` or ``#``."""
    marked = F.translate(link, "?#", "&&")
    parts = F.size(F.split(marked, "&"))

    def shortened(kept: Column) -> Column:
        start = F.left(link, F.length(F.call_function("substring_index", marked, F.lit("&"), kept)))
        return F.struct(F.lit(True).alias("is_loose"), (parts - kept).alias("lost"), _loose_key(start).alias("key"))

    exact = F.struct(F.lit(False).alias("is_loose"), F.lit(0).alias("lost"), _exact_key(link).alias("key"))
    return F.concat(F.array(exact), F.transform(F.sequence(F.lit(1), parts), shortened))


def trace(posts: DataFrame, index: DataFrame) -> DataFrame:
    """``post_id, posted_at, link, is_exact, event_id, event_date`` for every
    post (``post_id, posted_at, urls``, one row per id) with an event: exact
    before loose, then the earliest link, then the one that lost least."""
    links = posts.where("posted_at is not null").select("post_id", "posted_at", F.posexplode("urls").alias("pos", "link")).where("link is not null")
    keyed = links.select("*", F.to_date("posted_at").alias("day"), F.inline(link_keys(F.col("link"))))
    found = keyed.join(index.withColumnRenamed("url", "key"), ["key", "day"])
    best = F.min(F.struct("is_loose", "pos", "lost", "link", "event_id", "event_date")).alias("best")
    return found.groupBy("post_id", "posted_at").agg(best).select(
        "post_id", "posted_at", "best.link", (~F.col("best.is_loose")).alias("is_exact"), "best.event_id", "best.event_date"
    )
