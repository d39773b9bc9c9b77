"""Windowed counts over the post topic and trending events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyhook.functions.records import POST_ARITY
from storyhook.functions.times import parse_topic_time
from storyhook.sources.topics import decode
from storyhook.streaming.sinks import rank_within, start, write_batch

POST_WINDOW = "15 minutes"
TREND_WINDOW = "1 hour"
TREND_SLIDE = "15 minutes"


def windowed_post_counts(records: DataFrame) -> DataFrame:
    """Records per 15-minute window of post time, and those with a link, as
    a stateful streaming aggregation. No watermark: a record counts however
    late it comes, and the state holds one row per window of the timeline."""
    d = decode(records).where(F.col("n_elements") == POST_ARITY).withColumn(
        "posted_at", parse_topic_time("post_time")
    ).where(F.col("posted_at").isNotNull())
    return d.groupBy(F.window("posted_at", POST_WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.coalesce(F.size("urls"), F.lit(0)) > 0).alias("n_linked"),
    ).select(F.col("w.start").alias("window_start"), "n_records", "n_linked")


def start_windowed_counts(records: DataFrame, changes_path: str, checkpoint: str, available_now: bool = True):
    """Emit updated window counts as records arrive (update mode) into a
    changelog; the current count of a window is its last written row."""
    w = windowed_post_counts(records).writeStream.outputMode("update")
    return start(w.foreachBatch(lambda df, i: write_batch(df, changes_path, i)), checkpoint, available_now)


def trend_counts(matches: DataFrame) -> DataFrame:
    """Matches per sliding one-hour window (every 15 minutes) and event."""
    return matches.groupBy(
        F.window("posted_at", TREND_WINDOW, TREND_SLIDE).alias("w"), "event_id"
    ).agg(F.count(F.lit(1)).alias("n_matches")).select(
        F.col("w.start").alias("window_start"), "event_id", "n_matches"
    )


def top_events(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` events with the most matches per window (ties: lower id)."""
    total = counts.groupBy("window_start", "event_id").agg(F.sum("n_matches").cast("long").alias("n_matches"))
    ranked = rank_within(total, "window_start", [F.col("n_matches").desc(), F.col("event_id").asc()], k)
    return ranked.select("window_start", "rank", "event_id", "n_matches")
