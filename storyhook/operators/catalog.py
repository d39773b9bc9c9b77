"""The event catalog: events with keywords, counts and their mention rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyhook.functions.text import event_keywords
from storyhook.operators.rollup import mention_rollup

CATALOG_COLUMNS = [
    "file_name", "line_no", "event_id", "event_date", "event_day", "keywords", "url",
    "n_mentions", "n_sources", "n_articles", "n_reports", "coverage_minutes",
    "coverage_legacy", "source_names", "mention_urls",
]

EVENT_FIELDS = [
    "event_date", "actor1", "actor2", "n_mentions", "n_sources", "n_articles", "url",
]


def project_events(events: DataFrame) -> DataFrame:
    """Scanned events with ``event_day`` and ``keywords``; actors dropped."""
    return events.withColumn("event_day", F.dayofmonth("event_date")).withColumn(
        "keywords", event_keywords("actor1", "actor2")
    ).drop("actor1", "actor2")


def join_rollup(events: DataFrame, rollup: DataFrame, keys: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Left outer join of events and the mention rollup: events without
    mentions get null rollups, mentions of unknown events are left out."""
    return events.join(rollup.drop("first_mention_ts", "last_mention_ts"), list(keys), "left")


def build_catalog(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """One catalog row per well-formed events line (republished events keep a
    row per line), with the rollup of all of the event's mention lines."""
    cat = join_rollup(project_events(events), mention_rollup(mentions))
    return cat.select(*CATALOG_COLUMNS)


def latest_versions(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the line with the latest batch time, then the
    highest line number (then file name, so the choice is deterministic).
    ``max_by`` aggregates map-side, so a republished event costs no sort."""
    payload = [c for c in events.columns if c != "event_id"]
    order = F.struct(
        F.col("batch_time"), F.col("line_no"), F.col("file_name")
    )
    return events.groupBy("event_id").agg(
        F.max_by(F.struct(*payload), order).alias("v")
    ).select("event_id", "v.*")


def event_catalog(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """The catalog reduced to one row per event: latest version of each event
    with its rollup; this is what lookups and enrichment read."""
    latest = project_events(latest_versions(events))
    return join_rollup(latest, mention_rollup(mentions))
