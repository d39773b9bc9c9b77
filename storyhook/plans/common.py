"""Inputs shared by the jobs, scanned from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyhook.sources import feeds, posts, tables
from storyhook.session import configure


# What the lookback index needs of an event.
LOOKBACK_COLUMNS = ("event_id", "batch_time", "event_date", "url")


def events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Events with their file and line, and all or the given columns."""
    configure(spark)
    return feeds.scan_events(tables.read_table(spark, data_dir, tables.EVENT_LINES), columns=columns)


def mentions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Mentions with their file and line, and all or the given columns."""
    configure(spark)
    return feeds.scan_mentions(tables.read_table(spark, data_dir, tables.MENTION_LINES), columns=columns)


def repeated_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions with copies of their lines, for results that copies leave as
    they are. No shuffle is needed to read them."""
    configure(spark)
    return feeds.scan_mentions(tables.read_table(spark, data_dir, tables.MENTION_LINES), dedupe=False)


def scanned_posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Posts with their file and line, and all or the given columns."""
    configure(spark)
    return posts.scan_posts(tables.read_table(spark, data_dir, tables.POST_LINES), with_user="user_id" in columns, columns=columns)


def extracted_posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Valid posts, from all or the given columns of the scan."""
    return posts.extract_posts(scanned_posts(spark, data_dir, *columns))


def messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return tables.read_table(spark, data_dir, name)
