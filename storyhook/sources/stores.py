"""Stored tables: the catalog, the serving table, quarantines and results.

Tables are Parquet datasets. The catalog is partitioned by ``event_date`` so
date-bounded reads prune partitions, and URL filters are pushed into the scan.
A JDBC target works the same way through :func:`write_jdbc`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_SCHEMA = (
    "file_name string, line_no int, event_id bigint, event_day int, keywords string, "
    "url string, n_mentions int, n_sources int, n_articles int, n_reports bigint, "
    "coverage_minutes bigint, coverage_legacy int, source_names array<string>, "
    "mention_urls array<string>, event_date date"
)

# For tables whose rows can be tens of MB long. By default the Parquet writer
# gathers at least 100 rows before it looks how much memory they take, and keeps
# copies of the smallest and largest ``value``.
LONG_ROWS = {
    "parquet.page.size.check.estimate": "false", "parquet.page.size.row.check.min": "1",
    "parquet.block.size.row.check.min": "1", "parquet.block.size.row.check.max": "1", "compression": "zstd",
    "parquet.column.statistics.enabled#value": "false", "parquet.enable.dictionary#value": "false",
}


def append_catalog(catalog: DataFrame, path: str) -> None:
    """Append catalog rows to the table at ``path``, partitioned by date.

    Rows are first range-partitioned on ``(event_date, event_id)``: each task
    then writes a few contiguous dates instead of a file for every date it
    happens to hold, and a busy date is still split across tasks by id."""
    laid_out = catalog.repartitionByRange("event_date", "event_id")
    laid_out.write.mode("append").partitionBy("event_date").parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored catalog with its declared schema (no inference pass)."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def write_table(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None, long_rows: bool = False,
) -> None:
    w = df.write.mode(mode).options(**LONG_ROWS if long_rows else {})
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append") -> None:
    """Append to a database table, as a per-month catalog store would."""
    df.write.mode(mode).jdbc(url, table, properties=properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read a database table; later filters on it are pushed to the database."""
    return spark.read.jdbc(url, table, properties=properties)
