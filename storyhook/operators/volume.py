"""How much news a period brought, from figures stored per feed file.

A file's figures are its number of mentions and three mergeable sketches: of
the events, the sources and the article URLs it names. Figures of any set of
files combine into those of the period they cover, where a value found in
several files counts once. Mentions are read when their file arrives and never
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyhook.sources.buckets import BucketStore
from storyhook.sources.feeds import scan_mentions

# log2 of the number of sketch registers: a relative standard error of 1.6 %.
# Small sets are kept as lists and counted exactly.
LG_K = 12
SKETCHED = {"events": "event_id", "sources": "source_name", "urls": "mention_url"}
FIGURES_SCHEMA = "file_name string, n_reports bigint, events binary, sources binary, urls binary"
# Leading characters of a file name that stand for a year, month, day and batch.
PERIODS = (4, 6, 8, 14)
# Small batches are joined once there are this many.
MERGE_AFTER = 96


def file_figures(lines: DataFrame) -> DataFrame:
    """The figures of each file with at least one well-formed mention line."""
    found = scan_mentions(lines, dedupe=False)
    # Copies of a line change the count only, so texts need not be shuffled.
    counts = found.select("file_name", "line_no").distinct().groupBy("file_name").agg(F.count("*").alias("n_reports"))
    sketches = found.groupBy("file_name").agg(*(F.hll_sketch_agg(c, LG_K).alias(name) for name, c in SKETCHED.items()))
    return counts.join(sketches, "file_name")


def add_files(lines: DataFrame, path: str) -> None:
    """Add the figures of whole mention files to the store at ``path``. Files
    that it has are left out, so that a repeated batch changes nothing."""
    store = BucketStore(lines.sparkSession, path)
    known = store.read("figures", FIGURES_SCHEMA).select("file_name")
    new = file_figures(lines.join(known, "file_name", "left_anti"))
    store.append("figures", new.select("file_name", "n_reports", *SKETCHED), merge_after=MERGE_AFTER)
    store.commit()


def volume(spark: SparkSession, path: str, prefix: str = "") -> DataFrame:
    """``period, n_reports, est_events, est_sources, est_urls`` of each year,
    month, day and batch that the stored files are in. With ``prefix``, only of
    that period and those within it."""
    figures = BucketStore(spark, path).read("figures", FIGURES_SCHEMA).where(F.col("file_name").startswith(prefix))
    periods = F.array_distinct(F.array(*(F.substring("file_name", 1, n) for n in PERIODS)))
    by_period = figures.select(F.explode(periods).alias("period"), "n_reports", *SKETCHED).where(F.col("period").startswith(prefix))
    return by_period.groupBy("period").agg(
        F.sum("n_reports").alias("n_reports"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"est_{name}") for name in SKETCHED),
    )
