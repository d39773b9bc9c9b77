"""Approximate answers with stated error bounds and bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storyhook.operators.sketches import heavy_hitters
from storyhook.functions.times import span_minutes
from storyhook.plans.common import mentions, scanned_posts

# log2 of the number of HLL buckets: a relative standard error near 0.8%,
# and exact counts (coupon list mode) for small sets.
HLL_LG_K = 14


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct sources per event, from an HLL sketch
    merged map-side: exact for small counts, about 1% error for large ones."""
    return mentions(spark, data_dir, "event_id", "source_name").groupBy("event_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source_name", HLL_LG_K)).alias("est_sources")
    )


# Quantiles reported and the accuracy of the summary: rank error at most
# n / QUANTILE_ACCURACY.
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000


def approx_coverage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and upper quantiles of event coverage minutes from a
    mergeable quantile summary (no global sort)."""
    longest = F.max(span_minutes("event_ts", "mention_ts")).alias("coverage_minutes")
    r = mentions(spark, data_dir, "event_id", "event_ts", "mention_ts").groupBy("event_id").agg(longest).where("coverage_minutes is not null")
    agg = r.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("coverage_minutes", QUANTILES, QUANTILE_ACCURACY).alias("est"),
    ).where(F.col("n") > 0)
    q = F.array(*[F.lit(x) for x in QUANTILES])
    return agg.select(F.explode(F.arrays_zip(q.alias("quantile"), F.col("est").alias("est_minutes"))).alias("z")).select(
        F.col("z.quantile").cast("double").alias("quantile"), F.col("z.est_minutes").cast("long").alias("est_minutes")
    )


# Counters per partition of the frequent-links summary: estimates are at
# most N / (HEAVY_HITTER_CAPACITY + 1) below the true counts.
HEAVY_HITTER_CAPACITY = 2000


def approx_top_links(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most linked URLs, counted once per post line, estimated with a
    mergeable frequent-items summary of bounded size."""
    links = scanned_posts(spark, data_dir, "expanded_urls").where(F.col("is_valid")).select(
        F.explode(F.array_distinct(F.filter("expanded_urls", lambda u: u.isNotNull()))).alias("item")
    )
    hh = heavy_hitters(links, HEAVY_HITTER_CAPACITY)
    top = hh.orderBy(F.col("count").desc(), F.col("item").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("item").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), F.col("item").alias("url"), F.col("count").alias("est_posts")
    )
