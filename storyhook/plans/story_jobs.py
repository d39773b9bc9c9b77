"""Stories: events connected through shared article or mention URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyhook.operators.components import connected_components
from storyhook.plans.common import events, mentions


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of either feed with the smallest event id of its story and
    the story's size. Only URLs shared by two or more events become edges."""
    ev = events(spark, data_dir, "event_id", "url")
    me = mentions(spark, data_dir, "event_id", "mention_url")
    nodes = ev.select("event_id").unionByName(me.select("event_id")).distinct()
    membership = (
        ev.where(F.col("url").isNotNull()).select("event_id", "url")
        .unionByName(me.where(F.col("mention_url").isNotNull()).select("event_id", F.col("mention_url").alias("url")))
        .distinct()
    )
    shared_urls = membership.groupBy("url").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("url")
    linked = membership.join(shared_urls, "url", "left_semi")
    labels = connected_components(linked)
    all_nodes = nodes.join(labels, "event_id", "left").select(
        "event_id", F.coalesce("cluster_id", "event_id").alias("cluster_id")
    )
    sizes = all_nodes.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return all_nodes.join(sizes, "cluster_id").select("event_id", "cluster_id", "cluster_size")
