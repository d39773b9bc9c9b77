"""Intermediate tables that later steps read instead of computing them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back.

    The shuffle files behind it are removed as soon as it is written. Spark
    otherwise keeps them until the driver collects garbage, so that a job of
    several steps would hold the shuffles of all of them on disk at once.
    """
    spark = df.sparkSession
    before = spark.conf.get(_REMOVE_SHUFFLES)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
