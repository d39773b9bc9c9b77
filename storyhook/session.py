"""Session settings and the shared folder jobs write to.

Jobs that store a table or cut lineage write under the folder the cluster
names in ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``), else under the warehouse. Every executor
can reach both; no job writes to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution (runtime
# coalescing, skew-join splitting, broadcast only after sizes are measured).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to a running session."""
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share: the cluster's ``spark.checkpoint.dir``,
    or a folder of the warehouse where that is not set."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (d or f"{spark.conf.get('spark.sql.warehouse.dir')}/storyhook-jobs").rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/storyhook/{job}/{uuid.uuid4().hex}"
