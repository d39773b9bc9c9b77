"""Results on a message broker, which keeps whatever it is sent. A folder stands
in for the broker; all records are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from storyhook.sources.tables import stream_files
from storyhook.sources.topics import TOPIC_SCHEMA, decode, once

URL = "https://news.example/a"


@pytest.fixture
def catalog(spark):
    index = spark.sql(f"select '{URL}' url, date'2015-08-03' day, 7L event_id, date'2015-08-01' event_date")
    payload = spark.sql(
        f"select 7L event_id, 1 event_day, 'A' keywords, 3 n_mentions, 2 n_articles, '{URL}' url, 1L n_reports, "
        "5L coverage_minutes, array('s') source_names, array('u') mention_urls"
    )
    return index, payload


def test_records_without_an_id_all_stay(spark):
    records = spark.createDataFrame([("t", 0, i, None, None, "same") for i in range(3)], TOPIC_SCHEMA)
    assert once(records).count() == 3
    assert once(records.withColumn("delivery_id", F.when(F.col("offset") > 0, F.lit("x")))).count() == 2
