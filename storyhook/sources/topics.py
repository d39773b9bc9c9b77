"""Message topics: the post topic and the enriched-post (result) topic.

A topic is read as rows ``(topic, partition, offset, msg_key, msg_ts, value)``
whether it comes from Kafka (``format("kafka")``, where ``key``/``timestamp``
are renamed) or from files holding the same columns. Records are decoded into
named columns with :func:`storyhook.functions.records.decoded_record_columns`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyhook.functions.records import POST_ARITY, decoded_record_columns
from storyhook.functions.text import first_item
from storyhook.functions.times import parse_topic_time

# The record header that says what a record was published for.
DELIVERY_HEADER = "delivery-id"
KAFKA_READ_OPTIONS = {"startingOffsets": "earliest", "includeHeaders": "true"}

TOPIC_SCHEMA = (
    "topic string, partition int, offset bigint, msg_key string, msg_ts timestamp, value string"
)


def decode(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset", "msg_ts")) -> DataFrame:
    """Topic rows with every decoded record column added."""
    cols = decoded_record_columns("value")
    return messages.select(*keep, "value", *[c.alias(n) for n, c in cols.items()])


def qualified_posts(decoded: DataFrame) -> DataFrame:
    """Post records worth a lookup: exactly 3 elements, a parseable time and
    at least one link. Adds ``posted_at`` and ``first_url``."""
    return (
        decoded.where(F.col("n_elements") == POST_ARITY)
        .withColumn("posted_at", parse_topic_time("post_time"))
        .where(F.col("posted_at").isNotNull() & (F.size("urls") > 0))
        .withColumn("first_url", first_item("urls"))
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source in the common layout, with the
    ``delivery_id`` of their header where headers were read."""
    sent = F.filter("headers", lambda h: h["key"] == DELIVERY_HEADER)
    headers = [F.get(sent, F.lit(0))["value"].cast("string").alias("delivery_id")] if "headers" in records.columns else []
    return records.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("msg_ts"),
        F.col("value").cast("string").alias("value"),
        *headers,
    )


def once(records: DataFrame) -> DataFrame:
    """``records`` without those delivered again: of equal ``delivery_id`` the
    first by partition and offset stays. Records without one all stay, and so
    do equal values that were sent for different sources."""
    if "delivery_id" not in records.columns:
        return records
    first = F.min_by(F.struct(*records.columns), F.struct("partition", "offset")).alias("first")
    known = records.where(F.col("delivery_id").isNotNull()).groupBy("delivery_id").agg(first).select("first.*")
    return known.unionByName(records.where(F.col("delivery_id").isNull()))


def read_topic(
    spark: SparkSession, fmt: str, options: dict[str, str], schema: str = TOPIC_SCHEMA,
    stream: bool = False,
) -> DataFrame:
    """Read a topic in batch or as a stream.

    With ``fmt="kafka"`` the options are passed to the Kafka source
    (``kafka.bootstrap.servers``, ``subscribe``...; a new stream starts at the
    earliest record unless ``startingOffsets`` says otherwise) and its
    columns are renamed to the common layout, see :func:`from_kafka`. Any file format holding the
    common columns works as well, which is how the jobs run without a broker.
    """
    reader = spark.readStream if stream else spark.read
    if fmt == "kafka":
        return from_kafka(reader.format("kafka").options(**KAFKA_READ_OPTIONS | options).load())
    path = options["path"]
    rest = {k: v for k, v in options.items() if k != "path"}
    return reader.format(fmt).schema(schema).options(**rest).load(path)
