"""Column expressions shared by batch and streaming jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so the work stays inside whole-stage code generation.
"""

from storyhook.functions.times import (
    batch_time_of,
    day_of_month,
    lookback_day_range,
    parse_compact_time,
    parse_digits_time,
    parse_post_created_at,
    parse_topic_time,
    span_legacy,
    span_minutes,
    to_topic_time,
)
from storyhook.functions.text import (
    coverage_label,
    event_keywords,
    first_item,
    link_host,
    nonempty_parts,
    null_if_empty,
    pack_list,
    signed_int,
    signed_long,
)
from storyhook.functions.records import (
    decoded_record_columns,
    encode_enriched_record,
    encode_post_record,
)

__all__ = [
    "batch_time_of",
    "coverage_label",
    "day_of_month",
    "decoded_record_columns",
    "encode_enriched_record",
    "encode_post_record",
    "event_keywords",
    "first_item",
    "link_host",
    "lookback_day_range",
    "nonempty_parts",
    "null_if_empty",
    "pack_list",
    "parse_compact_time",
    "parse_digits_time",
    "parse_post_created_at",
    "parse_topic_time",
    "signed_int",
    "signed_long",
    "span_legacy",
    "span_minutes",
    "to_topic_time",
]
