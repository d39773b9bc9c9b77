"""Positional JSON records carried by the post and result topics.

A post record is a 3-element JSON array ``[post_time, links, text]``. An
enriched record appends the ten catalog fields of the matched event:
``event_id, event_day, keywords, n_mentions, n_articles, url, n_reports,
coverage_minutes, source_names, mention_urls`` (the last two tab-joined).

Decoding goes through Spark's VARIANT type, so the check that an element is a
JSON string, an array or a number runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storyhook.functions.text import pack_list
from storyhook.functions.times import to_topic_time

# Number of elements of a post record and of an enriched record.
POST_ARITY = 3
ENRICHED_ARITY = 13


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_one_json_value(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else. The JSON functions
    stop reading where a value ends; text after it breaks at least one of the
    two frames put around it here."""
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    named = F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))
    return F.coalesce((listed == 1) & named.isNotNull(), F.lit(False))


def _elements(value: Column) -> Column:
    """The record as ``array<variant>``, null unless it is a JSON array."""
    return F.when(is_one_json_value(value), F.try_variant_get(F.try_parse_json(value), "$", "array<variant>"))


def _string_at(els: Column, i: int) -> Column:
    e = F.get(els, i)
    return F.when(F.schema_of_variant(e) == F.lit("STRING"), F.try_variant_get(e, "$", "string"))


def decoded_record_columns(value="value") -> dict[str, Column]:
    """Named columns of a topic record, tolerant of broken values.

    ``n_elements`` is the array length (null when the value is not a JSON
    array); ``post_time`` and ``text`` are elements 0 and 2 when they are JSON
    strings; ``urls`` is element 1 when it is an array (items as text, nulls
    kept); the catalog fields are read only from 13-element records, and numbers
    only from elements that are whole JSON numbers.
    """
    els = _elements(_col(value))
    n = F.when(els.isNotNull(), F.size(els))
    full = n == F.lit(ENRICHED_ARITY)

    def at(i: int, typ: str) -> Column:
        e = F.get(els, i)
        return F.when(full & (F.schema_of_variant(e) == "BIGINT"), F.try_variant_get(e, "$", typ))

    return {
        "n_elements": n,
        "post_time": _string_at(els, 0),
        "urls": F.try_variant_get(F.get(els, 1), "$", "array<string>"),
        "text": _string_at(els, 2),
        "event_id": at(3, "bigint"),
        "event_day": at(4, "int"),
        "keywords": F.when(full, _string_at(els, 5)),
        "n_mentions": at(6, "int"),
        "n_articles": at(7, "int"),
        "event_url": F.when(full, _string_at(els, 8)),
        "n_reports": at(9, "bigint"),
        "coverage_minutes": at(10, "bigint"),
        "source_names_text": F.when(full, _string_at(els, 11)),
        "mention_urls_text": F.when(full, _string_at(els, 12)),
    }


def encode_post_record(post_time, urls, text) -> Column:
    """``[post_time, urls, text]`` as compact JSON; nulls become JSON null."""
    return F.to_json(
        F.array(
            _col(post_time).cast("string").cast("variant"),
            _col(urls).cast("array<string>").cast("variant"),
            _col(text).cast("string").cast("variant"),
        )
    )


def encode_event_fields(
    event_id, event_day, keywords, n_mentions, n_articles, url, n_reports, coverage_minutes, source_names, mention_urls,
) -> Column:
    """The catalog fields of an event, its two lists tab-joined, as the text
    that closes an enriched record. It is the same for all posts on the event."""
    fields = [
        _col(event_id).cast("bigint").cast("variant"),
        _col(event_day).cast("int").cast("variant"),
        _col(keywords).cast("string").cast("variant"),
        _col(n_mentions).cast("int").cast("variant"),
        _col(n_articles).cast("int").cast("variant"),
        _col(url).cast("string").cast("variant"),
        _col(n_reports).cast("bigint").cast("variant"),
        _col(coverage_minutes).cast("bigint").cast("variant"),
    ]
    # The lists can be longer than a VARIANT may be.
    lists = F.to_json(F.array(pack_list(source_names), pack_list(mention_urls)))
    return F.concat(F.regexp_replace(F.to_json(F.array(*fields)), r"^\[|\]$", ""), F.lit(","), F.substring(lists, 2, 2**31 - 1))


def enriched_record(post_record, event_fields) -> Column:
    """The 13-element enriched record: a post record, then the text of
    :func:`encode_event_fields`."""
    return F.concat(F.regexp_replace(_col(post_record), r"\]$", ","), _col(event_fields))


def encode_enriched_record(
    posted_at, urls, text, event_id, event_day, keywords, n_mentions, n_articles,
    url, n_reports, coverage_minutes, source_names, mention_urls,
) -> Column:
    """The 13-element enriched record: the post, then the matched event's
    catalog fields with its two lists tab-joined."""
    return enriched_record(
        encode_post_record(to_topic_time(_col(posted_at)), urls, text),
        encode_event_fields(
            event_id, event_day, keywords, n_mentions, n_articles, url, n_reports, coverage_minutes, source_names, mention_urls,
        ),
    )
