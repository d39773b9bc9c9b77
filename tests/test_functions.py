"""Column expressions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from storyhook.functions import (
    coverage_label,
    decoded_record_columns,
    encode_post_record,
    event_keywords,
    link_host,
    lookback_day_range,
    nonempty_parts,
    pack_list,
    parse_compact_time,
    parse_post_created_at,
    span_legacy,
    span_minutes,
)


def test_spans(spark):
    rows = [
        ("20150805100000", "20150805100000", 0, 0),
        ("20150805100000", "20150806220000", 2160, 12),
        ("20150812234500", "20150813000000", 15, 8),
        ("20150812000000", "20150813000000", 1440, 11),
        ("20150811000000", "bad", None, None),
        ("20150811000000", "20150810000000", -1440, -11),
        ("201508110000", "201508120000", None, 0),
        (None, "20150813000000", None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, m long, legacy int")
    out = df.select(
        span_minutes(parse_compact_time("a"), parse_compact_time("b")).alias("got_m"),
        span_legacy("a", "b").alias("got_l"), "m", "legacy",
    ).collect()
    for r in out:
        assert r["got_m"] == r["m"]
        assert r["got_l"] == r["legacy"]


def test_coverage_label(spark):
    rows = [(None, "Covered for less than one day"), (1439, "Covered for less than one day"),
            (1440, "Covered for 1.0 days"), (2160, "Covered for 1.5 days"),
            (4000, "Covered for 2.7777777777777777 days"), (-5000, "Covered for less than one day")]
    df = spark.createDataFrame(rows, "m long, want string")
    for r in df.select(coverage_label("m").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_lookback_day_range(spark):
    df = spark.createDataFrame([(dt.date(2015, 8, 3),), (dt.date(2015, 8, 12),), (dt.date(2015, 8, 25),)], "d date")
    lo, hi = lookback_day_range("d")
    got = [(r[0], r[1]) for r in df.select(lo, hi).collect()]
    assert got == [("00", "03"), ("05", "12"), ("18", "25")]


def test_keywords(spark):
    rows = [("IRELAND", "POLICE", "IRELAND,POLICE"), ("IRELAND", None, "IRELAND"),
            (None, "BANK", "BANK"), (None, None, ""), ("COURT", "COURT", "COURT,COURT"), ('"X', " y", '"X, y')]
    df = spark.createDataFrame(rows, "a string, b string, want string")
    for r in df.select(event_keywords("a", "b").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_post_time(spark):
    rows = [("Wed Aug 12 09:05:00 +0000 2015", dt.datetime(2015, 8, 12, 9, 5)),
            ("Wed Aug 12 09:05:00 +0100 2015", None), (None, None), ("garbage", None),
            ("Aug 12 09:05:00 +0000 2015", None)]
    df = spark.createDataFrame(rows, "c string, want timestamp")
    for r in df.select(parse_post_created_at("c").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_link_host(spark):
    rows = [("https://WWW.News.example/a?b", "www.news.example"), ("http://x.example:8080/p", "x.example"),
            ("no-scheme.example/a", None), (None, None), ("https://h.example#frag", "h.example"),
            ("ftp://a.b?x://c", "a.b")]
    df = spark.createDataFrame(rows, "u string, want string")
    for r in df.select(link_host("u").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_pack_and_unpack(spark):
    rows = [(["a", "b"],), ([],), (None,)]
    df = spark.createDataFrame(rows, "l array<string>").select(pack_list("l").alias("t"), "l")
    got = [(r["t"], r["l"]) for r in df.collect()]
    assert got == [("a\tb", ["a", "b"]), ("", []), (None, None)]
    back = df.select(nonempty_parts("t").alias("p")).collect()
    assert [r["p"] for r in back] == [["a", "b"], [], None]


def test_record_round_trip(spark):
    # Made-up post texts with quotes, tabs, newlines and non-ASCII, for the test.
    rows = [
        ("20150812 09:05:00", ["http://n.example/a", None], 'say "hi"\tand\nbye é 漢字 😀'),
        (None, None, "no time, no links"),
        ("20150812 09:05:00", [], "\\u00e9 literal backslash"),
    ]
    df = spark.createDataFrame(rows, "t string, u array<string>, x string")
    enc = df.select("t", "u", "x", encode_post_record("t", "u", "x").alias("v"))
    for r in enc.collect():
        assert json.loads(r["v"]) == [r["t"], r["u"], r["x"]]
    cols = decoded_record_columns("v")
    dec = enc.select("t", "u", "x", cols["n_elements"].alias("n"), cols["post_time"].alias("pt"),
                     cols["urls"].alias("pu"), cols["text"].alias("px"))
    for r in dec.collect():
        assert (r["n"], r["pt"], r["pu"], r["px"]) == (3, r["t"], r["u"], r["x"])


def test_decode_broken_records(spark):
    # Made-up broken topic values, for the test.
    rows = ['["20150812 09:05:00", ["a"]', "not json", '{"a": 1}', '[1, "x", "t"]',
            '["20150812 09:05:00", ["a"], "t", "q"]', '[]']
    df = spark.createDataFrame([(v,) for v in rows], "value string")
    cols = decoded_record_columns("value")
    got = df.select(*[cols[k].alias(k) for k in ("n_elements", "post_time", "urls", "text", "event_id")]).collect()
    assert [tuple(r) for r in got] == [
        (None, None, None, None, None),
        (None, None, None, None, None),
        (None, None, None, None, None),
        (3, None, None, "t", None),
        (4, "20150812 09:05:00", ["a"], "t", None),
        (0, None, None, None, None),
    ]
