"""Operators checked against brute-force versions on rows built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from storyhook.operators.components import connected_components
from storyhook.operators.filters import filter_domain
from storyhook.operators.matching import day_of_month_index, lookback_index, match_first_links, match_first_links_day_of_month
from storyhook.operators.sketches import heavy_hitters

D = dt.date
A = "http://n.example/a"


def _events(spark):
    rows = [
        (1, D(2015, 8, 5), A), (2, D(2015, 8, 12), A), (3, D(2015, 8, 12), A),
        (4, D(2015, 8, 30), "http://n.example/b"), (5, D(2015, 8, 11), "http://n.example/o'neill"),
        (6, None, A), (7, D(2015, 8, 12), None),
    ]
    return spark.createDataFrame(rows, "event_id long, event_date date, url string")


def _posts(spark):
    def t(y, m, d):
        return dt.datetime(y, m, d, 9, 5)
    rows = [
        (1, t(2015, 8, 12), [A]), (2, t(2015, 8, 11), [A]), (3, t(2015, 8, 19), [A]),
        (4, t(2015, 8, 20), [A]), (5, t(2015, 8, 4), [A]), (6, t(2015, 9, 2), ["http://n.example/b"]),
        (7, t(2016, 3, 12), [A]), (8, t(2015, 8, 12), []), (9, t(2015, 8, 12), ["http://n.example/z", A]),
        (10, t(2015, 8, 12), ["http://n.example/o'neill"]), (11, t(2015, 8, 12), ["http://n.example/A"]),
        (12, None, [A]), (13, t(2015, 8, 12), [None, A]), (14, t(2015, 8, 12), None),
    ]
    return spark.createDataFrame(rows, "post_id long, posted_at timestamp, urls array<string>")


def test_calendar_matching_golden(spark):
    m = match_first_links(_posts(spark), lookback_index(_events(spark)))
    got = {r["post_id"]: r["event_id"] for r in m.collect()}
    assert got == {1: 2, 2: 1, 3: 2, 6: 4, 10: 5}


def test_day_of_month_matching_golden(spark):
    m = match_first_links_day_of_month(_posts(spark), day_of_month_index(_events(spark)))
    got = {r["post_id"]: r["event_id"] for r in m.collect()}
    assert got == {1: 2, 2: 1, 3: 2, 7: 2, 10: 5}


def test_lookback_index_equals_brute_force(spark):
    rng = random.Random(7)
    urls = [f"u{i}" for i in range(5)]
    rows = [(i, D(2015, 8, 1) + dt.timedelta(days=rng.randrange(20)), rng.choice(urls)) for i in range(200)]
    ev = spark.createDataFrame(rows, "event_id long, event_date date, url string")
    got = {(r["url"], r["day"]): r["event_id"] for r in lookback_index(ev).collect()}
    want = {}
    for u in urls:
        for k in range(30):
            day = D(2015, 8, 1) + dt.timedelta(days=k)
            cands = [(e[1], -e[0]) for e in rows if e[2] == u and day - dt.timedelta(days=7) <= e[1] <= day]
            if cands:
                want[(u, day)] = -max(cands)[1]
    assert got == want


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(60), f"url{rng.randrange(45)}") for _ in range(80)]
    pairs += [(i, f"chain{i}") for i in range(60, 80)] + [(i + 1, f"chain{i}") for i in range(60, 80)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_url = {}
    for e, u in pairs:
        by_url.setdefault(u, []).append(e)
    for es in by_url.values():
        for e in es[1:]:
            a, b = find(es[0]), find(e)
            parent[max(a, b)] = min(a, b)
    members = {}
    for e, _ in pairs:
        members.setdefault(find(e), []).append(e)
    want = {e: min(members[find(e)]) for e, _ in pairs}
    df = spark.createDataFrame(pairs, "event_id long, url string")
    got = {r["event_id"]: r["cluster_id"] for r in connected_components(df).collect()}
    assert got == want


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(11)
    items = [f"hot{i}" for i in range(5) for _ in range(400 - 60 * i)] + [f"cold{rng.randrange(3000)}" for _ in range(6000)]
    rng.shuffle(items)
    true = {}
    for x in items:
        true[x] = true.get(x, 0) + 1
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(4)
    cap = 50
    est = {r["item"]: r["count"] for r in heavy_hitters(df, cap).collect()}
    n = len(items)
    for item, c in est.items():
        assert 0 <= true[item] - c <= n / (cap + 1)
    for i in range(5):
        assert f"hot{i}" in est


def test_filter_domain_rules(spark):
    posts = spark.createDataFrame(
        [("f", 1, "https://www.news.example/a"), ("f", 2, "http://NEWS.example"), ("f", 3, "https://badnews.example/x"),
         ("f", 4, "https://other.test/y"), ("f", 5, "news.example/no-scheme"), ("f", 6, "https://sub.Listed.test:8080/")],
        "file_name string, line_no int, first_url string",
    )
    hosts = spark.createDataFrame([("news.example",), (" LISTED.test",), ("news.example",)], "host string")
    got = sorted(r["line_no"] for r in filter_domain(posts, "first_url", hosts).collect())
    assert got == [1, 2, 6]
    empty = spark.createDataFrame([], "host string")
    assert filter_domain(posts, "first_url", empty).count() == 6
