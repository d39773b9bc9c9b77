"""Reports over news and posts on a few lines made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from storyhook.plans import post_jobs, report_jobs
from storyhook.session import run_dir
from storyhook.sources.tables import LINE_SCHEMA

STRIKE, BANK = "http://n.example/port-strike", "http://n.example/bank"


def _event(event_id, day, actor, url):
    fields = [""] * 61
    fields[0], fields[1], fields[6], fields[60] = str(event_id), day, actor, url
    return "\t".join(fields)


def _mention(event_id, url):
    return "\t".join([str(event_id), "20150812090000", "20150812100000", "1", "n.example", url] + [""] * 10)


def _post(post_id, url, text):
    post = {"created_at": "Wed Aug 12 09:05:00 +0000 2015", "full_text": text, "entities": {"urls": [{"expanded_url": url}]}}
    return json.dumps(post | ({"id": post_id} if post_id else {}))


@pytest.fixture(scope="module")
def feeds(spark):
    folder = run_dir(spark, "report-tables")
    tables = {
        "event_lines": ("20150812090000-00.export.csv", [
            _event(1, "20150812", "UNION", STRIKE), _event(2, "20150810", "BANK", BANK), _event(3, "bad", "PORT", ""),
        ]),
        # Events 1 and 2 share a mention; event 9 is known from mentions only.
        "mention_lines": ("20150812100000-00.mentions.csv", [
            _mention(1, "http://m.example/x"), _mention(2, "http://m.example/x"), _mention(9, "http://m.example/y"),
        ]),
        "post_lines": ("posts-2015081209-00.jsonl", [
            _post(7, BANK, "STRIKE at the port!"), _post(7, BANK, "STRIKE at the port!"), _post(None, BANK, "ports strike"),
            _post(8, STRIKE, "nothing"), _post(9, "http://other.example", "port strike"),
        ]),
    }
    for name, (file_name, lines) in tables.items():
        rows = [(file_name, n, line) for n, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_search_finds_whole_words_in_news_and_posts(spark, feeds):
    def found(text):
        return {r["event_id"]: (r["in_news"], r["n_posts"]) for r in report_jobs.search_platforms(spark, feeds, text).collect()}

    assert found("port strike") == found("Strike, PORT port") == {1: (True, 0), 2: (False, 2)}
    assert found("port") == {1: (True, 0), 2: (False, 2), 3: (True, 0)}
    assert found("?!") == {}


def test_story_sizes_count_posts_once(spark, feeds):
    got = {r["cluster_id"]: tuple(r)[1:] for r in report_jobs.story_sizes(spark, feeds).select(
        "cluster_id", "n_events", "first_event_date", "last_event_date", "n_posts").collect()}
    assert got == {
        1: (2, dt.date(2015, 8, 10), dt.date(2015, 8, 12), 3), 3: (1, None, None, 0), 9: (1, None, None, 0),
    }


def test_enriched_posts_hold_post_then_catalog_columns(spark, feeds):
    out = run_dir(spark, "enriched-test")
    assert post_jobs.match_posts(spark, feeds, out).count() == 4
    stored = spark.read.parquet(out)
    assert stored.columns == [
        "file_name", "line_no", "post_id", "posted_at", "urls", "text", "first_url", "event_id", "event_date", "event_day",
        "keywords", "url", "n_mentions", "n_sources", "n_articles", "n_reports", "coverage_minutes", "coverage_legacy",
        "source_names", "mention_urls",
    ]
    assert {tuple(r["mention_urls"]) for r in stored.collect()} == {("http://m.example/x",)}
