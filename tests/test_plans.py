"""What jobs shuffle: only the columns they need."""

from __future__ import annotations

import re

import pytest

from storyhook.plans import catalog_jobs, post_jobs


@pytest.mark.parametrize(
    ("job", "unneeded"),
    [
        (post_jobs.top_linked_urls, ["full_text", "created_at"]),
        (post_jobs.expand_urls, ["full_text", "created_at"]),
        (post_jobs.primary_url, ["full_text", "created_at"]),
        (post_jobs.event_attention, ["full_text"]),
        (catalog_jobs.event_day, ["url", "actor1", "n_mentions"]),
        (catalog_jobs.coverage_label, ["source_name", "mention_url", "url"]),
        (catalog_jobs.orphan_mentions, ["mention_url", "url"]),
    ],
)
def test_only_needed_columns_are_grouped(spark, sf001, job, unneeded):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan)
    assert keys and not [k for k in keys for name in unneeded if re.search(rf"\b{name}#", k)]
