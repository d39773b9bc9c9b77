"""Bounded-memory summaries.

``heavy_hitters`` is the Misra-Gries frequent-items summary: each partition
keeps at most ``capacity`` counters while it streams its Arrow batches, and
the per-partition summaries are merged with one small shuffle. With
``capacity = m`` every estimate undercounts by at most ``N / (m + 1)``
(``N`` the number of items), and every item more frequent than that is kept
(Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# The per-partition code below runs in Python workers; ship it with the task
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counts: dict, capacity: int) -> dict:
    """Keep the ``capacity`` largest counters, all lowered by the
    ``(capacity + 1)``-th largest count (the Misra-Gries decrement)."""
    if len(counts) <= capacity:
        return counts
    ordered = sorted(counts.values(), reverse=True)
    cut = ordered[capacity]
    return {k: v - cut for k, v in counts.items() if v > cut}


def _summarize(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for b in batches:
            for item, n in b["item"].value_counts().items():
                counts[item] = counts.get(item, 0) + int(n)
            counts = _reduce(counts, capacity)
        yield pd.DataFrame({"item": list(counts.keys()), "count": list(counts.values())})

    return run


def heavy_hitters(items: DataFrame, capacity: int) -> DataFrame:
    """Approximate counts ``(item, count)`` of the most frequent values of
    the single column ``item``; at most ``capacity`` rows come back."""
    parts = items.select(F.col("item").cast("string")).mapInPandas(
        _summarize(capacity), "item string, count long"
    )
    merged = parts.groupBy("item").agg(F.sum("count").alias("count"))
    # Final Misra-Gries reduction of the merged summaries: keep the largest
    # ``capacity`` counters, lowered by the next largest count. Only
    # ``capacity + 1`` rows reach the single-partition window.
    top = merged.orderBy(F.col("count").desc(), F.col("item").asc()).limit(capacity + 1)
    order = Window.orderBy(F.col("count").desc(), F.col("item").asc())
    ranked = top.withColumn("rank", F.row_number().over(order))
    cut = F.max(F.when(F.col("rank") == capacity + 1, F.col("count"))).over(Window.partitionBy())
    ranked = ranked.withColumn("cut", F.coalesce(cut, F.lit(0)))
    return ranked.where((F.col("rank") <= capacity) & (F.col("count") > F.col("cut"))).select(
        "item", (F.col("count") - F.col("cut")).alias("count")
    )
