"""Row filters that need a lookup list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyhook.functions.text import link_host


def host_suffixes(host_col: str = "host") -> F.Column:
    """The host and every parent domain of it: a.b.c -> [a.b.c, b.c, c]."""
    parts = F.split(F.col(host_col), r"\.", -1)
    n = F.size(parts)
    return F.transform(
        F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(parts, i, n - i + 1), ".")
    )


def listed_hosts(hosts: DataFrame) -> DataFrame:
    """The hosts of a list as ``suffix``: trimmed, lower-cased, no blanks."""
    return hosts.select(F.lower(F.trim(F.col("host"))).alias("suffix")).where(F.col("suffix") != "").distinct()


def filter_domain(posts: DataFrame, url_col: str, hosts: DataFrame) -> DataFrame:
    """Keep rows whose link host equals a listed host or is a subdomain of
    one; listed hosts are trimmed and lower-cased. An empty list keeps all.

    The suffix test becomes an equi-join: each host is expanded to itself and
    its parent domains (a handful of rows) and semi-joined to the list, which
    Spark broadcasts while it is small.
    """
    listed = listed_hosts(hosts)
    with_host = posts.withColumn("host", link_host(url_col))
    if listed.isEmpty():
        return with_host.select("file_name", "line_no", url_col, "host")
    keys = with_host.where(F.col("host").isNotNull()).select(
        "file_name", "line_no", url_col, "host", F.explode(host_suffixes("host")).alias("suffix")
    )
    passing = keys.join(listed, "suffix", "left_semi")
    return passing.dropDuplicates(["file_name", "line_no"]).select("file_name", "line_no", url_col, "host")
