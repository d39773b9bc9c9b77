"""Incremental secret scanning over every version of every file.

Contents are addressed by their SHA-256. A ledger remembers which rule
versions each content was scanned with, so a run scans only contents or rule
versions it has not seen, each once, however many paths hold the content.
Findings are joined back to all paths afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has ``min_chars`` characters.
    Raise ``version`` when a rule changes: contents are then scanned again."""

    name: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


ASSIGN = SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, min_chars=6)
ACCESS = SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=20)
HEX = SecretRule("hex", r"[0-9a-f]{24,}", min_chars=24)
PRIVATE_KEY = SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY)

FINDING_COLUMNS = "blob string, rule string, start int, end int"
SCAN_COLUMNS = "blob string, scanned array<string>"


def content_address(text: Column) -> Column:
    """SHA-256 of a content; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_secrets(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Spans of secrets in ``blobs`` (``blob, content, todo``), in code points
    with an exclusive end. ``todo`` lists the keys of the rules to run.

    The text between matches and the matches alternate, so a running sum of
    their lengths gives each match's place.
    """
    empty = F.expr("array_repeat(0, 0)")

    def lengths(rule: SecretRule, parts: Column) -> Column:
        wanted = F.array_contains("todo", rule.key) & F.col("content").rlike(rule.pattern)
        return F.when(wanted, F.transform(parts, F.char_length)).otherwise(empty)

    found = F.array(
        *(
            F.struct(
                F.lit(r.key).alias("rule"),
                F.lit(r.min_chars).alias("least"),
                lengths(r, F.split("content", r.pattern, -1)).alias("gaps"),
                lengths(r, F.regexp_extract_all("content", F.lit(r.pattern), 0)).alias("whole"),
                lengths(r, F.regexp_extract_all("content", F.lit(r.pattern), r.group)).alias("secret"),
            )
            for r in rules
        )
    )
    matches = (
        blobs.select("blob", F.inline(found))
        .where(F.size("whole") > 0)
        .select("blob", "rule", "least", F.posexplode(F.arrays_zip("gaps", "whole", "secret")).alias("i", "m"))
        .select("blob", "rule", "least", "i", "m.gaps", "m.whole", "m.secret")
        .where(F.col("whole").isNotNull())  # the text after the last match
    )
    so_far = Window.partitionBy("blob", "rule").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gaps") + F.col("whole")).over(so_far)
    return (
        matches.withColumn("end", end.cast("int"))
        .where(F.col("secret") >= F.col("least"))
        .select("blob", "rule", (F.col("end") - F.col("whole")).alias("start"), "end")
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A ledger table, empty before its first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES) -> None:
    """Scan what ``versions`` (``path, content``) holds that the ledger has
    not seen, and add it to the ledger. Paths may be null, and a path may hold
    the same content more than once.

    Findings are stored before the note that a content was scanned, so a run
    that stops between the two is made good by the next one; reading drops the
    rows that both have stored.
    """
    spark = versions.sparkSession
    keys = F.array(*(F.lit(r.key) for r in rules))
    seen = _read(spark, f"{ledger}/scans", SCAN_COLUMNS).select("blob", F.explode("scanned").alias("key"))
    seen = seen.groupBy("blob").agg(F.collect_set("key").alias("seen"))
    addressed = versions.select(F.xxhash64("path").alias("place"), F.coalesce("content", F.lit("")).alias("content"), content_address(F.col("content")).alias("blob"))
    todo = F.array_except(keys, F.coalesce("seen", F.expr("array()").cast("array<string>")))
    unseen = (
        addressed.groupBy("blob")
        .agg(F.min("place").alias("place"))
        .join(seen, "blob", "left")
        .select("blob", "place", todo.alias("todo"))
        .where(F.size("todo") > 0)
    )
    # The list of what is to be done must not change while it is worked off.
    batch = f"{ledger}/todo/{_batch_name(spark)}"
    unseen.write.parquet(batch)
    unseen = spark.read.parquet(batch)
    # One row a content: a blob has one place here, and the join has already
    # brought equal places and blobs together.
    work = unseen.join(addressed, ["place", "blob"]).dropDuplicates(["place", "blob"]).select("blob", "content", "todo")
    find_secrets(work, rules).distinct().write.mode("append").parquet(f"{ledger}/findings")
    unseen.select("blob", F.col("todo").alias("scanned")).write.mode("append").parquet(f"{ledger}/scans")


def _batch_name(spark: SparkSession) -> str:
    return spark.range(1).select(F.expr("uuid()")).first()[0]


def findings(spark: SparkSession, ledger: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Spans stored for the current versions of ``rules``: ``blob, rule,
    start, end`` with the rule's plain name."""
    found = _read(spark, f"{ledger}/findings", FINDING_COLUMNS).where(F.col("rule").isin(*(r.key for r in rules)))
    return found.distinct().withColumn("rule", F.substring_index("rule", "@", 1))


def report(versions: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Every path with the secrets of its content.

    Returns ``path, blob, n_<rule>`` for each rule and ``spans``: an array of
    ``start, rule order, rule, end`` sorted by start, then by the order of
    ``rules``. Null contents count as empty and paths may repeat.
    """
    order = F.element_at(F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i)))), F.col("rule"))
    spans = F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "rule", "end")))
    by_blob = (
        findings(versions.sparkSession, ledger, rules)
        .groupBy("blob")
        .agg(spans.alias("spans"), *(F.count_if(F.col("rule") == r.name).alias(f"n_{r.name}") for r in rules))
    )
    none = F.expr("array()").cast(by_blob.schema["spans"].dataType)
    return (
        versions.select("path", content_address(F.col("content")).alias("blob"))
        .join(by_blob, "blob", "left")
        .select("path", "blob", *(F.coalesce(f"n_{r.name}", F.lit(0)).alias(f"n_{r.name}") for r in rules), F.coalesce("spans", none).alias("spans"))
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``rule:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")
