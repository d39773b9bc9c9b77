"""A manifest of a dataset that proves which rows it holds.

Rows are the leaves of one hash tree per group. A tree's nodes are labelled
with the interval of leaf ranks they cover, which is all the structure there
is: a node of level ``l`` covers ``arity ** l`` ranks, so the node above any
interval is found by joining on its rank divided by that width and checking
that the one interval contains the other. What a parent's interval holds apart
from a node's own are the node's siblings. The roots of all groups are the
leaves of one more tree, whose root stands for the whole dataset.

No step handles more than ``arity`` nodes of a tree in one row, however many
rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storyhook.llm.stored import stored
from storyhook.session import run_dir

ARITY = 16
_STEPS = "array<struct<left: string, right: string>>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns' values in order, each as its length in UTF-8
    bytes, a colon and the value, or ``-`` for null."""
    as_text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in as_text)), 256)


def ranked(rows: DataFrame, tree: str, order: list[str], path: str) -> DataFrame:
    """Add ``lo``, the 0-based rank of each row in its ``tree`` by ``order``
    (nulls first), ``hi = lo + 1``, and ``size``, the number of rows of the
    tree. Rows are sorted in ranges, so a tree of any size is shared out."""
    keys = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    at = F.monotonically_increasing_id()
    dealt = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns({"_at": at, "_part": F.spark_partition_id()}), path)
    # A few rows for each range: where every tree begins in it.
    pieces = dealt.groupBy(F.col(tree).alias("_tree"), F.col("_part").alias("_piece")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_tree")
    before = F.sum("_n").over(whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    pieces = pieces.select("_tree", "_piece", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    same = F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_piece"))
    lo = F.col("_at") + F.col("_shift")
    return dealt.join(pieces, same).select(*rows.columns, lo.alias("lo"), (lo + 1).alias("hi"), "size")


def _bucket(level: int, arity: int) -> Column:
    return F.floor(F.col("lo") / F.lit(arity**level)).cast("long")


def grow(leaves: DataFrame, path: str, arity: int = ARITY) -> list[DataFrame]:
    """The nodes above ``leaves`` (``tree, lo, hi, size, digest``), one table
    per level from the lowest: the same columns and ``children``, the labels
    and digests of the nodes right below."""
    levels: list[DataFrame] = []
    below = leaves
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while arity ** len(levels) < largest:
        level = len(levels) + 1
        groups = (
            below.where(F.col("size") > arity ** (level - 1))
            .groupBy("tree", _bucket(level, arity).alias("_bucket"), "size")
            .agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
        )
        nodes = groups.select(
            "tree",
            F.col("children")[0]["lo"].alias("lo"),
            F.element_at("children", -1)["hi"].alias("hi"),
            "size",
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
            "children",
        )
        below = stored(nodes, f"{path}/level-{level}")
        levels.append(below)
    return levels


def _siblings(own_lo: Column, own_hi: Column) -> Column:
    """What a parent's ``children`` cover before and after a node."""
    digests = lambda part: F.array_join(F.transform(part, lambda c: c["digest"]), "")
    left = F.filter("children", lambda c: c["hi"] <= own_lo)
    right = F.filter("children", lambda c: c["lo"] >= own_hi)
    return F.struct(digests(left).alias("left"), digests(right).alias("right"))


def attach_steps(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, arity: int = ARITY) -> DataFrame:
    """Add ``steps`` to ``leaves``: the siblings to the left and right of each
    node on the way from the leaf to the root, lowest first. ``tops`` (``tree``
    and further columns, ``steps`` among them) says how each tree's root goes
    on, and its other columns are added as well.

    Steps are handed down level by level. Every node takes them from its
    parent, so no join has more than ``arity`` rows for one key.
    """
    carried = [c for c in tops.columns if c not in ("tree", "steps")]
    tops = tops.select(F.col("tree").alias("_tree"), *carried, "steps")
    root = lambda nodes: nodes.join(tops, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
    above = None
    for level in range(len(levels), -1, -1):
        nodes = levels[level - 1] if level else leaves
        is_root = F.col("size") <= arity**level
        found = root(nodes.where(is_root))
        if above is not None:
            parents = above.select(
                F.col("tree").alias("_tree"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), *carried, F.col("steps").alias("_steps"), "children",
                _bucket(level + 1, arity).alias("_bucket"),
            )
            inside = F.col("tree").eqNullSafe(F.col("_tree")) & (_bucket(level + 1, arity) == F.col("_bucket"))
            inside &= (F.col("lo") >= F.col("_lo")) & (F.col("hi") <= F.col("_hi"))
            own = nodes.where(~is_root).withColumnRenamed("children", "_own")
            steps = F.concat(F.array(_siblings(F.col("lo"), F.col("hi"))), F.col("_steps"))
            kept = [F.col("_own").alias(c) if c == "children" else F.col(c) for c in nodes.columns]
            found = found.unionByName(own.join(parents, inside).select(*kept, *carried, steps.alias("steps")))
        above = found
    return above


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf and its ``steps`` lead to."""
    return F.aggregate(steps, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings in order, one value for the whole proof."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def build_manifest(rows: DataFrame, group: str, order: list[str], digest: str = "digest", arity: int = ARITY) -> DataFrame:
    """Build the trees over ``rows`` and give each row what proves it.

    ``rows`` has a ``digest`` per row (see :func:`record_digest`), the column
    ``group`` whose values get a tree each, and the columns of ``order`` that
    rank a group's rows; equal rows stand next to each other, ranked by digest
    at last. Returns the columns of ``rows`` with ``subroot``, ``root`` and
    ``steps``. Null groups form a tree of their own, before all others; an
    empty input gives no rows. Columns named ``tree, lo, hi, size, subroot,
    root, steps`` or beginning with an underscore must not be among ``rows``.
    """
    path = run_dir(rows.sparkSession, "manifest")
    # Stored first, as finding the ranges reads the rows once more.
    given = stored(rows.withColumn("tree", F.col(group).cast("string")), f"{path}/rows")
    named = given if digest == "digest" else given.withColumn("digest", F.col(digest))
    leaves = ranked(named, "tree", [*order, "digest"], f"{path}/ranked")
    levels = grow(leaves, f"{path}/groups", arity)
    label = ["tree", "lo", "hi", "size", "digest"]
    roots = leaves.where("size = 1").select(*label)
    for number, nodes in enumerate(levels, 1):
        roots = roots.unionByName(nodes.where((F.col("size") <= arity**number) & (F.col("size") > arity ** (number - 1))).select(*label))

    subroots = ranked(roots.select(F.lit("").alias("all"), F.col("tree").alias("group"), "digest"), "all", ["group"], f"{path}/subroots")
    subroots = subroots.withColumnRenamed("all", "tree")
    tops = grow(subroots, f"{path}/dataset", arity)
    last = (tops[-1] if tops else subroots).select("digest").first()
    start = rows.sparkSession.range(1).select(F.lit("").alias("tree"), F.lit(last[0] if last else None).cast("string").alias("root"), F.array().cast(_STEPS).alias("steps"))
    onward = attach_steps(subroots, tops, start, arity)
    onward = stored(onward.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "steps"), f"{path}/onward")
    return attach_steps(leaves, levels, onward, arity).select(*rows.columns, "subroot", "root", "steps")
