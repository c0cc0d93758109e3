"""Pack documents into shards of nearly equal bytes; equal texts stay together.

Groups of equal texts are packed best-fit-decreasing: the largest first, each
into the fullest shard that still has room.  Groups of one size are all alike
to the packing, so it needs only the sizes and how many groups have each.
Sizes are rounded up to 16 binary digits, which changes none below 64 KiB and
leaves at most 32,768 sizes for each doubling, however many groups there are.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.llm.tables import broadcast_if_small, corpus_table, stored

#: Binary digits to which group sizes are rounded up.
SIZE_DIGITS = 16
#: A group with more than this share of all rows is hot; there can be no more of them than its inverse.
HOT_SHARE = 1 / 2048
#: Rows of a shard that get their slots in one task, at most on average.
SLOT_ROWS = 200_000


@dataclass
class _Bin:
    """A shard's free space in a balanced search tree (a treap)."""

    key: tuple[int, int]  # free bytes, shard
    rank: float
    left: _Bin | None = None
    right: _Bin | None = None


def _split(node: _Bin | None, key: tuple[int, int]) -> tuple[_Bin | None, _Bin | None]:
    """Bins below ``key``, and the rest."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = _split(node.right, key)
        return node, rest
    rest, node.left = _split(node.left, key)
    return rest, node


def _merge(a: _Bin | None, b: _Bin | None) -> _Bin | None:
    if a is None or b is None:
        return a or b
    if a.rank > b.rank:
        a.right = _merge(a.right, b)
        return a
    b.left = _merge(a, b.left)
    return b


def best_fit_decreasing(classes: list[tuple[int, int]], capacity: int) -> tuple[list[tuple[int, int, int, int]], int]:
    """Pack ``(size, groups)`` classes into shards of ``capacity`` bytes.

    Returns runs ``(size, first, end, shard)``, where the groups of a size are
    numbered from 0, and the number of shards.  Groups go in by falling size,
    each into the shard whose free space fits most tightly; a new shard opens
    only when none has room.  A shard that was the tightest for a group stays
    so for the next of that size, until it has no more room, so they go in
    together.  A group above the capacity gets a shard of its own.
    """
    dice, root, runs, shards = random.Random(0), None, [], 0
    for size, groups in sorted(classes, reverse=True):
        first = 0
        while first < groups:
            below, fitting = _split(root, (size, -1))
            if fitting is None:
                free, shard = capacity, shards
                shards += 1
            else:
                tightest = fitting
                while tightest.left:
                    tightest = tightest.left
                free, shard = tightest.key
                _, fitting = _split(fitting, (free, shard + 1))
            end = min(groups, first + max(1, free // size))
            runs.append((size, first, end, shard))
            left = _Bin((free - size * (end - first), shard), dice.random())
            low, high = _split(_merge(below, fitting), left.key)
            root, first = _merge(_merge(low, left), high), end
    return runs, shards


def pack_into(classes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Runs that fill ``shards`` shards, with their capacity lowered as far as best-fit-decreasing can follow.

    The search ends within a two-thousandth of the mean shard.
    """
    total, largest = sum(s * n for s, n in classes), max((s for s, _ in classes), default=1)
    low, high = max(-(-total // shards), largest), largest + -(-total // shards)
    best = best_fit_decreasing(classes, high)[0]
    while high - low > total // (2000 * shards):
        middle = (low + high) // 2
        runs, used = best_fit_decreasing(classes, middle)
        if used <= shards:
            best, high = runs, middle
        else:
            low = middle + 1
    return best


def _size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(docs: DataFrame, shards: int = 8, carry: list[str] | None = None) -> DataFrame:
    """Add a shard and a slot to every document row.

    Returns ``row`` (the columns named in ``carry``, or all, in a struct),
    ``size`` (bytes of the text plus one), ``shard`` from 0 and ``slot``,
    which runs from 0 without gaps within each shard.  ``carry`` must hold
    ``doc_id``.  Rows with equal texts, null among them, share a
    shard.  Repeated rows each get a slot.  An empty table gives no rows.
    """
    missing, body = F.col("text").isNull(), F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.struct(*(carry or docs.columns)).alias("row"), _size(F.col("text")).alias("size"),
        F.xxhash64(missing, body).alias("group_a"), F.xxhash64(F.lit(1), missing, body).alias("group_b"))
    groups = rows.groupBy("group_a", "group_b").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    unit = F.pow(F.lit(2), F.greatest(F.length(F.bin("bytes")) - SIZE_DIGITS, F.lit(0))).cast("long")
    groups = stored(groups.withColumn("bytes", F.ceil(F.col("bytes") / unit) * unit), "groups")
    classes = groups.groupBy("bytes").agg(F.count("*"), F.sum("rows")).collect()
    count = sum(c[2] for c in classes)
    runs = pack_into([(c[0], c[1]) for c in classes], shards)
    runs = broadcast_if_small(docs.sparkSession.createDataFrame(runs, "bytes long, first long, end long, shard int"), len(runs))

    numbered = _numbered(groups, ["bytes"], ["group_a", "group_b"], max(1, sum(c[1] for c in classes) // SLOT_ROWS), "number")
    placed = numbered.join(runs, "bytes").where("first <= number and number < end").select("group_a", "group_b", "rows", "shard")
    placed = stored(placed, "placed")
    hot = placed.where(F.col("rows") > count * HOT_SHARE).select("group_a", "group_b", F.col("shard").alias("hot"))
    # Rows of hot groups know their shard before the shuffle, so they may go anywhere in it.
    dealt = rows.join(F.broadcast(hot), ["group_a", "group_b"], "left").withColumn(
        "group_a", F.when(F.col("hot").isNull(), F.col("group_a")).otherwise(F.xxhash64("row.doc_id")))
    dealt = dealt.join(placed.drop("rows"), ["group_a", "group_b"], "left").select("row", "size", F.coalesce("hot", "shard").alias("shard"))
    return _numbered(dealt, ["shard"], ["row.doc_id"], max(1, count // SLOT_ROWS), "slot")


def _numbered(rows: DataFrame, within: list[str], order: list[str], pieces: int, name: str) -> DataFrame:
    """Number the rows of each value of ``within`` from 0: count by piece, then number within each piece."""
    rows = rows.withColumn("piece", F.pmod(F.xxhash64(*order), F.lit(pieces)))
    counts = rows.groupBy(*within, "piece").agg(F.count("*").alias("n"))
    before = Window.partitionBy(*within).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*within, "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*within, "piece").orderBy(*order)
    return rows.withColumn("place", F.row_number().over(inside) - 1).join(starts, [*within, "piece"]).withColumn(
        name, F.col("start") + F.col("place")).drop("piece", "place", "start")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes: where each document goes."""
    docs = corpus_table(spark, folder, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(docs, carry=["doc_id", "text_crc32"]).select(
        "row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
