"""Mix document sources to target weights by dependent rounding.

Each source has a number of words that the mix should take from it.  Its
documents start with equal, fractional numbers of copies.  Pairs of documents
then exchange words at random until one of the two has a whole number of
copies; the other goes on to the next pair.  The source's total never changes
on the way, so it ends within one document of its target, while each document
is taken as often as its start value says on average.

Pairs are formed in small lists by hash.  What is left over from each list
meets in a next, smaller round, so the exchange is a tree over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.llm.tables import corpus_table, stored

#: Weights by place of the source, repeating.
WEIGHTS = (3, 1, 2)
#: Share of all words that the mix takes, and the most copies of a document.
SHARE, MOST_COPIES = 1.5, 2.0
#: Documents whose copies are settled in one list, on average.
LIST_SIZE = 64


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Words to take from each source: ``(source, source_size, target)``.

    ``sizes`` has one row per source with its ``source_size``.  Sources weigh
    ``weights`` in the order of their names, null last.  No target exceeds
    ``most_copies`` times its source, and what is above goes to the others by
    weight.  Sources in order of size per weight reach their limit first, so
    one running sum finds the level at which the targets add up.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(most_copies)
    full_at = F.col("limit") / F.col("weight")
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, everyone = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    table = sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("full_at", full_at)
    free = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    table = table.withColumn("level", free / weight_left)
    # The first source in this order that stays under its limit sets the level for itself and all after it.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everyone)["level"]
    return table.withColumn("common", level).select(
        "source", "source_size", F.coalesce(F.least("limit", F.col("common") * F.col("weight")), "limit").alias("target"))


def _exchange(a: Column, b: Column, seed: int) -> tuple[Column, Column]:
    """Move words between two documents until one has a whole number of copies.

    ``part`` is the fraction of one more copy.  The two possible moves are
    drawn so that both fractions stay the same on average.
    """
    up = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])
    down = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
    draw = F.pmod(F.xxhash64(F.lit(seed), a["key"], b["key"]), F.lit(1 << 40)) / float(1 << 40)
    move = F.when(draw * (up + down) < down, up).otherwise(-down)
    settle = lambda x, part: F.struct(x["key"].alias("key"), x["size"].alias("size"), F.when(part < 1e-9, 0.0).when(part > 1 - 1e-9, 1.0).otherwise(part).alias("part"))
    return settle(a, a["part"] + move / a["size"]), settle(b, b["part"] - move / b["size"])


def _settle_list(items: Column, seed: int) -> Column:
    """Fold a list of open documents: ``done`` have 0 or 1, ``open`` is the one left over, or null."""
    kind = "struct<key:bigint,size:double,part:double>"
    start = F.struct(F.lit(None).cast(kind).alias("open"), F.array().cast(f"array<{kind}>").alias("done"))

    def step(seen: Column, item: Column) -> Column:
        a, b = _exchange(seen["open"], item, seed)
        pair = F.array(a, b)
        whole = F.filter(pair, lambda x: x["part"].isin(0.0, 1.0))
        fraction = F.filter(pair, lambda x: ~x["part"].isin(0.0, 1.0))
        return F.when(seen["open"].isNull(), F.struct(item.alias("open"), seen["done"].alias("done"))).otherwise(
            F.struct(F.get(fraction, F.lit(0)).alias("open"), F.concat(seen["done"], whole).alias("done")))

    return F.aggregate(items, start, step)


def round_copies(open_docs: DataFrame, seed: int = 0) -> DataFrame:
    """Settle every fraction: ``(source, key, size, part)`` becomes ``(key, extra)`` with ``extra`` 0 or 1.

    One document per source may be left at the end; it gets the nearer number.
    """
    largest = open_docs.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    settled, level = None, 0
    while True:
        last = largest <= LIST_SIZE
        lists = F.lit(0) if last else F.pmod(F.xxhash64(F.lit(seed + level), "key"), F.lit(-(-largest // LIST_SIZE)))
        # Large documents go first, so that the many small ones after them can settle what those leave open.
        items = F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("order"), "key", "size", "part")))
        items = F.transform(items, lambda x: F.struct(x["key"].alias("key"), x["size"].alias("size"), x["part"].alias("part")))
        found = open_docs.groupBy("source", lists.alias("list")).agg(_settle_list(items, seed + level).alias("found"))
        found = stored(found, "rounding")
        done = found.select(F.explode("found.done").alias("x")).select("x.key", F.col("x.part").cast("int").alias("extra"))
        settled = done if settled is None else settled.union(done)
        open_docs = found.where("found.open is not null").select("source", "found.open.*")
        if last:
            return settled.union(open_docs.select("key", F.round("part").cast("int").alias("extra")))
        largest, level = -(-largest // LIST_SIZE), level + 1


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (its words).  Returns
    ``(doc_id, size, source_size, target, copies)``.  Documents without words
    are taken as often as the whole part of their source's rate.  Rows that
    repeat a ``doc_id`` within a source count as one document of their
    joint size.  The same input and seed give the same mix.
    """
    sizes = stored(docs.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "sizes")
    targets = stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "key", F.xxhash64("doc_id", "source")).withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate))
    open_docs = rated.where("part > 1e-9 and size > 0").select("source", "key", F.col("size").cast("double").alias("size"), "part")
    extra = round_copies(open_docs, seed)
    return rated.join(extra, "key", "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"))


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from each document."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
