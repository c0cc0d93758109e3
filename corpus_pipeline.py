"""Turn raw documents into shards of a training corpus.

Each stage is a function of ``(spark, docs, folder)`` that works on all that
the stage before it kept.  ``folder`` holds the tables ``documents``,
``labels`` and ``benchmark``.  All stages but the last return the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.decontamination import remove_contaminated
from tickwright.llm.mixing import count_words, mix_sources
from tickwright.llm.sharding import assign_shards
from tickwright.llm.similarity_join import similar_texts
from tickwright.llm.tables import broadcast_if_small, corpus_table, free_name, stored
from tickwright.llm.toxicity import score_toxicity, train_toxicity

#: Documents that score this much are more likely toxic than not.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that a model fitted on the labels takes for toxic."""
    model = train_toxicity(docs, corpus_table(spark, folder, "labels"))
    return score_toxicity(docs, model).where(F.col("score") < TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Texts that share an id are told apart, and of linked ones any one stays.
    Of rows that repeat both id and text one stays, with or without words.
    Documents without an id stay.
    """
    found = stored(similar_texts(docs).where("doc_id is not null").select("doc_id", "component_id", "text_id", "group_id"), "groups")
    key = ["doc_id", "text_id"]
    # The smallest id of a group can belong to several of its texts, each of which then has a text_id.
    tied = found.where("doc_id = component_id and text_id is not null")
    tied = tied.join(tied.groupBy("group_id").agg(F.min("text_id").alias("first")), "group_id").where("text_id <> first")
    extra = found.where("doc_id <> component_id").select(*key).union(tied.select(*key)).distinct()
    repeated = found.groupBy(*key).count().where("count > 1").select(*key)
    marks = stored(extra.withColumn("extra", F.lit(True)).union(repeated.join(extra, key, "left_anti").withColumn("extra", F.lit(False))), "marks")
    marks = broadcast_if_small(marks, marks.count())
    text = F.xxhash64("row.text")
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.col("text_id").isNull() | (text == F.col("text_id")))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    once = rows.join(marks.where("not extra"), same).withColumn("text", text).dropDuplicates(["doc_id", "text"]).select("row.*")
    return rows.join(marks, same, "left_anti").select("row.*").unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    return remove_contaminated(docs, corpus_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target shares: a document is left out, stays, or comes twice."""
    sizes = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    copies = mix_sources(sizes).where("copies > 0").select(F.col("doc_id").alias("id"), F.col("source").alias("of"), "copies")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    taken = rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("id")) & F.col("row.source").eqNullSafe(F.col("of")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in one of eight shards of nearly equal bytes."""
    return assign_shards(docs).select("row.*", F.col("shard").alias(free_name(docs, "shard")), F.col("slot").alias(free_name(docs, "slot")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
