"""Drop lines that many documents share, keeping each in one of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.tables import ascii_lower, corpus_table

#: A line must have this many code points, and be found in this many documents, to be dropped.
MIN_CHARS = 40
MIN_DOCUMENTS = 5
_BLANKS = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Places of the lines to drop: ``(line_doc, line_text, n_dropped, drop)``.

    ``drop`` holds one boolean per line, up to the last line to drop.

    ``line_text`` is a hash of the text, as rows with one ``doc_id`` may have
    different texts.  Only two hashes of each long line are shuffled, first counted per
    document, so a line found everywhere reaches its task as one row per
    document at most.
    """
    line = F.col("line")
    cut = F.transform(_lines(F.col("text")), lambda x: F.trim(x, F.lit(_BLANKS)))
    texts = docs.select(F.col("doc_id").alias("line_doc"), F.xxhash64("text").alias("line_text"), cut.alias("cut"))
    lines = texts.select("line_doc", "line_text", F.posexplode("cut").alias("place", "line"))
    key = ascii_lower(line)
    lines = lines.where(F.length(line) >= min_chars).select("line_doc", F.struct("line_text", "place").alias("place"), F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))
    per_document = lines.groupBy("a", "b", "line_doc").agg(F.collect_list("place").alias("places"))
    shared = (per_document.groupBy("a", "b").agg(F.count("line_doc").alias("documents"), F.max("line_doc").alias("keeper"))
              .where(F.col("documents") >= min_documents).drop("documents"))
    dropped = per_document.join(shared, ["a", "b"]).where("line_doc <> keeper")
    dropped = dropped.select("line_doc", F.explode("places").alias("at")).select("line_doc", "at.line_text", "at.place")
    places = dropped.groupBy("line_doc", "line_text").agg(F.array_sort(F.collect_set("place")).alias("places"))
    stay = lambda place, i: place - F.when(i > 0, F.get("places", i - 1)).otherwise(-1) - 1
    drop = F.transform("places", lambda place, i: F.concat(F.array_repeat(F.lit(False), stay(place, i)), F.array(F.lit(True))))
    return places.select("line_doc", "line_text", F.size("places").cast("long").alias("n_dropped"), F.flatten(drop).alias("drop"))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Documents without the long lines that ``min_documents`` or more of them share.

    Lines are compared without white space at their ends and without the
    case of A-Z.  The document with the largest ``doc_id`` keeps the line,
    every time it has it.  Returns ``row`` (all columns of the document in a
    struct), ``kept`` (the text without the dropped lines), ``n_lines`` and
    ``n_dropped``.  A null or empty text is one empty line.  Rows that share
    a ``doc_id`` count as one document, but each text loses its own lines; a null ``doc_id`` is never counted
    and loses no line.
    """
    drop = shared_lines(docs, min_chars, min_documents)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    found = rows.join(drop, (F.col("row.doc_id") == F.col("line_doc")) & (F.xxhash64("row.text") == F.col("line_text")), "left")
    lines = _lines(F.col("row.text"))
    kept = F.when(F.col("drop").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(
        F.array_join(F.filter(lines, lambda _, i: ~F.coalesce(F.get("drop", i), F.lit(False))), "\n"))
    return found.select("row", kept.alias("kept"), F.size(lines).cast("long").alias("n_lines"),
                        F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what it keeps."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
