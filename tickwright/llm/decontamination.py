"""Find and remove documents that repeat passages of a benchmark.

Every slice of documents gets a suffix array over its words, and every
suffix of the benchmark items is looked up in it by binary search.  A
passage counts once ``window`` consecutive words agree; an item with fewer
words must occur whole.  The search runs where the documents are read, so
no document is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.llm.tables import corpus_table
from tickwright.llm.words import ALPHANUMERIC, slices, word_table

#: Consecutive words that make a passage.
WINDOW = 10
#: Benchmark text sent to the executors at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 16_000_000

_MATCHES = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("item_id", T.StringType()),
]))
_ARROW_MATCH = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("item_id", pa.string())])
_FILTER_BITS = 20


@dataclass
class BenchmarkSuffixes:
    """The windows of a block of benchmark items, ready to be looked up."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place plus one
    low: np.ndarray         # search keys: each window's first possible ...
    high: np.ndarray        # ... and last possible continuation
    length: np.ndarray
    items: np.ndarray       # item of each (window, item) pair, ordered by window
    first: np.ndarray       # window i has the items first[i] to first[i + 1]
    item_ids: list[str]
    window: int
    known: np.ndarray       # a bit for each possible word hash
    opening: np.ndarray     # a bit for each possible first few words of a window
    opening_words: int


def _keys(numbers: np.ndarray, filler: int) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows; 0 stands for "past the end"."""
    rows = np.where(numbers == 0, filler, numbers).astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * rows.shape[1]}").ravel()


def _opening(numbers: np.ndarray, words: int) -> np.ndarray:
    h = np.zeros(len(numbers), np.uint64)
    for k in range(words):
        h = h * np.uint64(0x9E3779B97F4A7C15) + numbers[:, k].astype(np.uint64)
    return (h * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _FILTER_BITS)


def benchmark_suffixes(rows: list, window: int = WINDOW) -> BenchmarkSuffixes:
    """Index ``(item_id, text)`` rows; items without words have no windows."""
    words = word_table(pa.array([r[1] for r in rows], pa.string()), ALPHANUMERIC)
    vocabulary = np.unique(words.hashes)
    number = np.searchsorted(vocabulary, words.hashes) + 1
    ids = sorted({"" if r[0] is None else str(r[0]) for r in rows})
    table, length, owner = [], [], []
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        item = ids.index("" if rows[i][0] is None else str(rows[i][0]))
        for s in range(a, max(a + 1, b - window + 1) if b > a else a):
            cut = number[s:min(s + window, b)]
            table.append(np.pad(cut, (0, window - len(cut))))
            length.append(len(cut))
            owner.append(item)
    table = np.array(table, np.int64).reshape(-1, window)
    length, owner = np.array(length, np.int64), np.array(owner, np.int64)
    distinct, which = np.unique(table, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), owner], 1), axis=0) if len(owner) else np.zeros((0, 2), np.int64)
    size = (distinct > 0).sum(1)
    few = int(min(4, size.min())) if len(size) else 1
    known = np.zeros(1 << _FILTER_BITS, bool)
    known[vocabulary >> np.uint64(64 - _FILTER_BITS)] = True
    opening = np.zeros(1 << _FILTER_BITS, bool)
    opening[_opening(distinct, few)] = True
    return BenchmarkSuffixes(vocabulary, _keys(distinct, 0), _keys(distinct, 0xFFFFFFFF), size, pairs[:, 1],
                             np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), ids, window, known, opening, few)


def _training_suffixes(hashes: np.ndarray, first: np.ndarray, bench: BenchmarkSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of the documents' words: sorted keys and the places they begin at.

    Only suffixes that open like some benchmark window are kept; no other can match.
    """
    number = np.zeros(len(hashes) + bench.window, np.int64)
    maybe = np.flatnonzero(bench.known[hashes >> np.uint64(64 - _FILTER_BITS)])
    at = np.minimum(np.searchsorted(bench.vocabulary, hashes[maybe]), max(len(bench.vocabulary) - 1, 0))
    same = bench.vocabulary[at] == hashes[maybe] if len(maybe) else np.zeros(0, bool)
    number[maybe[same]] = at[same] + 1
    place = np.flatnonzero(number)
    for k in range(1, bench.opening_words):
        place = place[number[place + k] > 0]
    few = number[place[:, None] + np.arange(bench.opening_words)]
    place = place[bench.opening[_opening(few, bench.opening_words)]] if len(place) else place
    end = first[np.searchsorted(first, place, "right")] if len(place) else place
    ahead = place[:, None] + np.arange(bench.window)
    keys = _keys(np.where(ahead < end[:, None], number[ahead], 0), 0)
    order = np.argsort(keys, kind="stable")
    return keys[order], place[order]


def find_matches(texts: pa.Array, bench: BenchmarkSuffixes) -> tuple[np.ndarray, pa.ListArray]:
    """Word counts, and per text the longest verbatim matches with each item (in words from the text's start)."""
    words = word_table(texts, ALPHANUMERIC)
    keys, place = _training_suffixes(words.hashes, words.first, bench)
    lo, hi = np.searchsorted(keys, bench.low, "left"), np.searchsorted(keys, bench.high, "right")
    found = np.flatnonzero(hi > lo)
    spans = [(np.repeat(item, hi[w] - lo[w]), place[lo[w]:hi[w]], np.full(hi[w] - lo[w], bench.length[w]))
             for w in found for item in bench.items[bench.first[w]:bench.first[w + 1]]]
    item, start, length = (np.concatenate(x) for x in zip(*spans)) if spans else [np.zeros(0, np.int64)] * 3
    doc = np.searchsorted(words.first, start, "right") - 1
    order = np.lexsort((start, item, doc))
    item, start, length, doc = item[order], start[order], length[order], doc[order]
    end = start + length
    new = np.ones(len(item), bool)  # windows of one item that touch or overlap make one match
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > start[:-1] + 1)
    heads = np.flatnonzero(new)
    last = np.maximum.reduceat(end, heads) if len(heads) else end
    matches = pa.StructArray.from_arrays(
        [pa.array(start[heads] - words.first[doc[heads]], pa.int64()), pa.array(last - start[heads], pa.int64()),
         pa.array(np.array(bench.item_ids, object)[item[heads]] if len(heads) else [], pa.string())], fields=list(_ARROW_MATCH))
    offsets = np.searchsorted(doc[heads], np.arange(len(texts) + 1))
    return words.counts, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matches)


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list]:
    """The benchmark in blocks of bounded size; there is always at least one."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, -(-size // BLOCK_BYTES))
    part = F.pmod(F.xxhash64(F.col(item_id).cast("string"), F.col(text)), F.lit(n))
    for k in range(n):
        yield benchmark.where(part == k).select(item_id, text).collect()


def match_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Search whole documents for every passage of the benchmark.

    Returns one row per document row: ``row`` (all its columns, in a struct,
    so that no name can clash), ``n_words`` and ``matches``, an array of
    ``(start, length, item_id)``.  Null and empty texts have no words.
    Repeated documents are searched each on their own; repeated items count
    as one item.  An item without an id is reported as the empty id.
    """
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    columns = []
    for rows in _blocks(benchmark, item_id, item_text):
        bench, column = benchmark_suffixes(rows, window), f"matches_{len(columns)}"

        def search(batches, bench=bench):
            for batch in batches:
                held = pa.RecordBatch.from_arrays([*batch.columns, batch.column(0).field(text)], [*batch.schema.names, "text"])
                for piece in slices(held):
                    counts, matches = find_matches(piece.column("text"), bench)
                    kept = piece.columns[:-1] if len(piece.columns) > 2 else [piece.column(0), pa.array(counts, pa.int64())]
                    yield pa.RecordBatch.from_arrays([*kept, matches], names=[str(i) for i in range(len(kept) + 1)])

        schema = T.StructType(found.schema.fields if columns else [*found.schema.fields, T.StructField("n_words", T.LongType())])
        found = found.mapInArrow(search, T.StructType([*schema.fields, T.StructField(column, _MATCHES)]))
        columns.append(column)
    return found.select("row", "n_words", F.array_sort(F.concat(*columns)).alias("matches"))


def words_hit(matches: Column) -> Column:
    """Number of words inside any match; ``matches`` is in order of its starts."""
    start = F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("hit"))
    return F.aggregate(matches, start, lambda seen, m: F.struct(
        F.greatest(seen["until"], m["start"] + m["length"]).alias("until"),
        (seen["hit"] + F.greatest(F.lit(0).cast("long"), m["start"] + m["length"] - F.greatest(seen["until"], m["start"]))).alias("hit"),
    ), lambda seen: seen["hit"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, all columns as they were, that hold no passage of the benchmark."""
    return match_benchmark(docs, benchmark, window=window).where(F.size("matches") == 0).select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat benchmark passages, how many of their words, and of how many items."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    found = match_benchmark(docs, corpus_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        words_hit(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )
