"""Link documents whose sets of word shingles are similar, exactly.

Two documents link when the Jaccard similarity of their shingle sets reaches
the threshold.  Shingles are ranked from rare to common, so two sets that
link share at least one of their first few shingles (their prefixes).
Documents with the same prefix and set size form a group, groups that share a
prefix shingle become candidate pairs, and the members of candidate pairs are
first held against short signatures of their sets, which prove most others
too different, and then verified on their whole texts.

Large groups of near copies would make very many pairs, although a few links
already connect them.  The join therefore runs twice: first each group is
compared with one group per shared shingle, and the second time only groups
that are not connected yet are compared, each with each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.components import connected_components
from tickwright.llm.tables import broadcast_if_small, corpus_table, stored
from tickwright.llm.words import BLANK_SEPARATED, mix, shingles, slices, word_table

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
#: Counters of the sketch that tells common shingles from rare ones (four bytes each, one copy per task).
SKETCH_SIZE = 1 << 20
_SKETCH_PARTS = 64
#: Prefix shingles that one task compares, on average.
TASK_SHINGLES = 500_000
#: Bits of the smallest signature; a set of more than half as many shingles gets the next powers of two.
SIGNATURE_BITS = 512


def count_shingles(docs: DataFrame, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Count the shingles of all documents by hash, in ``SKETCH_SIZE`` counters."""
    part = SKETCH_SIZE // _SKETCH_PARTS

    def count(batches):
        counts = np.zeros(SKETCH_SIZE, np.int64)
        for batch in batches:
            for piece in slices(batch):
                h, _ = shingles(word_table(piece.column("text"), BLANK_SEPARATED), size)
                counts += np.bincount((h & np.uint64(SKETCH_SIZE - 1)).astype(np.int64), minlength=SKETCH_SIZE)
        for i, own in enumerate(counts.reshape(_SKETCH_PARTS, part)):
            if own.any():  # most counts of one task are small, so they go in as few bytes as the largest needs
                yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "n": [own.astype(np.min_scalar_type(own.max())).tobytes()]})

    def add(batches):
        total = {}
        for batch in batches:
            for i, n in zip(*(c.to_pylist() for c in batch.columns)):
                total[i] = total.get(i, 0) + np.frombuffer(n, f"u{len(n) // part}").astype(np.int64)
        for i, own in total.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "n": [own.tobytes()]})

    counted = docs.select("text").mapInArrow(count, "part int, n binary")
    counts = np.zeros((_SKETCH_PARTS, part), np.int64)
    for i, n in counted.repartition(_SKETCH_PARTS, "part").mapInArrow(add, "part int, n binary").collect():
        counts[i] = np.frombuffer(n, np.int64)
    return counts.ravel()


def commonness(counts: np.ndarray) -> np.ndarray:
    """A level from 0 (rare) to 31 for each counter: how far it stands out above the usual noise."""
    usual = np.median(counts)
    return np.minimum(31, np.ceil(np.log2(np.maximum(1, (counts - usual) / (6 * np.sqrt(usual) + 6))))).astype(np.uint8)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, wrapping at 64 bits."""
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=running[1:])
    return np.diff(running[first]).view(np.int64)


def _signature(h: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each bit; there are at least two bits for each shingle."""
    bits = max(SIGNATURE_BITS, 1 << (2 * len(h) - 1).bit_length()) if len(h) else SIGNATURE_BITS
    odd = np.bincount((h & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """Bits that differ; the longer signature is folded to the length of the shorter one."""
    one, two = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return int(np.bitwise_count(one ^ np.bitwise_xor.reduce(two.reshape(-1, len(one)), axis=0)).sum())


def _set_table(docs: DataFrame, level: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per document the size and identity of its set, and its prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(level)

    def describe(batches):
        level = shared.value
        for batch in batches:
            for piece in slices(batch):
                h, first = shingles(word_table(piece.column("text"), BLANK_SEPARATED), size)
                n = np.diff(first)
                rank = (level[(h & np.uint64(SKETCH_SIZE - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(58)) | (
                    mix(h) >> np.uint64(6))
                length = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                prefixes = []
                for a, b, p in zip(first[:-1].tolist(), first[1:].tolist(), length.tolist()):
                    own = rank[a:b]
                    own.sort()
                    prefixes.append(own[:p].tobytes())
                one, two = (_sums(mix(h ^ np.uint64(k)), first) for k in (1, 2))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": piece.column("doc_id"), "n": pa.array(n, pa.int64()), "set_a": one, "set_b": two,
                    "prefix": pa.array(prefixes, pa.binary()),
                    "signature": pa.array([_signature(h[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())], pa.binary())})

    return docs.mapInArrow(describe, "doc_id long, n long, set_a long, set_b long, prefix binary, signature binary")


def _deal(tasks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send the prefix shingles of each group to the tasks that compare them."""

    def deal(batches):
        for batch in batches:
            group, n, part = (np.asarray(batch.column(i), np.int64) for i in range(3))
            sizes = np.asarray(pa.compute.binary_length(batch.column(3)), np.int64) // 8
            token = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint64)
            owner = np.repeat(np.arange(len(group)), sizes)
            place = np.arange(len(token)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            place = np.minimum(place, 65535).astype(np.uint16)  # a lower place only weakens the filter
            task = ((token & np.uint64(0xFFFFFFFF)) % np.uint64(tasks)).astype(np.int64)
            order = np.argsort(task, kind="stable")
            # Half of each number tells the shingles of one task apart; a rare mix-up only adds a pair to verify.
            token = (token >> np.uint64(26)).astype(np.uint32)
            token, owner, place, task = token[order], owner[order], place[order], task[order]
            cuts = np.searchsorted(task, np.arange(tasks + 1))
            for t in np.flatnonzero(np.diff(cuts)):
                here = slice(cuts[t], cuts[t + 1])
                own, times = np.unique(owner[here], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "task": pa.array([t], pa.int32()), "tokens": [token[here].tobytes()], "places": [place[here].tobytes()],
                    "groups": [np.stack([group[own], n[own], part[own], times]).tobytes()]})

    return deal


def _compare(percent: int, each_with_each: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find pairs of groups that share a shingle, if their sizes and its places leave room for enough others.

    A pair that links passes at its first common shingle: the sets then
    share at most what follows that place in both.
    """

    def compare(batches):
        tokens, places, groups = [], [], []
        for batch in batches:
            for x, p, g in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                tokens.append(np.frombuffer(x, np.uint32))
                places.append(np.frombuffer(p, np.uint16))
                groups.append(np.frombuffer(g, np.int64).reshape(4, -1))
        if not tokens:
            return
        token, place, table = np.concatenate(tokens), np.concatenate(places), np.concatenate(groups, 1)
        del tokens, places, groups
        owner = np.repeat(np.arange(table.shape[1], dtype=np.int32), table[3])
        order = np.lexsort((table[0][owner], token)).astype(np.int32)
        token, owner = token[order], owner[order]
        group, part, n = table[0][owner], table[2][owner], table[1][owner].astype(np.int32)
        left = n - place[order]  # this shingle and those after it
        new = np.concatenate([[True], token[1:] != token[:-1]])
        head = np.flatnonzero(new)[np.cumsum(new) - 1]
        fits = lambda i, j: (100 + percent) * np.minimum(left[i], left[j]).astype(np.int64) >= percent * (n[i].astype(np.int64) + n[j])
        found = [np.zeros((0, 2), np.int64)]
        if each_with_each:
            mixed = np.flatnonzero(np.bincount(head, part != part[head], len(token))[head] > 0)
            step = 1
            while len(mixed := mixed[mixed + step < len(token)]):
                mixed = mixed[head[mixed + step] == head[mixed]]
                i = mixed[(part[mixed] != part[mixed + step]) & fits(mixed, mixed + step)]
                found.append(np.unique(np.stack([group[i], group[i + step]], 1), axis=0))
                step += 1
        else:
            i = np.flatnonzero(~new)
            i = i[fits(head[i], i) & (group[i] != group[head[i]])]
            found.append(np.unique(np.stack([group[head[i]], group[i]], 1), axis=0))
        found = np.unique(np.concatenate(found), axis=0)
        yield pa.RecordBatch.from_pydict({"a": pa.array(found[:, 0]), "b": pa.array(found[:, 1])})

    return compare


def _candidates(sets: DataFrame, groups: DataFrame, tasks: int, percent: int, each_with_each: bool) -> DataFrame:
    """Pairs ``(a, b)`` of group leads; ``groups`` has ``lead`` and the ``part`` it is already connected to."""
    groups = stored(groups, "groups")
    source = sets.join(broadcast_if_small(groups, groups.count()), F.col("doc_id") == F.col("lead")).select("lead", "n", "part", "prefix")
    dealt = source.mapInArrow(_deal(tasks), "task int, tokens binary, places binary, groups binary")
    return dealt.repartition(tasks, "task").mapInArrow(_compare(percent, each_with_each), "a long, b long").distinct()


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose signatures differ in so many bits that too few shingles can be common."""
    def check(batches):
        for batch in batches:
            a, b, n = (np.asarray(batch.column(i), np.int64) for i in range(3))
            apart = [differing_bits(x, y) for x, y in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())]
            most = (n - np.array(apart, np.int64)) // 2
            keep = (100 + percent) * most >= percent * n
            yield pa.RecordBatch.from_pydict({"a": a[keep], "b": b[keep]})

    one, two = (sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("signature").alias(f"signature_{x}")) for x in "ab")
    both = pairs.join(one, "a").join(two, "b").select("a", "b", F.col("n_a") + F.col("n_b"), "signature_a", "signature_b")
    return both.mapInArrow(check, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Keep the pairs whose whole sets are similar enough."""
    pairs = stored(_plausible(pairs, sets, percent), "pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ids")
    texts = docs.join(broadcast_if_small(ids, ids.count()), F.col("doc_id") == F.col("id")).select("id", "text")
    texts = stored(texts.dropDuplicates(["id"]), "texts")

    def similar(batches):
        for batch in batches:
            for piece in slices(batch, "text_b"):
                one, first = shingles(word_table(piece.column("text_a"), BLANK_SEPARATED), size)
                two, second = shingles(word_table(piece.column("text_b"), BLANK_SEPARATED), size)
                keep = []
                for i in range(len(piece)):
                    x, y = one[first[i]:first[i + 1]], two[second[i]:second[i + 1]]
                    both = np.count_nonzero(x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y)
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield pa.RecordBatch.from_arrays(piece.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long"))


def _repeated_ids(docs: DataFrame) -> DataFrame:
    """Texts whose ``doc_id`` another text has too: ``(shared_id, text_id, node)``, with an own id as ``node``."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias("shared_id"), F.xxhash64("text").alias("text_id"))
    kinds = texts.groupBy("shared_id").agg(F.min("text_id").alias("first"), F.max("text_id").alias("last")).where("first <> last")
    kinds = stored(kinds.select("shared_id"), "shared-ids")
    repeated = texts.join(broadcast_if_small(kinds, kinds.count()), "shared_id", "left_semi").distinct()
    return stored(repeated.withColumn("node", F.xxhash64("shared_id", "text_id")), "repeated-ids")


def similar_texts(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Like :func:`similar_documents`, with ``text_id`` to tell apart texts that share a ``doc_id``.

    ``text_id`` is the ``xxhash64`` of the text, or null where the ``doc_id``
    has one text only.  ``group_id`` is equal for linked texts only, also
    where unrelated texts share a ``doc_id``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    repeated = _repeated_ids(docs)
    count = repeated.count()
    if not count:
        return _linked(docs, size, percent).select("*", F.lit(None).cast("long").alias("text_id"), F.col("component_id").alias("group_id"))
    repeated = broadcast_if_small(repeated, count)
    own = docs.join(repeated, (F.col("doc_id") == F.col("shared_id")) & (F.xxhash64("text") == F.col("text_id")), "left")
    found = _linked(own.select(F.coalesce("node", "doc_id").alias("doc_id"), "text"), size, percent)
    found = found.join(repeated, F.col("doc_id") == F.col("node"), "left").select(
        F.coalesce("shared_id", "doc_id").alias("doc_id"), "n_shingles", "component_id", "text_id")
    found = stored(found, "found")
    least = found.groupBy("component_id").agg(F.min("doc_id").alias("least"))
    return found.join(least, "component_id", "left").select("doc_id", "n_shingles", F.col("least").alias("component_id"), "text_id", F.col("component_id").alias("group_id"))


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Set size and component of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A text
    of fewer than ``size`` words is one shingle.  Null and blank texts have
    no shingles and stay alone.  Returns ``(doc_id, n_shingles,
    component_id)``, where the component is the smallest ``doc_id`` that
    links reach.  Rows that repeat a ``doc_id`` with another text are
    compared by their own sets.
    """
    return similar_texts(docs, size, percent).drop("text_id", "group_id")


def _linked(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Set size and component of documents whose ids have one text each."""
    sets = stored(_set_table(docs, commonness(count_shingles(docs, size)), size, percent), "sets")
    total = sets.agg(F.sum(F.octet_length("prefix"))).first()[0] or 0
    tasks = max(1, -(-total // (8 * TASK_SHINGLES)))
    classes = stored(sets.where("n > 0").groupBy("set_a", "set_b", "n", F.xxhash64("prefix").alias("prefix_id"))
                     .agg(F.min("doc_id").alias("rep")), "classes")

    groups = classes.groupBy("prefix_id", "n").agg(F.min("rep").alias("lead"))
    inside = classes.join(groups, ["prefix_id", "n"]).where("rep <> lead").select(F.col("lead").alias("a"), F.col("rep").alias("b"))
    near = _candidates(sets, groups.select("lead", F.col("lead").alias("part")), tasks, percent, False)
    links = stored(_verified(near.union(inside), sets, docs, size, percent), "links")
    parts = connected_components(links)

    placed = classes.join(parts, F.col("rep") == F.col("node"), "left").select(
        "set_a", "set_b", "prefix_id", "n", "rep", F.coalesce("component", "rep").alias("part"))
    placed = stored(placed, "placed")
    groups = placed.groupBy("prefix_id", "n", "part").agg(F.min("rep").alias("lead"))
    member = placed.join(groups, ["prefix_id", "n", "part"]).select("lead", "rep", "part")
    far = _candidates(sets, groups.select("lead", "part"), tasks, percent, True)
    far = far.join(member.toDF("a", "rep_a", "part_a"), "a").join(member.toDF("b", "rep_b", "part_b"), "b")
    more = _verified(far.select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b")), sets, docs, size, percent)
    final = connected_components(links.union(more))

    placed = placed.join(final, F.col("rep") == F.col("node"), "left").select(
        "set_a", "set_b", "n", F.coalesce("component", "rep").alias("component"))
    return sets.select("doc_id", "set_a", "set_b", "n").join(placed, ["set_a", "set_b", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near duplicates that each document belongs to."""
    return similar_documents(corpus_table(spark, folder, "documents"))
