"""Relate the tokens of two tokenizers that cut the same texts differently.

Both tokenizers cover the bytes of a text, so each gives an incidence matrix of
tokens by bytes.  The product of the one with the transpose of the other holds
a number for every pair of tokens that overlap: the bytes they share.  Where
tokens of both end at the same byte, the text falls into groups, and products
of the incidence matrices of tokens and groups pair the tokens of each group.

The matrices are compressed sparse rows (CSR), built and multiplied here with
Gustavson's row by row method.  How many documents hold a pair of token ids is
counted over the whole corpus, which gives a dictionary from one vocabulary to
the other.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.tables import corpus_table, stored
from tickwright.llm.words import slices

#: How byte-level tokenizers of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Matrices are built for about this many bytes of text at a time.
BLOCK_BYTES = 1_000_000
#: A task sends its pair counts on when it has this many.
TASK_PAIRS = 2_000_000
#: Pair counts that are sent to all executors at once (16 bytes each).  More take several passes over the links.
PAIRS_AT_ONCE = 4_000_000


@dataclass
class Csr:
    """A sparse matrix: row ``i`` has ``values`` in the columns ``columns[first[i]:first[i + 1]]``, in order."""

    first: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_rows(cls, first: np.ndarray, columns: np.ndarray, width: int) -> Csr:
        return cls(first, columns, np.ones(len(columns), np.int64), width)

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def __matmul__(self, other: Csr) -> Csr:
        """Each entry of a row brings in the row of ``other`` that its column names; equal columns add up."""
        size = np.diff(other.first)[self.columns]
        entry = np.arange(size.sum()) + np.repeat(other.first[self.columns] - np.cumsum(size) + size, size)
        place = np.repeat(self.rows, size) * other.width + other.columns[entry]
        value = np.repeat(self.values, size) * other.values[entry]
        if (place[1:] < place[:-1]).any():
            order = np.argsort(place, kind="stable")
            place, value = place[order], value[order]
        new = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])[:len(place)])
        row, column = np.divmod(place[new], other.width)
        return Csr(np.searchsorted(row, np.arange(len(self.first))), column, np.add.reduceat(value, new) if len(new) else value, other.width)


class Vocabulary:
    """The bytes of each token id, and how to encode texts."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.size = encode, len(tokens)
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.first, self.bytes = np.cumsum(self.length) - self.length, np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the tokens one after the other."""
        size = self.length[ids]
        return self.bytes[np.arange(size.sum()) + np.repeat(self.first[ids] - np.cumsum(size) + size, size)]


@lru_cache(maxsize=2)
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE tokenizer file; a space is put before each text, and special tokens are plain text."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # The vocabulary spells bytes as characters: printable ones as themselves, the others from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spelled = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    ranks = {bytes(spelled[c] for c in token): i for token, i in model["vocab"].items()}
    merged = ("".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"])
    if sorted(ranks.values()) != list(range(len(ranks))) or any(model["vocab"][t] != 256 + i for i, t in enumerate(merged)):
        raise ValueError(f"{path}: token ids do not follow the order of the merges")
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], sorted(ranks, key=ranks.get))


@lru_cache(maxsize=2)
def pieces(path: str) -> Vocabulary:
    """A sentence-piece tokenizer file, which puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    spell = lambda i, piece: bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), [spell(i, model.id_to_piece(i)) for i in range(model.vocab_size())])


@dataclass
class Alignment:
    """Tokens of some texts by both tokenizers; ``text_a`` and ``text_b`` tell where each text's tokens begin.

    ``group_a`` and ``group_b`` tell where the tokens of each group begin.
    """

    a: np.ndarray
    b: np.ndarray
    text_a: np.ndarray
    text_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    end_a: np.ndarray
    end_b: np.ndarray

    def overlaps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of tokens that share bytes, as places in ``a`` and ``b``, and the number of bytes."""
        cut = np.append(0, self.end_a)[self.group_a]  # where groups begin, and the end
        g = 0
        while g < len(cut) - 1:
            until = max(g + 1, int(np.searchsorted(cut, cut[g] + BLOCK_BYTES, side="right")) - 1)
            a, b = slice(self.group_a[g], self.group_a[until]), slice(self.group_b[g], self.group_b[until])
            size = int(cut[until] - cut[g])
            tokens_by_bytes = Csr.of_rows(np.append(0, self.end_a[a] - cut[g]), np.arange(size), size)
            owner = np.repeat(np.arange(b.stop - b.start), np.diff(self.end_b[b], prepend=cut[g]))
            bytes_by_tokens = Csr.of_rows(np.arange(size + 1), owner, b.stop - b.start)
            shared = tokens_by_bytes @ bytes_by_tokens
            yield shared.rows + a.start, shared.columns + b.start, shared.values
            g = until

    def group_mates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places in ``a`` and ``b`` with tokens of one group, each pair of ids once a group."""
        groups = len(self.group_a) - 1
        sides = []
        for ids, first in ((self.a, self.group_a), (self.b, self.group_b)):
            group = np.repeat(np.arange(groups), np.diff(first))
            one = np.sort(np.unique(group * (int(ids.max(initial=0)) + 1) + ids, return_index=True)[1])
            sides.append((one, group[one]))
        (one, of_one), (two, of_two) = sides
        size = np.searchsorted(of_two, np.arange(groups + 1))
        mates = np.cumsum(np.diff(size)[of_one])
        row = 0
        while row < len(one):  # some rows at a time, since a group can be long
            until = max(row + 1, int(np.searchsorted(mates, (mates[row - 1] if row else 0) + BLOCK_BYTES, side="right")))
            tokens_by_groups = Csr.of_rows(np.arange(until - row + 1), of_one[row:until], groups)
            pairs = tokens_by_groups @ Csr.of_rows(size, np.arange(len(two)), max(1, len(two)))
            yield one[row:until][pairs.rows], two[pairs.columns]
            row = until


def _joined(lists: list) -> tuple[np.ndarray, np.ndarray]:
    first = np.cumsum([0, *map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), np.int64, first[-1]), first


def align(texts: list[str | None], one: Vocabulary, two: Vocabulary) -> tuple[np.ndarray, Alignment]:
    """Tokens of the texts that both vocabularies spell exactly, and which texts these are."""
    used = np.array([i for i, t in enumerate(texts) if t], np.int64)
    sides = [(v, v.encode([texts[i] for i in used])) for v in (one, two)]
    plain = [b" " + texts[i].encode() for i in used]
    exact = np.ones(len(used), bool)
    for vocabulary, lists in sides:
        ids, first = _joined(lists)
        end = np.append(0, np.cumsum(vocabulary.length[ids]))[first]
        exact &= np.diff(end) == np.array([len(p) for p in plain], np.int64)
        if exact.all():
            wrong = np.flatnonzero(vocabulary.spell(ids) != np.frombuffer(b"".join(plain), np.uint8))
            exact[np.searchsorted(end, wrong, side="right") - 1] = False
        else:
            spelled = vocabulary.spell(ids).tobytes()
            exact &= np.array([spelled[x:y] == p for x, y, p in zip(end.tolist(), end[1:].tolist(), plain)], bool)
    (a, text_a), (b, text_b) = (_joined([ids for ids, right in zip(lists, exact) if right]) for _, lists in sides)
    end_a, end_b = np.cumsum(one.length[a]), np.cumsum(two.length[b])
    last_b = np.searchsorted(end_b, end_a)
    last_a = np.flatnonzero(end_b[last_b] == end_a) if len(b) else last_b
    return used[exact], Alignment(a, b, text_a, text_b, np.append(0, last_a + 1), np.append(0, last_b[last_a] + 1), end_a, end_b)


class _Writer:
    """Groups as text: ids within one side by commas, then a bar, the other side, and a semicolon."""

    def __init__(self, one: Vocabulary, two: Vocabulary):
        self.size = max(one.size, two.size)
        self.pieces = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(self.size)]

    def digests(self, x: Alignment) -> list[str]:
        mark_a, mark_b = np.zeros(len(x.a), np.int64), np.zeros(len(x.b), np.int64)
        mark_a[x.group_a[1:] - 1], mark_b[x.group_b[1:] - 1] = 1, 2
        order = np.empty(len(x.a) + len(x.b), np.int64)
        order[np.arange(len(x.a)) + np.repeat(x.group_b[:-1], np.diff(x.group_a))] = x.a + self.size * mark_a
        order[np.arange(len(x.b)) + np.repeat(x.group_a[1:], np.diff(x.group_b))] = x.b + self.size * mark_b
        first = (x.text_a + x.text_b).tolist()
        return [hashlib.sha256(b"".join(map(self.pieces.__getitem__, order[i:j].tolist()))[:-1]).hexdigest() for i, j in zip(first, first[1:])]


_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared_groups long, groups_sha256 string, links binary")


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Align the tokens of every text; other columns than ``doc_id`` and ``text`` are ignored.

    Both paths name files that every executor has.  Per row: the tokens on
    each side, the groups and their digest, ``n_links`` pairs of tokens that
    overlap, ``n_shared_groups`` pairs that share a group, and the overlapping
    ids as ``links``: sorted integers ``a * (ids of the second tokenizer) +
    b``, eight bytes each if four are too few.  Null and empty texts, and
    texts that a tokenizer changes, have no tokens: zeros and empty values.
    """
    def describe(batches):
        one, two = byte_level(byte_tokenizer), pieces(piece_tokenizer)
        writer, number = _Writer(one, two), np.min_scalar_type(max(one.size * two.size, 1 << 16))
        for batch in batches:
            for piece in slices(batch, size=BLOCK_BYTES):
                found, x = align(piece.column("text").to_pylist(), one, two)
                keys, of_key = [], []
                for a, b, _ in x.overlaps():
                    keys.append((x.a[a] * two.size + x.b[b]).astype(number))
                    of_key.append(np.searchsorted(x.text_a, a, side="right") - 1)
                key, text = (np.concatenate(v) if v else np.zeros(0, np.int64) for v in (keys, of_key))
                links = np.searchsorted(text, np.arange(len(found) + 1))
                groups = np.searchsorted(x.group_a, x.text_a)
                mates = np.append(0, np.cumsum(np.diff(x.group_a) * np.diff(x.group_b)))[groups]
                numbers = np.zeros((5, len(piece)), np.int64)
                numbers[:, found] = [np.diff(v) for v in (x.text_a, x.text_b, groups, links, mates)]
                digest, packed = [""] * len(piece), [b""] * len(piece)
                for i, sha, start, end in zip(found.tolist(), writer.digests(x), links.tolist(), links[1:].tolist()):
                    digest[i], packed[i] = sha, np.sort(key[start:end]).tobytes()
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *map(pa.array, numbers), pa.array(digest, pa.string()), pa.array(packed, pa.binary())],
                                                 [c.split()[0] for c in _ALIGNED.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(describe, _ALIGNED)


def _add(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    return key[new], np.add.reduceat(count, new) if len(new) else count


def _count(links: DataFrame, ids_a: int, ids_b: int) -> DataFrame:
    """How many rows of packed ``links`` hold each pair: ``(a, b, n_documents)``."""
    number = np.min_scalar_type(max(ids_a * ids_b, 1 << 16))

    def count(batches):
        keys, counts, held = [], [], 0

        def summed():
            key, n = _add(keys, counts)
            a, b = np.divmod(key.astype(np.int64), ids_b)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "n"])

        for batch in batches:
            for packed in batch.column(0).to_pylist():
                key = np.frombuffer(packed, number)
                key = key[np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]]
                keys.append(key)
                counts.append(np.ones(len(key), np.int64))
                held += len(key)
                if held > TASK_PAIRS:
                    key, n = _add(keys, counts)
                    keys, counts, held = [key], [n], len(key)
                    if held > TASK_PAIRS / 2:
                        yield summed()
                        keys, counts, held = [], [], 0
        if keys:
            yield summed()

    return links.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n_documents"))


def token_dictionary(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, by_group: bool = False) -> DataFrame:
    """How many documents link each pair of ids: ``(a, b, n_documents)``.

    Tokens are linked where they overlap or, with ``by_group``, where they
    belong to one group.
    """
    ids_a, ids_b = byte_level(byte_tokenizer).size, pieces(piece_tokenizer).size
    if not by_group:
        return _count(align_documents(docs, byte_tokenizer, piece_tokenizer).select("links"), ids_a, ids_b)
    number = np.min_scalar_type(max(ids_a * ids_b, 1 << 16))

    def pair(batches):
        one, two = byte_level(byte_tokenizer), pieces(piece_tokenizer)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                _, x = align([text], one, two)
                keys = [np.unique(x.a[a] * two.size + x.b[b]) for a, b in x.group_mates()]
                yield pa.RecordBatch.from_pydict({"links": [np.unique(np.concatenate(keys)).astype(number).tobytes() if keys else b""]})

    return _count(docs.select("text").mapInArrow(pair, "links binary"), ids_a, ids_b)


def _rate(aligned: DataFrame, counts: DataFrame, ids_a: int, ids_b: int) -> DataFrame:
    """Add up what ``counts``, which cover all pairs of some ids ``a``, say about the links of each row."""
    table = counts.orderBy("a", "b").toArrow()
    a, n = np.asarray(table.column("a")), np.asarray(table.column("n_documents"))
    first = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])[:len(a)])
    highest = np.repeat(np.maximum.reduceat(n, first), np.diff(np.append(first, len(a)))) if len(a) else n
    number = np.min_scalar_type(max(ids_a * ids_b, 1 << 16))
    shared = aligned.sparkSession.sparkContext.broadcast(((a * ids_b + np.asarray(table.column("b"))).astype(number), n, n == highest))

    def rate(batches):
        known, n, best = shared.value
        for batch in (part for whole in batches for part in slices(whole, "links", BLOCK_BYTES)):
            packed = batch.column("links")
            links = np.frombuffer(b"".join(packed.to_pylist()), number)
            size = np.asarray(pa.compute.binary_length(packed), np.int64) // number.itemsize
            place = np.minimum(np.searchsorted(known, links), len(known) - 1)
            hit = known[place] == links if len(known) else np.zeros(len(links), bool)
            end = np.cumsum(size)
            sums = [np.append(0, np.cumsum(np.where(hit, v[place], 0)))[np.stack([end - size, end])] for v in (best, n)] if len(known) else np.zeros((2, 2, len(size)), np.int64)
            names = [c for c in batch.schema.names if c != "links"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *(pa.array((s[1] - s[0]).astype(np.int64)) for s in sums)], [*names, "n_best", "count_sum"])

    schema = ", ".join(c for c in _ALIGNED.split(", ") if not c.startswith("links"))
    return aligned.mapInArrow(rate, f"row long, {schema}, n_best long, count_sum long")


def rate_alignments(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """:func:`align_documents` without the links, but with what the corpus says about them.

    ``count_sum`` adds up, over the links of a text, how many documents hold
    the pair.  ``n_best`` counts the links whose pair is the most frequent one
    of its first id, ties included.
    """
    ids_a, ids_b = byte_level(byte_tokenizer).size, pieces(piece_tokenizer).size
    aligned = stored(align_documents(docs, byte_tokenizer, piece_tokenizer).select(F.monotonically_increasing_id().alias("row"), "*"), "aligned")
    counts = stored(_count(aligned.select("links"), ids_a, ids_b), "pairs")
    passes, held = [0], 0
    for a, pairs in counts.groupBy("a").count().orderBy("a").collect():  # one row for each id of the vocabulary at most
        if held and held + pairs > pairs_at_once:
            passes, held = [*passes, a], 0
        held += pairs
    rated = [_rate(aligned, counts.where((F.col("a") >= start) & (F.col("a") < end)), ids_a, ids_b) for start, end in zip(passes, [*passes[1:], ids_a])]
    if len(rated) == 1:
        return rated[0].drop("row")
    total = stored(rated[0], "rated")
    for part in rated[1:]:
        total = total.unionByName(stored(part, "rated"))
    same = [c for c in total.columns if c not in ("n_best", "count_sum")]
    return total.groupBy(*same).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")).drop("row")


def alignment_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level and a sentence-piece tokenizer on all documents; ``tokenizers`` is the folder of their files."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    rated = rate_alignments(corpus_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared_groups")
