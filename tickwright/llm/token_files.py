"""Token ids in compressed files that can be read, counted and searched in place.

Documents are written in order of ``doc_id``.  Each row of the files is a
shard: some million ids as a wavelet matrix, with the documents they belong
to.  A wavelet matrix keeps one plane of bits per binary digit of the ids;
each plane sorts the ids of the plane before it by their digit.  With counts
of the ones before each block, it gives the id at a place, the number of
times an id occurs, and where.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.llm.tables import corpus_table
from tickwright.llm.words import slices
from tickwright.session import shared_dir

#: Ids in one shard; a longer document makes a longer shard.
SHARD_TOKENS = 4_000_000
#: Words whose ids a worker remembers.
CACHED_WORDS = 1_500_000
END_OF_DOCUMENT = 2
_BLOCK = 512
#: Every pair of small letters, and the accented ones of Latin-1; the same in capitals; and what may follow a word.
_SMALL = "".join(a + b for a in ascii_lowercase for b in ascii_lowercase) + "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_CAPITALS = _SMALL.upper()
_CLOSING = punctuation.replace("'", "")
_PLAIN = re.compile(f"([A-Za-zÀ-ÖØ-Þà-öø-þ]+)([{re.escape(_CLOSING)}]*)")


class WaveletMatrix:
    """Ids as bit planes from the highest digit to the lowest."""

    def __init__(self, length: int, planes: list[bytes], zeros: list[int], ones: list[np.ndarray]):
        self.length, self.planes, self.zeros, self.ones = length, planes, zeros, ones

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, zeros, ones = [], [], []
        for digit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            bit = (ids >> digit) & 1 == 1
            packed = np.packbits(bit, bitorder="little")
            blocks = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), _BLOCK // 8), dtype=np.int64) if len(packed) else []
            planes.append(packed.tobytes())
            zeros.append(int(len(ids) - np.count_nonzero(bit)))
            ones.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<u4"))
            ids = np.concatenate([ids[~bit], ids[bit]])
        return cls(len(ids), planes, zeros, ones)

    def to_bytes(self) -> bytes:
        """Length, number of planes, and per plane its zeros, bits and block counts."""
        parts = [np.array([self.length, len(self.planes), *self.zeros], "<i8").tobytes()]
        for plane, ones in zip(self.planes, self.ones):
            parts += [plane, ones.tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, digits = np.frombuffer(data, "<i8", 2).tolist()
        zeros = np.frombuffer(data, "<i8", digits, 16).tolist()
        at, size, blocks = 16 + 8 * digits, -(-length // 8), -(-length // _BLOCK) + 1
        planes, ones = [], []
        for _ in range(digits):
            planes.append(data[at:at + size])
            ones.append(np.frombuffer(data, "<u4", blocks, at + size))
            at += size + 4 * blocks
        return cls(length, planes, zeros, ones)

    def _bit(self, plane: int, i: int) -> int:
        return self.planes[plane][i >> 3] >> (i & 7) & 1

    def _rank(self, plane: int, i: int) -> int:
        """Ones before place ``i``."""
        block = i // _BLOCK
        rest = int.from_bytes(self.planes[plane][block * _BLOCK // 8:-(-i // 8)], "little") & ((1 << (i - block * _BLOCK)) - 1)
        return int(self.ones[plane][block]) + rest.bit_count()

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for p, zeros in enumerate(self.zeros):
            bit, before = self._bit(p, i), self._rank(p, i)
            value, i = value << 1 | bit, zeros + before if bit else i - before
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        a, b = 0, end
        for p, zeros in enumerate(self.zeros):
            one, two = self._rank(p, a), self._rank(p, b)
            a, b = (zeros + one, zeros + two) if token >> (len(self.planes) - 1 - p) & 1 else (a - one, b - two)
        return a, b

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before place ``end``."""
        a, b = self._range(token, self.length if end is None else end)
        return b - a

    def find(self, token: int, k: int) -> int:
        """Place of occurrence ``k`` (from 0) of ``token``, which must occur so often."""
        i = self._range(token, self.length)[0] + k
        for p in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - p) & 1
            wanted, low, high = (i - self.zeros[p] if one else i), 0, self.length
            while high - low > 1:  # the last place with no more than the wanted bits before it
                middle = (low + high) // 2
                ones = self._rank(p, middle)
                low, high = (middle, high) if (ones if one else middle - ones) <= wanted else (low, middle)
            i = low
        return i

    def decode(self) -> np.ndarray:
        """All ids in order, from the last plane up."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for p in reversed(range(len(self.planes))):
            bit = np.unpackbits(np.frombuffer(self.planes[p], np.uint8), count=self.length, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~bit] = ids[:self.zeros[p]]
            above[bit] = ids[self.zeros[p]:] | ids.dtype.type(1 << (len(self.planes) - 1 - p))
            ids = above
        return ids


def _split(splitter, text: str) -> list[str]:
    return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]


class WordEncoder:
    """Encode texts word by word, remembering the ids of words.

    This suits tokenizers that drop white space, so that a text's ids are
    those of its words in order.  Texts are encoded whole if a tokenizer
    turns out to keep white space.
    """

    _of_path: dict[str, WordEncoder] = {}
    #: Stands between words that are encoded together; texts that hold it are encoded whole.
    _MARK = "\x01"
    #: Made up to tell whether white space or the neighbours of a word change its ids.
    _TRIAL = "Two  words,\n\tthen 'more' \u2581of it's 12 a-b\r\n ends."

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.older = Tokenizer.from_file(path), {}, {}
        mark = np.frombuffer(self._whole(self._MARK), "<u4")
        self.mark_id = int(mark[0]) if len(mark) == 1 else None
        self.by_word = self.mark_id is not None and self._whole(self._TRIAL) == b"".join(map(self._whole, self._TRIAL.split()))
        self.lowers = self._pieces(_CAPITALS) == self._pieces(_CAPITALS.lower())
        self.bare = self._bare() if self.by_word else None

    def _pieces(self, text: str) -> list[str]:
        """What the model gets to see of a text."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return _split(self.tokenizer.pre_tokenizer, text)

    def _bare(self):
        """The model without the steps before it that leave words of plain letters as they are, or None.

        It must mark the last token of each word, which tells words apart again.
        """
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        added = self.tokenizer.get_added_tokens_decoder().values()
        if not suffix or any(_PLAIN.match(token.content) for token in added):  # these are found inside words too
            return None
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        for splitter in (WhitespaceSplit(), Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])):
            same = all(self._pieces(x) == _split(splitter, x) for x in ([_SMALL] if self.lowers else [_SMALL, _CAPITALS]))
            if same and all(self._pieces(_SMALL + x) == self._pieces(_SMALL) + self._pieces(x) for x in [_CLOSING, *_CLOSING]):
                bare = Tokenizer(self.tokenizer.model)
                bare.pre_tokenizer = splitter
                return bare
        return None

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """One encoder per worker and file, kept between tasks."""
        if path not in cls._of_path:
            cls._of_path[path] = cls(path)
        return cls._of_path[path]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; new words of all texts are encoded together."""
        by_word = [self.by_word and self._MARK not in (text or "") for text in texts]
        words = [(text or "").encode().split() if split else [] for text, split in zip(texts, by_word)]
        ids = [list(map(self.known.get, own)) for own in words]
        missing = {w for own, known in zip(words, ids) if None in known for w, i in zip(own, known) if i is None}
        if missing:
            found = {w: self.older[w] for w in missing if w in self.older}
            found.update(self._learn([w for w in missing if w not in found]))
            if len(self.known) > CACHED_WORDS // 2:  # words not met again since the last time are forgotten
                self.known, self.older = {}, self.known
            self.known.update(found)
            ids = [[found[w] if i is None else i for w, i in zip(own, known)] if None in known else known for own, known in zip(words, ids)]
        return [b"".join(known) if split else self._whole(text or "") for text, split, known in zip(texts, by_word, ids)]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode all words in one go, which takes half the time of one by one.

        Words of plain letters go to the model alone, and punctuation after
        them is a word of its own. The result may hold such parts as well.
        """
        if self.bare is None or not words:
            return self._learn_marked(words)
        split, plain, other = [], set(), set()
        for word, text in zip(words, b" ".join(words).decode().split(" ")):
            match = _PLAIN.fullmatch(text)
            if match is None:
                other.add(word)
                continue
            core, end = match.groups()
            core, end = (core.lower() if self.lowers else core).encode(), end.encode()
            split.append((word, core, end))
            plain.add(core)
            if end:
                other.add(end)
        found = {w: ids for w in plain | other if (ids := self.known.get(w) or self.older.get(w))}
        found.update(self._learn_plain([w for w in plain if w not in found]))
        found.update(self._learn_marked([w for w in other if w not in found]))
        for word, core, end in split:
            found[word] = found[core] + found[end] if end else found[core]
        return found

    def _learn_plain(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode words of letters that the steps before the model leave as they are."""
        if not words:
            return {}
        ids = np.array(self.bare.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        if len(ends) != len(words) or ends[-1] != 4 * len(ids):  # a letter that the model does not know
            return self._learn_marked(words)
        raw = ids.tobytes()
        return {w: raw[a:b] for w, a, b in zip(words, [0, *ends], ends)}

    def _learn_marked(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode any words, with a mark between them."""
        if not words:
            return {}
        ids = np.frombuffer(self._whole(f" {self._MARK} ".join(w.decode() for w in words)), "<u4")
        cut = np.flatnonzero(ids == self.mark_id).tolist()
        return {w: ids[a + 1:b].tobytes() for w, a, b in zip(words, [-1, *cut], [*cut, len(ids)])}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = END_OF_DOCUMENT) -> None:
    """Encode ``text`` and write the ids below ``path`` in order of ``doc_id``, each document closed by ``end``.

    A null text has no ids but its end.  Rows that repeat a ``doc_id`` are
    kept next to each other; a null ``doc_id`` comes first.  ``tokenizer``
    is a tokenizer file on every executor.
    """
    closing = np.array([end], "<u4").tobytes()

    def shard(n: int, ids: list[bytes], doc_ids: list) -> pa.RecordBatch:
        all_ids = np.frombuffer(b"".join(ids), "<u4")
        narrow = all_ids.astype(np.uint16) if all_ids.max() < 65536 else all_ids
        return pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "shard": pa.array([n], pa.int32()),
            "n_tokens": pa.array([len(all_ids)], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": pa.array([[len(i) // 4 for i in ids]], pa.list_(pa.int64())),
            "tokens": pa.array([WaveletMatrix.build(narrow).to_bytes()], pa.binary())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, n, size, ids, doc_ids = WordEncoder.of(tokenizer), 0, 0, [], []
        for batch in batches:
            for piece in slices(batch):
                for doc_id, own in zip(piece.column(0).to_pylist(), encoder.encode(piece.column(1).to_pylist())):
                    ids.append(own + closing)
                    doc_ids.append(doc_id)
                    size += len(ids[-1]) // 4
                    if size >= SHARD_TOKENS:
                        yield shard(n, ids, doc_ids)
                        n, size, ids, doc_ids = n + 1, 0, [], []
        if ids:
            yield shard(n, ids, doc_ids)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "part int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, tokens binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The shards below ``path``."""
    return spark.read.parquet(path)


def token_counts(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often ``token`` occurs in each shard, counted in place: ``(part, shard, n)``."""
    def count(batches):
        for batch in batches:
            n = [WaveletMatrix.from_bytes(t.as_py()).count(token) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64())], ["part", "shard", "n"])

    return read_token_files(spark, path).select("part", "shard", "tokens").mapInArrow(count, "part int, shard int, n long")


def describe_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read every id back: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before, and the checksum is
    over the ids as little-endian unsigned 32-bit integers.
    """
    def describe(batches):
        for batch in batches:
            for part, shard, doc_ids, lengths, tokens in zip(*batch.columns):
                ids = WaveletMatrix.from_bytes(tokens.as_py()).decode().astype("<u4")
                lengths = np.asarray(lengths.values, np.int64)
                ends = np.cumsum(lengths)
                raw = memoryview(ids).cast("B")
                crc = [zlib.crc32(raw[4 * (e - n):4 * e]) for n, e in zip(lengths.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(crc), pa.int32()), pa.array([shard.as_py()] * len(crc), pa.int32()),
                     doc_ids.values, pa.array(ends - lengths), pa.array(lengths), pa.array(crc, pa.int64())],
                    ["part", "shard", "doc_id", "place", "n_tokens", "ids_crc32"])

    shards = read_token_files(spark, path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    found = shards.select("part", "shard", "doc_ids", "lengths", "tokens").mapInArrow(
        describe, "part int, shard int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "shard"]).select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files to the shared folder and describe what they hold."""
    path = shared_dir(spark, "tokens")
    write_token_files(corpus_table(spark, folder, "documents"), path,
                      tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return describe_documents(spark, path)
