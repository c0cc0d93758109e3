"""Score texts for toxicity with boosted trees over a few dense features.

Features are the density and strength of insulting terms, how often a second
person is near them, and rates of capitals, punctuation, repeated letters and
disguised words.  Insults are a short list plus the terms that stand out in
labelled toxic texts, so other languages and new words are learned as well.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.llm.boosting import BoostedTrees, Isotonic
from tickwright.llm.tables import corpus_table, stored

#: Labelled texts that the model is fitted on, about; of more, a fixed share by hash of their id.
TRAINING_ROWS = 10_000
#: Learned terms kept, the strongest first, and the toxic texts that a term must be in.
LEARNED_TERMS, TERM_TEXTS = 5_000, 3

#: Tokens that a worker remembers.
REMEMBERED_TOKENS = 1_000_000

#: Common insults in four languages.
INSULTS = frozenset("""
    ass asshole bastard bitch clown coward creep crap cretin damn disgusting dumb dumbass fool freak fuck fucking
    garbage hate idiot idiotic imbecile jerk kill liar loser moron moronic pathetic pig scum scumbag shit shut sick
    slut stupid stupidity trash ugly vermin vile whore worthless
    arschloch depp dumm dummkopf idiotin scheisse schlampe schwein trottel versager widerlich
    abruti connard connasse cretin debile imbecile merde minable ordure salope stupide
    asco basura cabron estupido gilipollas idiota imbecil mierda pendejo puta tonto
""".split())
#: Words for the person spoken to, in the same languages.
SECOND_PERSON = frozenset("you your yours yourself u ur du dein deine dich dir ihr euch tu toi ton ta te vous votre usted tú ti tus vosotros".split())
#: Characters that stand in for letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
_EDGES = "".join(map(chr, range(0x21, 0x30))) + ":;<=>?[\\]^_`{|}~¡¿«»“”‘’…"
_REPEATED = re.compile(r"([^\W\d_])\1\1")
_NEAR = 4


def _terms(token: str) -> list[str]:
    """A token's word without punctuation at its ends, and its first letters as stems."""
    word = token.strip(_EDGES)
    return [word, *(word[:k] + "*" for k in (4, 5, 6, 7) if len(word) > k)] if word else []


class TokenJudge(dict):
    """Remembers what is odd about each token: ``(listed, disguised, repeated, strength)``, or None for most."""

    def __init__(self, learned: dict[str, float]):
        super().__init__()
        self.learned = learned

    def __reduce__(self):
        return TokenJudge, (self.learned,)

    def __missing__(self, token: str) -> tuple | None:
        if len(self) > REMEMBERED_TOKENS:
            self.clear()
        terms = _terms(token)
        if not terms:
            found = None
        else:
            word, disguised = terms[0], False
            if not word.isalpha() and not word.isdigit():
                plain = word.translate(DISGUISES)
                if plain != word and plain.isalpha():
                    word, disguised = plain, True
            strength = max(self.learned.get(t, 0.0) for t in terms)
            repeated = _REPEATED.search(word) is not None
            odd = word in INSULTS, disguised, repeated, strength
            found = odd if any(odd) else None
        self[token] = found
        return found


def features(text: str | None, judge: TokenJudge) -> list[float]:
    """Dense features of one text; a null or empty one has zeros."""
    text = text or ""
    tokens = text.lower().split()
    n, size = max(1, len(tokens)), max(1, len(text))
    odd = [(i, *found) for i, found in enumerate(map(judge.__getitem__, tokens)) if found]
    listed, disguised, repeated = (sum(x[k] for x in odd) for k in (1, 2, 3))
    strengths = [x[4] for x in odd if x[4]]
    insults = [x[0] for x in odd if x[1] or x[4]]
    near = sum(1 for i in insults if any(t.strip(_EDGES) in SECOND_PERSON for t in tokens[max(0, i - _NEAR):i + _NEAR + 1]))
    return [
        listed, listed / n, len(strengths), len(strengths) / n, max(strengths, default=0.0), len({tokens[i] for i in insults}),
        sum(strengths) / n, near, near / n, _capitals(text) / size, (text.count("!") + text.count("?")) / size,
        repeated / n, disguised / n, float(np.log1p(len(tokens)))]


def _capitals(text: str) -> int:
    raw = np.frombuffer(text.encode(), np.uint8)
    return int(np.count_nonzero((raw >= 65) & (raw <= 90)))


@dataclass
class ToxicityModel:
    judge: TokenJudge
    trees: BoostedTrees
    calibration: Isotonic

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Likelihood from 0 to 1 that each text is toxic."""
        return self.calibration.predict(self.trees.predict(np.array([features(t, self.judge) for t in texts], float).reshape(len(texts), -1)))


def _count_terms(wanted: set[str] | None):
    """Count the texts of each half that hold a term, summed over the task; all terms, or only the ``wanted``."""
    def count(batches):
        counts = Counter()
        for batch in batches:
            for text, half in zip(*(c.to_pylist() for c in batch.columns)):
                terms = {t for token in set((text or "").lower().split()) for t in _terms(token)}
                counts.update((half, t) for t in (terms if wanted is None else terms & wanted))
        yield pa.RecordBatch.from_pydict({
            "half": pa.array([k[0] for k in counts], pa.int32()), "term": pa.array([k[1] for k in counts], pa.string()),
            "texts": pa.array(list(counts.values()), pa.int64())})

    return count


def _term_table(sample: DataFrame) -> list[tuple]:
    """``(half, term, other texts, toxic texts)`` of the terms that several toxic texts share."""
    def counted(toxic: int, wanted: set[str] | None) -> DataFrame:
        texts = sample.where(F.col("toxic") == toxic).select("text", "half")
        in_half = [F.sum(F.when(F.col("half") == h, F.col("texts")).otherwise(0)).alias(f"texts_{h}") for h in (0, 1)]
        return texts.mapInArrow(_count_terms(wanted), "half int, term string, texts long").groupBy("term").agg(*in_half)

    toxic = {t: n for t, *n in counted(1, None).where(F.col("texts_0") + F.col("texts_1") >= TERM_TEXTS).collect()}
    other = {t: n for t, *n in counted(0, set(toxic)).collect()}
    return [(h, t, other.get(t, (0, 0))[h], toxic[t][h]) for h in (0, 1) for t in sorted(toxic)]


def _strengths(rows: list, texts: dict, halves: tuple[int, ...]) -> dict[str, float]:
    """Terms of the given halves that toxic texts hold much more often, by log-odds."""
    other, toxic = (sum(texts.get((h, y), 0) for h in halves) for y in (0, 1))
    found = defaultdict(lambda: [0, 0])
    for half, term, n_other, n_toxic in rows:
        if half in halves:
            found[term][0] += n_other
            found[term][1] += n_toxic
    strength = {t: float(np.log((b + 0.5) / (toxic + 1)) - np.log((a + 0.5) / (other + 1))) for t, (a, b) in found.items() if b >= TERM_TEXTS}
    kept = sorted((t for t in strength if strength[t] > 1.5), key=lambda t: (-strength[t] * found[t][1], t))[:LEARNED_TERMS]
    return {t: strength[t] for t in kept}


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out).
    Each half of the texts gets its features from the terms of the other
    half, so the trees see learned terms as they will act on new texts.  The
    calibration uses scores of texts that their trees have not seen.
    Without labels of both kinds, every score is the share of toxic labels.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    n = labels.count()
    share = min(1.0, TRAINING_ROWS / max(1, n))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(1_000_000 * share)).withColumnRenamed("doc_id", "labelled")
    half = F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(2)).cast("int")  # copies of a text share a half
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    sample = stored(sample.select("text", "toxic", half.alias("half")), "labelled-texts")

    rows = _term_table(sample)
    texts = {(r[0], r[1]): r[2] for r in sample.groupBy("half", "toxic").count().collect()}
    by_half = [TokenJudge(_strengths(rows, texts, (h,))) for h in (1, 0)]

    def describe(batches):
        for batch in batches:
            text, toxic, half = (c.to_pylist() for c in batch.columns)
            x = [features(t, by_half[h]) for t, h in zip(text, half)]
            yield pa.RecordBatch.from_pydict({"toxic": pa.array(toxic, pa.int32()), "half": pa.array(half, pa.int32()), "x": pa.array(x, pa.list_(pa.float64()))})

    table = sorted(map(tuple, sample.mapInArrow(describe, "toxic int, half int, x array<double>").collect()))
    x, y, half = np.array([r[2] for r in table], float), np.array([r[0] for r in table], float), np.array([r[1] for r in table])
    if len(set(y)) < 2:
        x = np.zeros((1, len(features("", TokenJudge({})))))
        level = float(y.mean()) if len(y) else 0.0
        return ToxicityModel(TokenJudge({}), BoostedTrees(rounds=0).fit(x, np.zeros(1)), Isotonic(np.zeros(1), np.array([level])))
    unseen = np.zeros(len(y))
    for h in (0, 1):
        unseen[half == h] = BoostedTrees().fit(x[half != h], y[half != h]).predict(x[half == h]) if (half != h).any() else 0.0
    return ToxicityModel(TokenJudge(_strengths(rows, texts, (0, 1))), BoostedTrees().fit(x, y), Isotonic.fit(unseen, y))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a score from 0 to 1: ``(row, score)``, with all columns of a document in the struct ``row``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(batch.column(0).field("text").to_pylist()))], ["row", "score"])

    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return rows.mapInArrow(score, T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())]))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out by hash of the id."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    held_out = lambda doc_id: F.crc32(F.col(doc_id).cast("string")) % 5 == 0
    model = train_toxicity(docs, corpus_table(spark, folder, "labels").where(~held_out("doc_id")))
    return score_toxicity(docs, model).select(
        F.col("row.doc_id").alias("doc_id"), held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
