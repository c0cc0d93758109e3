"""Judge the quality of documents by rules that vote, without labels.

Each rule looks at one measure of a text and objects, approves or abstains.
How much a vote says is estimated from all documents by
expectation-maximisation: documents get a probability of being good from the
votes, and how often each rule votes so on good and on bad documents follows
from those probabilities, in turn.  Rules that object together gain weight,
and a rule that objects where the others approve loses it, so a document need
not pass every rule.

The estimate depends on the votes only.  Spark counts how many documents share
each pattern of votes, and there are at most three to the power of the number
of rules patterns, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.tables import corpus_table, stored

#: A run of this many words that occurs again in a text is a repeat.
WINDOW_WORDS = 8
#: Documents of fewer words, or with more repeated words in a hundred, are never kept.
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
#: A document is kept if it is at least this likely to be good.
KEEP = 0.5
#: The share of good documents that is presumed before any rule has voted.
PRESUMED_GOOD = 0.8
#: Estimation ends when no rate moves by more than this, or after so many steps.
TOLERANCE, MOST_STEPS = 1e-6, 500

OBJECT, APPROVE = 0, 1


def _vote(objection: Column, approval: Column | None = None) -> Column:
    """``OBJECT``, ``APPROVE``, or null to abstain."""
    vote = F.when(objection, OBJECT)
    return vote if approval is None else vote.when(approval, APPROVE)


def quality_rules() -> dict[str, Column]:
    """The rules by name: columns over the measures of :func:`measure_texts`.

    Rules that look for one fault have no opinion on texts without it.  On
    texts without words, only the rule on length votes.
    """
    per_word = lambda measure: F.try_divide(measure, "n_words")
    per_char = lambda measure: F.try_divide(measure, "word_chars")
    return {
        "length": _vote(F.col("n_words") < LEAST_WORDS, F.col("n_words") >= 50),
        "word length": _vote(~per_word("word_chars").between(2.5, 15), per_word("word_chars").between(3.5, 11)),
        "sentences": _vote((F.col("n_words") >= 60) & (per_word("n_sentence_ends") < 0.005), per_word("n_sentence_ends").between(0.015, 0.4)),
        "symbols": _vote(per_word("n_symbols") > 0.1),
        "punctuation": _vote(per_char("n_punctuation") > 0.15),
        "capitals": _vote(per_char("n_capitals") > 0.4),
        "variety": _vote((F.col("n_words") >= 50) & (F.col("n_distinct_words") < 3 * F.sqrt("n_words"))),
        "repeats": _vote(per_word("n_repeat_words") > 0.3),
        "lines": _vote(F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
    }


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur twice or more in the text, all occurrences included."""
    def windows(w: Column) -> Column:
        hashes = F.transform(w, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, WINDOW_WORDS))))
        return F.slice(hashes, 1, F.greatest(F.size(w) - (WINDOW_WORDS - 1), F.lit(0)))

    def places(found: Column) -> Column:
        """Where windows start that have an equal one, in order."""
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(placed, lambda p: F.filter(p, lambda x, i: F.coalesce(
            (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"]),
            x["h"] == F.get(p, i - 1)["h"], x["h"] == F.get(p, i + 1)["h"], F.lit(False))))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        """Each window covers its words up to the start of the next one."""
        steps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return _let(windows(words), lambda found: F.when(
        F.size(F.array_distinct(found)) < F.size(found), _let(places(found), covered)).otherwise(0))


def measure_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, ...)`` with the counts that the rules look at; other columns of ``docs`` are ignored.

    Words end at ASCII white space.  A null text has no words.  Every row is
    measured on its own, repeated ones too.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.regexp_replace(text, r"[\t\n\x0B\f\r]", " "), " ", -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        F.size(F.array_distinct(w)).alias("n_distinct_words"), _repeated_words(w).alias("n_repeat_words")))
    of_lines = _let(lines, lambda l: F.struct(F.size(l).alias("n_lines"), (F.size(l) - F.size(F.array_distinct(l))).alias("n_dup_lines")))
    in_text = {
        "n_symbols": r"[#*$%&|<>]", "n_punctuation": r"[!-/:-@\[-`{-~]", "n_capitals": r"\p{Lu}",
        "n_sentence_ends": r"[.!?](?![^ \t\n\x0B\f\r])",
    }
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), of_words.alias("of_words"), of_lines.alias("of_lines"),
                        *(F.regexp_count(text, F.lit(pattern)).alias(name) for name, pattern in in_text.items()))
    found = found.select("doc_id", "of_words.*", "of_lines.*", *in_text)
    return found.select("doc_id", *(F.col(m).cast("long").alias(m) for m in found.columns[1:]))


@dataclass
class RuleWeights:
    """How often each rule casts each vote on good and on bad documents: ``rates[rule][vote]``."""

    rates: dict[str, dict[int, tuple[float, float]]]
    good: float = PRESUMED_GOOD

    def weight(self, rule: str, vote: int | None) -> float:
        """What a vote adds to the log-odds of being good; an abstention adds nothing."""
        if vote is None:
            return 0.0
        on_good, on_bad = self.rates[rule][vote]
        return log(on_good / on_bad)

    def quality(self, votes: dict[str, Column]) -> Column:
        """Probability that a document with these votes is good."""
        each = [F.when(vote == OBJECT, self.weight(rule, OBJECT)).when(vote == APPROVE, self.weight(rule, APPROVE)).otherwise(0.0)
                for rule, vote in votes.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, each, F.lit(log(self.good / (1 - self.good))))))


def estimate_weights(measures: DataFrame, rules: dict[str, Column]) -> RuleWeights:
    """Estimate from the votes on all rows of ``measures`` what each vote says.

    At first, an objection is held to be 40 times as likely on bad documents
    as on good ones, and an approval half as likely.  Half a document is
    added to each count, so that nothing is ever certain.
    """
    names = list(rules)
    patterns = measures.groupBy(*(vote.alias(f"v{i}") for i, vote in enumerate(rules.values()))).count().collect()
    weights = RuleWeights({rule: {OBJECT: (0.01, 0.4), APPROVE: (0.6, 0.3)} for rule in names})
    for _ in range(MOST_STEPS if patterns else 0):
        votes, totals = {rule: {OBJECT: [0.5, 0.5], APPROVE: [0.5, 0.5]} for rule in names}, [1.0, 1.0]
        for *pattern, n in patterns:
            odds = log(weights.good / (1 - weights.good)) + sum(map(weights.weight, names, pattern))
            good = 1 / (1 + exp(-odds))
            for side, share in enumerate((good * n, (1 - good) * n)):
                totals[side] += share
                for rule, vote in zip(names, pattern):
                    if vote is not None:
                        votes[rule][vote][side] += share
        moved = RuleWeights({rule: {vote: (a / totals[0], b / totals[1]) for vote, (a, b) in found.items()} for rule, found in votes.items()})
        change = max(abs(x - y) for rule in names for vote in (OBJECT, APPROVE) for x, y in zip(moved.rates[rule][vote], weights.rates[rule][vote]))
        weights = moved
        if change < TOLERANCE:
            break
    return weights


def rate_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts that are too short or repeat themselves too
    much.  ``quality`` is the probability of being good, and ``kept`` says
    whether it reaches ``KEEP`` in a text that did not fail.
    """
    measures = stored(measure_texts(docs), "measures")
    rules = quality_rules()
    weights = estimate_weights(measures, rules)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rated = measures.withColumn("base_failed", failed).withColumn("quality", weights.quality(rules))
    return rated.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rate all documents: the base measures, whether they fail, the verdict and the probability behind it."""
    return rate_quality(corpus_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
