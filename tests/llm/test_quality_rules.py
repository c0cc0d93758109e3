"""Text measures against a plain version, and verdicts on made-up junk."""

import random
import re
from collections import Counter

from tickwright.llm.quality_rules import OBJECT, estimate_weights, measure_texts, rate_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_version(docs):
    dice = random.Random(4)
    words = ["a", "b", "ü|", "D.", " ", "e f"]
    texts = [None, "", " \n\t", "one", "x " * 8, "x " * 9, "same line\n same line\nsame line\n\n", "a\x0bb\x0cc\rd\te\x1ff"]
    texts += [dice.choice(" \n\t").join(dice.choices(words[:dice.randint(1, 6)], k=dice.randint(1, 60))) for _ in range(150)]
    found = measure_texts(docs(list(enumerate(texts)))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_junk_is_told_from_prose(docs):
    """The texts are made up: random words as prose, and four kinds of junk."""
    dice = random.Random(5)
    lexicon = ["".join(dice.choices("abcdefghijklmnop", k=dice.randint(2, 9))) for _ in range(900)]
    prose = lambda: " ".join(dice.choice(lexicon) + ("." if i % 9 == 8 else "") for i in range(dice.randint(40, 300)))
    junk = [lambda: prose().upper().replace(" ", "!! "), lambda: prose().replace(" ", "%%% "),
            lambda: " ".join(w + " " + w + " " + w for w in dice.choices(lexicon[:9], k=60)), lambda: prose().replace(" ", " | ")]
    rows = [(i, prose()) for i in range(120)] + [(1000 + i, junk[i % 4]()) for i in range(32)] + [(2000, None), (2001, "too short"), (5, prose())]
    rated = rate_quality(docs(rows)).collect()
    kept = [r["doc_id"] for r in rated if r["kept"]]
    assert len(rated) == len(rows) and sorted(kept) == sorted([*range(120), 5])
    assert all(r["base_failed"] and not r["kept"] for r in rated if r["doc_id"] in (2000, 2001))


def test_rules_that_stand_alone_against_approval_lose_weight(spark):
    """Ninety documents, on which one rule objects to a third, and two others agree on a tenth."""
    rows = [(i, i % 3 == 0, i % 10 == 1, i % 10 == 1) for i in range(90)]
    votes = spark.createDataFrame(rows, "doc_id long, alone boolean, one boolean, two boolean")
    from pyspark.sql import functions as F
    rules = {name: F.when(F.col(name), OBJECT) for name in ("alone", "one", "two")}
    weights = estimate_weights(votes, rules)
    assert weights.weight("one", OBJECT) < weights.weight("alone", OBJECT)


def test_no_documents(docs):
    assert rate_quality(docs([]).where("doc_id > 0")).count() == 0
