"""Token alignment against a plain version that compares all byte ranges."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tickwright.llm.token_alignment import Csr, rate_alignments, token_dictionary

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
needs_tokenizers = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="no tokenizer files")

#: Made up: words of several scripts, marks that look like special tokens, runs of blanks, and a character that stands for a blank.
TEXTS = [None, "", " ", "\n\n  x\t\t y", "it's <|endoftext|> </s> <0x41> <s>", "naïve Straße über 12345", "日本語のテキスト 🙂🙂👩‍👩‍👧", "a▁b",
         "unbelievable " * 30, "\x00\x01é́", "=" * 77 + "-" * 50]


def test_products_match_dense_ones():
    dice = np.random.default_rng(1)
    for _ in range(30):
        a, b = dice.integers(0, 3, (6, 9)) * (dice.random((6, 9)) < 0.3), dice.integers(0, 3, (9, 4)) * (dice.random((9, 4)) < 0.4)
        sparse = lambda m: Csr(np.append(0, np.cumsum((m != 0).sum(1))), np.nonzero(m)[1], m[m != 0], m.shape[1])
        found = sparse(a) @ sparse(b)
        dense = np.zeros((6, 4), int)
        dense[found.rows, found.columns] = found.values
        assert (dense == a @ b).all()


def plain_tokens(text):
    one = tokenizers.Tokenizer.from_file(FILES[0])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    if not text:
        return [], []
    whole = " " + text
    a, b, at = [], [], 0
    found = one.encode(whole, add_special_tokens=False)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [x for x in range(256) if x not in printable]
    spelled = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(rest)}
    for i, token in zip(found.ids, found.tokens):
        a.append((i, at, at := at + len(token)))
    joined = bytes(spelled[c] for token in found.tokens for c in token)
    at, other = 0, b""
    for i in two.encode(text):
        piece = two.id_to_piece(i)
        raw = bytes([int(piece[3:5], 16)]) if two.is_byte(i) else piece.replace("▁", " ").encode()
        b.append((i, at, at := at + len(raw)))
        other += raw
    return (a, b) if joined == other == whole.encode() else ([], [])


def plain_report(texts):
    tokens = {i: plain_tokens(t) for i, t in texts.items()}
    links = {i: [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for i, (a, b) in tokens.items()}
    count = Counter(pair for found in links.values() for pair in set(found))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    report, mates = {}, Counter()
    for i, (a, b) in tokens.items():
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = [([x[0] for x in a if s < x[2] <= e], [x[0] for x in b if s < x[2] <= e]) for s, e in zip([0, *cuts], cuts)]
        mates.update({(x, y) for one, two in groups for x in one for y in two})
        written = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, two)) for one, two in groups)
        report[i] = (len(a), len(b), len(groups), len(links[i]), sum(count[p] == best[p[0]] for p in links[i]), sum(count[p] for p in links[i]),
                     hashlib.sha256(written.encode()).hexdigest() if a else "")
    return report, count, mates


@needs_tokenizers
def test_reports_match_a_plain_version(docs):
    dice = random.Random(3)
    texts = TEXTS + [" ".join(dice.choices("the unbelievable Zürich, it's 42 tokenizers\n naïve año".split(" "), k=dice.randint(1, 40))) for _ in range(60)]
    texts = dict(enumerate(texts))
    table = docs(list(texts.items()))
    report, count, mates = plain_report(texts)
    for at_once in (4_000_000, 40):  # one pass over the links, and many
        found = rate_alignments(table, *FILES, pairs_at_once=at_once).select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
        assert {r[0]: tuple(r[1:]) for r in found} == report
    assert {(r[0], r[1]): r[2] for r in token_dictionary(table, *FILES).collect()} == count
    assert {(r[0], r[1]): r[2] for r in token_dictionary(table, *FILES, by_group=True).collect()} == mates


@needs_tokenizers
def test_texts_without_tokens(docs):
    assert rate_alignments(docs([(1, None), (1, None), (2, "")]), *FILES).where("n_a + n_links + count_sum = 0 and groups_sha256 = ''").count() == 3
    assert rate_alignments(docs([]), *FILES).count() == 0
