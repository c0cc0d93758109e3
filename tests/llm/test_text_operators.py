"""Corpus operators on small rows, against plain versions, round trips and hand-made cases."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from tickwright.llm.boosting import BoostedTrees, Isotonic
from tickwright.llm.chat_format import format_conversations, read_learned, read_turns
from tickwright.llm.components import connected_components
from tickwright.llm.decontamination import match_benchmark, remove_contaminated, words_hit
from tickwright.llm.html_text import content_cut, extract_main_text, main_text
from tickwright.llm.line_dedup import drop_shared_lines
from tickwright.llm.mixing import mix_sources, source_targets
from tickwright.llm.neighbours import nearest_neighbours
from tickwright.llm.sharding import assign_shards, best_fit_decreasing, pack_into
from tickwright.llm.similarity_join import similar_documents
from tickwright.llm.token_files import WaveletMatrix, WordEncoder, describe_documents, token_counts, write_token_files
from tickwright.llm.toxicity import score_toxicity, train_toxicity
from tickwright.llm.words import BLANK_SEPARATED, shingles, word_table

WORDS = [f"w{i}" for i in range(400)]


def sentence(dice: random.Random, n: int) -> str:
    return " ".join(dice.choices(WORDS, k=n))


def test_shingles_count_distinct_windows():
    texts = ["A b  c d e", "a b c", None, " \t", "x " * 20, "a b c d e f a b c d e", "ü" * 500 + " b"]
    hashes, first = shingles(word_table(pa.array(texts), BLANK_SEPARATED), 5)
    assert np.diff(first).tolist() == [1, 1, 0, 0, 1, 6, 1]
    assert hashes[0] in hashes[first[5]:first[6]]


def test_components_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(30, 3), (50, 51), (51, 52), (7, 7), (None, 4)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert all(found[i] == 3 for i in range(10, 31)) and found[52] == 50 and 7 not in found


def test_similar_documents_match_brute_force(docs):
    dice, rows = random.Random(1), []
    for i in range(12):
        base = sentence(dice, dice.choice([6, 30, 90])).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(dice.choice([0, 1, 2, 3])):
                copy[dice.randrange(len(copy))] = dice.choice(WORDS)
            rows.append((len(rows), " ".join(copy).upper() if dice.random() < 0.3 else " ".join(copy)))
    rows += [(100, None), (101, ""), (102, " \n"), (103, "two words"), (104, "TWO\twords"), (105, "two")]
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    component[i] = min(component[i], component[j])
    found = {r[0]: (r[1], r[2]) for r in similar_documents(docs(rows)).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}


def test_benchmark_passages_are_found_whole(spark, docs):
    dice = random.Random(2)
    item = sentence(dice, 30)
    words = item.split()
    bench = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "")], "item_id long, text string")
    rows = [(0, "x " + " ".join(words[5:20]).upper() + ", y"), (1, " ".join(words[:9])), (2, "a Short,item b short item"),
            (3, None), (4, ""), (5, " ".join(words[:10]) + " z " + " ".join(words[:10]))]
    found = match_benchmark(docs(rows), bench).select("row.doc_id", "n_words", words_hit(F.col("matches")), "matches.item_id").collect()
    assert {r[0]: (r[1], r[2], sorted(set(r[3]))) for r in found} == {
        0: (17, 15, ["1"]), 1: (9, 0, []), 2: (6, 4, ["2"]), 3: (0, 0, []), 4: (0, 0, []), 5: (21, 20, ["1"])}
    clean = remove_contaminated(docs(rows), bench)
    assert sorted(r.doc_id for r in clean.collect()) == [1, 3, 4] and clean.columns == docs(rows).columns
    assert remove_contaminated(docs(rows), bench.limit(0)).count() == 6


def test_shared_lines_stay_in_one_document(docs):
    line = "This line is long enough to be counted as shared text."
    rows = [(i, f"own {i}\n {line.upper() if i % 2 else line}\t\n{line}") for i in range(6)] + [(9, None), (10, ""), (11, "a\nb\n")]
    found = {r[0]: r[1:] for r in drop_shared_lines(docs(rows)).select("row.doc_id", "kept", "n_lines", "n_dropped").collect()}
    assert found[0] == ("own 0", 3, 2) and found[5] == (rows[5][1], 3, 0)
    assert found[9] == ("", 1, 0) and found[10] == ("", 1, 0) and found[11] == ("a\nb\n", 3, 0)
    assert drop_shared_lines(docs(rows[:4])).where("n_dropped > 0").count() == 0


def test_line_dedup_matches_a_plain_version(docs):
    dice = random.Random(13)
    shared = [f"A shared line with number {i}, long enough to count." for i in range(12)]
    rows = [(i, "\n".join(dice.choice([dice.choice(shared), dice.choice(shared).upper() + " ", "short", ""]) for _ in range(dice.randrange(1, 30))))
            for i in range(25)]
    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            holders[line.strip().lower()].add(i)
    gone = lambda i, line: len(line.strip()) >= 40 and len(holders[line.strip().lower()]) >= 5 and i != max(holders[line.strip().lower()])
    found = {r[0]: r[1:] for r in drop_shared_lines(docs(rows + rows[:3])).select("row.doc_id", "kept", "n_lines", "n_dropped").collect()}
    for i, text in rows:
        lines = text.split("\n")
        kept = [x for x in lines if not gone(i, x)]
        assert found[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_targets_share_what_others_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 400)], "source string, source_size long")
    found = {r[0]: r[2] for r in source_targets(sizes).collect()}
    assert found["a"] == 20 and found["b"] == pytest.approx(200) and found[None] == pytest.approx(545)


def test_mix_takes_the_targets_in_whole_copies(spark):
    dice = random.Random(3)
    rows = [(i, dice.choice(["a", "b", "c", None]), dice.randrange(0, 200)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mix_sources(table).collect()
    taken, target = defaultdict(int), {}
    for r in found:
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert len(found) == 3000 and all(abs(taken[s] - target[s]) <= 100 for s in target)
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(table).collect()))
    assert mix_sources(table.limit(0)).count() == 0


def test_best_fit_uses_the_tightest_shard():
    runs, shards = best_fit_decreasing([(s, 1) for s in (6, 5, 4, 3, 2)], 10)
    placed = {size: shard for size, _, _, shard in runs}
    assert shards == 2 and placed[6] == placed[4] and placed[5] == placed[3] == placed[2]


def test_size_classes_pack_like_single_groups():
    """Against a plain best-fit-decreasing that looks at every shard for every group."""
    dice = random.Random(4)
    for capacity in (40, 1000, 1500):
        sizes = sorted((dice.randrange(1, 60) for _ in range(400)), reverse=True)
        free, of_size = [], defaultdict(list)
        for size in sizes:
            fits = [(f, i) for i, f in enumerate(free) if f >= size]
            if not fits:
                free.append(capacity)
            shard = min(fits)[1] if fits else len(free) - 1
            free[shard] -= size
            of_size[size].append(shard)
        runs, shards = best_fit_decreasing([(s, len(x)) for s, x in of_size.items()], capacity)
        found = defaultdict(list)
        for size, first, end, shard in runs:
            assert first == len(found[size])
            found[size] += [shard] * (end - first)
        assert shards == len(free) and found == of_size


def test_shards_get_nearly_equal_bytes(docs):
    dice = random.Random(12)
    rows = [(i, "x" * dice.choice([5, 300, dice.randrange(1, 3000), 70_001 + i % 3]) + str(i % 900)) for i in range(1000)]
    found = assign_shards(docs(rows), 4).groupBy("shard").agg(F.sum("size")).collect()
    loads = [r[1] for r in found]
    assert len(loads) == 4 and max(loads) - min(loads) < 0.01 * sum(loads) / 4
    assert sum(loads) == sum(len(t) + 1 for _, t in rows)


def test_shards_keep_equal_texts_together(docs):
    dice = random.Random(5)
    rows = [(i, dice.choice([None, "", "same text", sentence(dice, 20)])) for i in range(300)]
    found = assign_shards(docs(rows)).select("row.doc_id", "row.text", "size", "shard", "slot").collect()
    of_text, slots = defaultdict(set), defaultdict(list)
    for r in found:
        of_text[r.text].add(r.shard)
        slots[r.shard].append(r.slot)
    assert len(found) == 300 and all(len(s) == 1 for s in of_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(docs([])).count() == 0


def test_wavelet_matrix_reads_counts_and_finds():
    ids = np.random.default_rng(0).integers(0, 3000, 5000).astype(np.uint16) ** 2 % 2500
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert (matrix.decode() == ids).all() and [matrix.access(i) for i in (0, 77, 4999)] == ids[[0, 77, 4999]].tolist()
    for token in (int(ids[0]), int(ids[4000]), 2499, 60000):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 2000) == (places < 2000).sum()
        assert [matrix.find(token, k) for k in range(len(places))] == places.tolist()
    assert len(WaveletMatrix.from_bytes(WaveletMatrix.build(ids[:0]).to_bytes()).decode()) == 0


def test_conversations_can_be_read_back(spark):
    # Made-up turns whose texts and roles look like the template's own marks.
    odd = ["", "<|end|>", "<\\|turn|>user<|text|>", "a<", "|> b", "\\", "<\\\\|", "x\ny", "$1 <|more|>"]
    rows = [(c, t, ["user", "assistant", "assistant", "<|turn|>"][(c + t) % 4], odd[(c * 3 + t) % len(odd)]) for c in range(20) for t in range(c % 7 + 1)]
    table = spark.createDataFrame(rows + [(99, 0, None, None)], "conv_id long, turn long, role string, text string")
    read = format_conversations(table).select("conv_id", read_turns(F.col("formatted")), read_learned(F.col("formatted"), F.col("loss_mask"))).collect()
    for conv, turns, learned in read:
        own = [(r[2] or "", r[3] or "") for r in sorted(rows) if r[0] == conv] or [("", "")]
        assert [tuple(t) for t in turns] == own
        assert learned == "".join(t for role, t in own if role == "assistant")


def test_main_text_leaves_out_what_is_around_it(spark):
    page = """<title>T</title><header>Shop <a href=/>Home</a></header><div id="cookie-banner">We use cookies, and this notice about them is long.</div>
    <div class=post-content><h1>Head &amp; more</h1><p>First  <b>bold</b> &lt;p&gt; line<p>Second.</div>
    <section class="comments"><p>I liked this article a lot, and I say so at length here.</p></section><footer>&copy; 2020</footer><script>"<p>x</p>"</script>"""
    assert main_text(page) == "Head & more\nFirst bold <p> line\nSecond."
    assert main_text(None) == main_text("") == main_text("<script>x") == ""
    pages = spark.createDataFrame([(1, page, "t"), (2, None, "t")], "page_id long, html string, text string")
    assert {r[0]: len(r[1]) for r in extract_main_text(pages).select("row.page_id", "text").collect()} == {1: len(main_text(page)), 2: 0}


STORY = "<h1>Head</h1><p>The story itself, told in a sentence that is long enough.</p>"
STORY_TEXT = "Head\nThe story itself, told in a sentence that is long enough."


@pytest.mark.parametrize("page", [
    f'<div class="layout has-sidebar"><article>{STORY}</article></div>',
    f'<div class="page sidebar-right"><main><article>{STORY}</article></main><div class="sidebar">Other things to read</div></div>',
    f'<article class="post-7 post tag-search category-privacy">{STORY}</article>',
    f'<div class="post tag-search">{STORY}</div>',
    f'<form id="login-form"><article>{STORY}</article></form>',
])
def test_layout_and_topic_names_do_not_hide_the_article(page):
    assert main_text(page) == STORY_TEXT


@pytest.mark.parametrize("extra", [
    '<div class="ad">Buy one of these now, and get another one for half of the price.</div>',
    "<form>Your name and address, please, so that we can write to you.</form>",
    '<aside><div class="content">More stories that you may want to read after this.</div></aside>',
    '<div id="comments"><article class="comment"><p class="text">I liked it.</p></article></div>',
    '<section class="related"><article>Another story</article></section>',
])
def test_boilerplate_inside_the_article_is_left_out(extra):
    assert main_text(f'<main class="content"><article class="post">{STORY}{extra}</article></main>') == STORY_TEXT
    assert main_text(f'<main class="content"><article class="post">{STORY}</article>{extra}</main>') == STORY_TEXT
    assert main_text(f'<main class="content">{STORY}{extra}</main>') == STORY_TEXT


@pytest.mark.parametrize("part", [
    '<h2 id="related-work">Related work</h2>', '<h2 id="privacy">Privacy</h2>', '<section id="search-algorithms"><p>Search</p></section>',
    '<ul><li><a href="/a">A source</a></li><li><a href="/b">Another one</a></li></ul>',
])
def test_parts_named_after_a_topic_and_lists_of_links_stay(part):
    lines = re.sub(r"<[^>]*>", "\n", part).split("\n")
    assert main_text(f"<article>{STORY}{part}</article>") == "\n".join([STORY_TEXT, *filter(None, lines)])


def test_short_pages_and_headers():
    assert main_text("<title>T</title><p>One.</p><p>Two.</p><p>Three.</p>") == "One.\nTwo.\nThree."
    assert main_text("<nav><a href=/>Home</a></nav><p>One.</p><footer>Two</footer>") == "One."
    assert main_text(f'<main class="content"><header>Our shop, open every day</header>{STORY}</main>') == STORY_TEXT
    assert main_text(f'<article>{STORY}<section id="comments"><p>I liked it.</p></section></article>') == STORY_TEXT


def test_all_posts_of_a_list_are_kept():
    posts = "".join(f'<article class="post tag-search">{STORY}</article>' for _ in range(3))
    assert main_text(f'<div class="search-results">{posts}</div>') == "\n".join([STORY_TEXT] * 3)


def test_cut_has_the_least_cost():
    dice = random.Random(6)
    for _ in range(40):
        n = dice.randrange(1, 8)
        scores = [dice.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, dice.uniform(0, 1)) for a in range(n) for b in range(a) if dice.random() < 0.5]
        cost = lambda label: sum(max(0, s) if not x else max(0, -s) for s, x in zip(scores, label)) + sum(c for a, b, c in edges if label[a] != label[b])
        best = min(cost([m >> i & 1 for i in range(n)]) for m in range(2 ** n))
        assert cost(content_cut(scores, edges)) == pytest.approx(best)


def test_neighbours_are_found_and_odd_vectors_left_out(spark):
    dice = np.random.default_rng(7)
    vectors = dice.standard_normal((600, 16)).astype(np.float32)
    vectors[100:160] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [1.0]), (1080, [None] * 16), (3, vectors[3].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for q, rank, v, score in sorted(map(tuple, nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).collect())):
        found[q].append(v)
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for q, near in found.items():
        scores = np.round(vectors.astype(float) @ vectors[q].astype(float), 9)
        scores[q] = -np.inf
        hits += len(set(near) & set(np.lexsort((np.arange(600), -scores))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert found[40] == list(range(100, 110))


def test_trees_and_calibration_learn():
    dice = np.random.default_rng(8)
    x = dice.standard_normal((2000, 4))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.3)).astype(float)
    trees = BoostedTrees().fit(x[:1000], y[:1000])
    assert ((trees.predict(x[1000:]) > 0) == y[1000:]).mean() > 0.97
    share = Isotonic.fit(np.arange(6.0), np.array([0, 1, 0, 1, 1, 1.0])).predict(np.arange(6.0))
    assert (np.diff(share) >= 0).all() and 0 < share[0] < share[-1] < 1


def test_toxicity_is_learned_from_labels(spark, docs):
    # Made-up texts; "grumblefex" stands for an insult that no list has.
    dice = random.Random(9)
    rows = [(i, sentence(dice, 40) + (" you Grumblefex! " if i % 5 == 0 else " ") + sentence(dice, 10)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(500, None)], "doc_id long, toxic int")
    table = docs(rows + [(900, None), (901, "")])
    found = {r[0]: r[1] for r in score_toxicity(table, train_toxicity(table, labels)).select("row.doc_id", F.col("score")).collect()}
    assert all((found[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600)) and found[900] < 0.5 and found[901] < 0.5
    none = score_toxicity(table, train_toxicity(table, labels.limit(0)))
    assert {r[0] for r in none.select("score").collect()} == {0.0}


def test_terms_are_chosen_by_both_halves_together(spark):
    from tickwright.llm.toxicity import _strengths, _term_table
    # Made-up texts; "grumblefex" stands for an insult, found twice in one half and once in the other.
    rows = [("grumblefex a", 1, 0), ("grumblefex b", 1, 0), ("grumblefex c", 1, 1), ("rarely d", 1, 0), ("rarely e", 1, 1)]
    rows += [(f"kind words {i}", 0, i % 2) for i in range(40)]
    table = _term_table(spark.createDataFrame(rows, "text string, toxic int, half int"))
    assert {(h, n) for h, t, _, n in table if t == "grumblefex"} == {(0, 2), (1, 1)}
    strong = _strengths(table, {(0, 1): 3, (1, 1): 2, (0, 0): 20, (1, 0): 20}, (0, 1))
    assert "grumblefex" in strong and "rarely" not in strong


def test_texts_that_share_an_id_are_linked_on_their_own(spark, docs):
    from corpus_pipeline import drop_near_duplicates
    dice = random.Random(11)
    one, two, three = (sentence(dice, 40) for _ in range(3))
    table = docs([(1, one), (2, two), (5, one + " end"), (5, three), (7, two + " end"), (7, three + " end"), (8, None), (None, one)])
    found = sorted(r[2] for r in similar_documents(table).where("doc_id is not null").collect())
    assert found == [1, 1, 2, 2, 5, 5, 8]
    kept = {(r.doc_id, r.text) for r in drop_near_duplicates(spark, table, "").collect()}
    assert kept == {(1, one), (2, two), (5, three), (8, None), (None, one)}


def test_texts_that_share_an_id_lose_their_own_lines(docs):
    line = "This line is long enough to be counted as shared text."
    rows = [(i, f"{line}\nown {i}") for i in range(6)] + [(0, f"another text\n{line}")]
    found = {(r[0], r[1]) for r in drop_shared_lines(docs(rows)).select("row.doc_id", "kept").collect()}
    assert found == {(i, f"own {i}") for i in range(5)} | {(5, rows[5][1]), (0, "another text")}


def test_one_document_of_each_group_of_copies_stays(spark, docs):
    """Near copies under one id, repeated rows, unrelated texts under one id, and texts without words."""
    from corpus_pipeline import drop_near_duplicates

    dice = random.Random(31)
    one, two, three = (sentence(dice, 60) for _ in range(3))
    rows = [(5, one), (5, one + " end"), (6, one), (7, two), (7, two), (7, three), (8, None), (8, None), (9, ""), (None, one)]
    table = docs(rows).withColumn("extra_id", F.lit(1)).withColumn("toxic", F.lit(2))
    kept = drop_near_duplicates(spark, table, "")
    assert kept.columns == table.columns
    found = sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())
    copies = [t for i, t in found if i == 5]
    assert len(copies) == 1 and copies[0].startswith(one)
    assert [x for x in found if x[0] != 5] == sorted([(0, one), (7, two), (7, three), (8, ""), (9, "")])


def test_a_column_named_toxic_does_not_clash(spark, docs):
    table = docs([(i, "you vile fool" if i % 2 else "a calm day") for i in range(40)]).withColumn("toxic", F.lit("x"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    assert score_toxicity(table, train_toxicity(table, labels)).count() == 40


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])  # the second one keeps white space
def test_token_files_hold_what_the_tokenizer_says(spark, docs, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [None, "", "Two  words", "it's <|endoftext|> 12\n\tÜber", "a \x01 b", "x" * 300] + [sentence(random.Random(i), 50) for i in range(20)]
    write_token_files(docs(list(enumerate(texts))), str(tmp_path / "tokens"), path)
    plain = tokenizers.Tokenizer.from_file(path)
    ids = [[*plain.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    found = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in describe_documents(spark, str(tmp_path / "tokens")).collect()}
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    assert found == {i: (starts[i], len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)}
    assert sum(r["n"] for r in token_counts(spark, str(tmp_path / "tokens"), 2).collect()) == sum(x.count(2) for x in ids)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_forms_of_a_known_word_need_no_encoding():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made up: accents, composed or not, punctuation inside and after words, and a name of a control token.
    texts = ["plain words, Stra\u00dfe \u00c9t\u00e9... e\u0301te\u0301", None, "don't IT'S a-b x9 (so) $$$ ab$$$ <|endoftext|> zz</w>", "\u0130 \u03a3\u03c2 a\u00a0b"]
    whole = [np.array(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == whole
    encoder.tokenizer = encoder.bare = object()  # nothing is left that could encode
    plain, words, end = (encoder.known[w] for w in (b"plain", b"words", b","))
    assert encoder.encode(["WORDS, Plain, words"]) == [words + end + plain + end + words]
