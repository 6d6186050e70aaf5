"""Scores, line rules, leaks, token ids and page texts on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lifeflow.llm import leaks, lines, pages, quality, scoring, text, tokens, urls
from tests.llm import odd


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_unigram_base_is_exact_and_the_model_knows_pairs(spark):
    rows = odd.texts()
    got = scoring.score_texts(odd.table(spark), F.col("doc_id") == 22, keep=["id", "score"], block_bytes=5000)
    assert got.columns == ["doc_id", "id", *scoring.RESULTS]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens_of = [(i, [*split((t or "").translate(lower)), "\n"]) for i, t in rows]
    counts = Counter(w for i, own in tokens_of if i != 22 for w in own)
    total = sum(counts.values())
    want = sorted(((i, i == 22, len(w), sum(counts[x] > 0 for x in w), total,
                    round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 6))
                   for i, w in tokens_of), key=str)
    seen = got.collect()
    assert sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                   for r in seen), key=str) == want
    held_out = next(r for r in seen if r.held_out)
    assert held_out.score > held_out.base_score  # its passage is in two other texts


def test_a_passage_seen_once_in_training_is_known(spark):
    rows = [(1, odd.words(40, 50)), (2, odd.words(40, 50)), (3, odd.words(41, 50))]
    got = {r.doc_id: r for r in scoring.score_texts(odd.table(spark, rows), F.col("doc_id") == 2).collect()}
    assert got[2].held_out and got[2].score > got[2].base_score + 10


def test_copied_texts_stand_out_among_those_learnt_from(spark):
    vocabulary = odd.words(42, 80).split()
    made = lambda seed: " ".join(random.Random(seed).choices(vocabulary, k=60))
    rows = [(i, made(i)) for i in range(60)] + [(100 + i, made(i)) for i in range(10)]
    got = scoring.score_texts(odd.table(spark, rows), F.lit(False)).collect()
    gain = {r.doc_id: r.score - r.base_score for r in got}
    copied = [v for i, v in gain.items() if i % 100 < 10]
    assert min(copied) > max(v for i, v in gain.items() if i % 100 >= 10)


def test_numbering_of_hashes_that_share_their_leading_bits():
    random = np.random.default_rng(5)
    for size, most in ((0, 9), (1, 9), (1000, 9), (1000, 5000), (1000, 2**63)):
        keys = random.integers(0, most, size, dtype=np.uint64)
        distinct, index = text.numbered(keys)
        assert distinct.tolist() == sorted(set(keys.tolist()))
        assert distinct[index].tolist() == keys.tolist()


def test_filter_gives_counts_back(spark):
    docs = odd.table(spark, [(1, "a b " * 500), (2, "a"), (3, "c")])
    model = scoring.fit_language_model(docs)
    words = scoring.text.Words(*scoring.text.buffer(scoring.pa.array(["a b c never"])), lower=True)
    a, b, c, never = model.counts(words.hash)
    assert abs(a - 501) < 50 and abs(b - 500) < 50 and c == 1 and never == 0
    assert (model.tokens, model.distinct) == (1005, 4)


def test_scores_need_no_model_of_the_whole_corpus_on_a_worker(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda _, value: sent.append(value))
    rows = [(i, odd.words(i % 30, 200)) for i in range(60)]
    whole, parts = ({r.doc_id: r for r in scoring.score_texts(
        odd.table(spark, rows), F.col("doc_id") % 7 == 2, block_bytes=size).collect()} for size in (1 << 20, 4000))
    assert not sent and len(parts) == 60
    for i, row in whole.items():
        assert parts[i][:5] == row[:5]
        assert math.isclose(parts[i].base_score, row.base_score, rel_tol=1e-9)
        assert math.isclose(parts[i].score, row.score, rel_tol=0.02)  # each shard has its own few false hits


def test_quality_of_held_out_texts(spark):
    rnd = random.Random(3)
    prose = [(i, ". ".join(odd.words(i * 50 + k, rnd.randint(5, 12)).capitalize() for k in range(6)) + ".", 1) for i in range(150)]
    junk = [(i, " ".join(w + rnd.choice(["###", "$$$", "!!"]) for w in odd.words(i, 40).upper().split()), 0)
            for i in range(150, 230)]
    docs = odd.table(spark, [(i, t) for i, t, _ in prose + junk] + [(None, None), (999, "")])
    labels = spark.createDataFrame([(i, q) for i, _, q in prose + junk] + [(999, None)], "doc_id long, quality int")
    got = quality.score_quality(docs, labels, F.col("doc_id") % 3 != 1, keep=["score", "text"]).collect()
    truth = {i: q for i, _, q in prose + junk}
    held_out = [r for r in got if r.doc_id in truth and r.doc_id % 3 == 1]
    assert len(got) == 232 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == truth[r.doc_id] for r in held_out) >= 0.95 * len(held_out)


def test_line_counts_against_brute_force(spark):
    rows = [*odd.texts(), (50, "one two three four five six\none two three four five six\n \nx#y | z"),
            (51, "Home | News | Sport | More\n" + "A proper sentence stands here, word by word. " * 1 + odd.words(5, 30) + ".")]
    got = {(r.doc_id, r.n_words): r for r in lines.clean_lines(odd.table(spark, rows), keep=["id"]).collect()}
    for i, text in rows:
        w = split(text)
        full = [line for line in (text or "").split("\n") if split(line)]
        counts = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        again = {k + j for k in range(len(w) - 4) if counts[tuple(w[k:k + 5])] > 1 for j in range(5)}
        r = got[i, len(w)]
        assert (r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(again)), i
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))
    menu = next(r for r in got.values() if r.doc_id == 51)
    assert menu.kept and not menu.clean_text.startswith("Home")


def test_lines_of_many_documents_are_boilerplate_but_copied_texts_are_not(spark):
    footer, article = odd.words(40, 12), [odd.words(seed, 30) for seed in (41, 42, 43)]
    own = [(i, f"{odd.words(2000 + i, 20)}\n{footer}") for i in range(30)]
    copies = [(100 + i, "\n".join([*article, odd.words(3000 + i, 3)])) for i in range(40)]
    rare = [(200 + i, f"{odd.words(4000 + i, 20)}\n{article[0][:50]}") for i in range(19)]
    rows = [*own, *copies, *rare, (300, f"{footer}\nshort"), (None, None)]
    got = {r.doc_id: r for r in lines.clean_lines(odd.table(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, text in own:
        assert got[i].kept and got[i].clean_text == text.split("\n")[0]
    for i, text in copies + rare:
        assert got[i].kept and got[i].clean_text == text
    assert got[300].clean_text == "short" and not got[300].kept


def test_documents_and_benchmark_may_name_their_ids_alike(spark):
    items = spark.createDataFrame([(7, odd.words(900, 30))], "item_id long, text string")
    docs = spark.createDataFrame([(1, odd.words(900, 30)), (2, odd.words(5, 40)), (None, None)], items.schema)
    found = leaks.find_leaks(docs, items, id_column="item_id").collect()
    assert [(r.item_id, r.benchmark_item_id) for r in found] == [(1, 7)]
    assert {r.item_id for r in leaks.remove_leaked(docs, items, id_column="item_id").collect()} == {2, None}


def test_edited_benchmark_items_are_found(spark):
    items = [(i, odd.words(900 + i, 30)) for i in range(5)] + [(7, None), (8, "two words"), (None, odd.words(990, 20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    shouted = re.sub("[a-z]", lambda m: m[0].upper(), items[0][1])
    own = items[2][1].split()
    edited = own[:7] + ["changed"] + own[8:15] + own[17:24] + ["more", "words"] + own[24:]
    rows = [*odd.texts(), (60, f"{odd.words(4, 40)} {shouted}! {odd.words(6, 40)}"),
            (61, f"{odd.words(8, 50)} {', '.join(edited)} {odd.words(9, 50)}"), (62, items[-1][1])]
    got = leaks.find_leaks(odd.table(spark, rows), benchmark, query_bytes=200).collect()
    found = {(r.doc_id, r.item_id): r.similarity for r in got}
    assert set(found) == {(60, 0), (61, 2), (62, None)}
    assert found[60, 0] == 1 and 0.6 < found[61, 2] < 1
    clean = leaks.remove_leaked(odd.table(spark, rows), benchmark)
    assert clean.count() == len(rows) - 3 and clean.columns == odd.table(spark).columns


@pytest.mark.parametrize("copies", [5, 1000])
def test_an_edited_item_is_found_however_often_it_was_copied(spark, copies):
    item = odd.words(950, 30).split()
    edited = " ".join("changed" if k % 6 == 3 else word for k, word in enumerate(item))
    rows = [(i, f"{odd.words(2000 + i, 20)} {edited} {odd.words(5000 + i, 20)}") for i in range(copies)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = leaks.find_leaks(odd.table(spark, rows), benchmark).collect()
    assert sorted(r.doc_id for r in got) == list(range(copies))
    assert all(r.similarity == 0.75 for r in got)


def test_token_ids_equal_the_reference_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    rnd = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz ABCΣς'!?.,12½é中я\t\n\x85  😀"
    rows = [*odd.texts(), (70, "I'll say <|endoftext|> and <|nothing|>"),
            *((100 + i, "".join(rnd.choice(letters) for _ in range(80))) for i in range(300))]
    vocabulary = tokens.read_vocabulary(path)
    got = tokens.decode_ids(tokens.encode_texts(odd.table(spark, rows), vocabulary, keep=["id"]), vocabulary).collect()
    want = []
    for i, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), ids, reference.decode(ids, skip_special_tokens=False)))
    assert sorted([(r.doc_id, r.n_tokens, r.ids, r.decoded) for r in got], key=str) == sorted(want, key=str)


PAGE = """<!DOCTYPE html><html><head><title>Title</title><script>var a = "</p><article>";</script></head><body>
<nav><ul><li><a href=/>Home</a><li><a href=/news>News</a></ul></nav><div class="cookie-notice">We store &amp; share.</div>
<{tag}><h1>A  made-up
headline</h1><p>The first paragraph has <b>bold</b> words, &lt;signs&gt; and is reasonably long for a paragraph.
<div class="ad">Buy now!</div><p>A second one follows it<br>after a break, and it says a few more things as well.</p>
<section class="comments"><p>A reader's long opinion on everything, which is not a part of the article itself.</p></section>
</{tag}><!-- a > b --><footer>Imprint"""
MAIN = ("A made-up headline The first paragraph has bold words, <signs> and is reasonably long for a paragraph."
        " A second one follows it after a break, and it says a few more things as well.")


def test_article_text_with_and_without_its_tag(spark):
    rows = [(i, "u", PAGE.replace("{tag}", "article")) for i in range(8)]
    rows += [(20, "u", PAGE.replace("{tag}", "div")), (21, None, None), (22, "u", ""), (None, "u", "<p")]
    got = {r.page_id: r for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3].text == MAIN and got[3].n_chars == len(MAIN) and got[20].text == MAIN
    assert got[21].text == "" and got[22].n_chars == 0 and len(got) == 12


def test_words_for_the_whole_page_do_not_hide_its_article(spark):
    page = PAGE.replace("{tag}", "article")
    related = '<div class="related"><article><p>Another made-up story that readers of this one may like.</p></article></div>'
    captioned = page.replace("<section", "<figure><img src=x><figcaption>A caption.</figcaption></figure>"
                             "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p><section")
    rows = [(i, "u", page) for i in range(8)]
    rows += [(20, "u", page.replace("<body>", "<body class='single has-sidebar'>")),
             (21, "u", page.replace("<article>", "<div class='comments-open'><article>")),
             (22, "u", page.replace("<article>", "<article class='post share-buttons'>")),
             (23, "u", page.replace("<article>", "<div class='comments-open'><article>").replace("<!--", f"{related}</div><!--")),
             (24, "u", captioned)]
    got = {r.page_id: r.text for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(20, 23)] == [MAIN] * 3
    assert got[23].startswith(MAIN) and "opinion" not in got[23]
    assert got[24] == f"{MAIN} A caption. So x=2 holds."


def test_blocks_spread_over_links_but_not_over_an_allowed_page(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "https://bad.com/de/1", None), (2, "http://mirror.net/x", canonical("https://bad.com/de/1")),
        (3, "http://far.net/y", '<meta http-equiv="refresh" content="0; url=http://mirror.net/x/">'),
        (4, "https://bad.com/de/2", canonical("http://two.net/")), (5, "http://good.com/fr/2", canonical("http://two.net/")),
        (6, "http://two.net", None), (7, None, None), (8, "no scheme", None), (9, "http://Sub.EXAMPLE.org/en/12?a#b", None),
        (10, "http://example.org", None), (11, "http://notexample.org/es/", None), (11, "http://notexample.org/es/", None)]
    got = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), urls.CORPUS_RULES).collect()
    assert len(got) == len(rows)
    verdicts = {r.page_id: (r.rule, r.verdict) for r in got}
    assert verdicts == {
        1: ("com/de/", "block"), 2: (None, "block"), 3: (None, "block"), 4: ("com/de/", "block"), 5: ("com/fr/", "allow"),
        6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: ("example.org/en/1", "block"), 10: (None, "allow"),
        11: ("org/", "allow")}
    assert next((r.host, r.path) for r in got if r.page_id == 9) == ("sub.example.org", "/en/12")


def test_rules_for_linked_addresses_that_are_no_pages(spark):
    head = '<link rel="canonical" href="{}"><meta http-equiv="refresh" content="0; url={}">'.format
    rows = [(1, "http://mirror.net/a", head("https://bad.com/de/1", "")),
            (2, "http://mirror.net/b", head("https://bad.com/de/2", "http://good.com/fr/2")),
            (3, "http://mirror.net/c", head("http://plain.net/", ""))]
    got = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), urls.CORPUS_RULES)
    assert {r.page_id: (r.rule, r.verdict) for r in got.collect()} == {
        1: (None, "block"), 2: (None, "allow"), 3: (None, "allow")}


@pytest.mark.parametrize("link, whole", [
    ("/de/1", "https://a.org/de/1"), ("//b.org/x?y", "https://b.org/x?y"), ("c", "https://a.org/p/c"),
    ("../de/./2", "https://a.org/de/2"), ("../../..", "https://a.org/"), ("?z=/../", "https://a.org/p/q?z=/../"),
    ("#top", "https://a.org/p/q?r=1#top"), ("/go?to=http://b.org/", "https://a.org/go?to=http://b.org/"),
    ("http://b.org/x", "http://b.org/x"), ("mailto:a@b.org", None)])
def test_links_are_resolved(spark, link, whole):
    row = spark.createDataFrame([(link, "https://a.org/p/q?r=1#s")], "link string, base string")
    assert row.select(urls.without_dots(urls.resolved(F.col("link"), F.col("base")))).first()[0] == whole


def test_blocks_follow_relative_links(spark):
    canonical, refresh = '<link rel="canonical" href="{}">'.format, '<meta http-equiv=refresh content="0; url={}">'.format
    rows = [(1, "http://bad.com/x", refresh("/de/1")), (2, "https://mirror.net/y", canonical("//bad.com/de/2")),
            (3, "http://bad.com", refresh("de/3")), (4, "http://far.net/", '<base href="http://bad.com/de/">' + canonical("4")),
            (5, "http://far.net/de/", refresh("5")), (6, "http://bad.com/y", canonical("mailto:de"))]
    got = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), urls.CORPUS_RULES)
    assert {r.page_id: r.verdict for r in got.collect()} == {
        1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow"}
