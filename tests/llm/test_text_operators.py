import os
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm.html_text import extract_text, main_text
from logweave.llm.language import identify_languages
from logweave.llm.merkle import build_tree, changed_paragraphs, compare_edits, likeness
from logweave.llm.packing import WordTokens, pack_documents
from logweave.llm.quality import DIMENSIONS, add_contexts, index_vectors, learn_vectors, score_quality

# Made-up texts with the faults that real ones have.
ODD = [None, "", " ", "One.", "a  b\n\nc \t d ", "Zoë's naïve “test” 北京 123　x", "<|endoftext|> x", "\n\n", "x" * 5000, "w1 w2, w3!\n" * 900]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(3, "One.")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x")).withColumn("lang", F.lit(None).cast("string"))


def test_packing_is_an_exact_round_trip(odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(odd).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text in enumerate(ODD):
        wanted = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        got = np.frombuffer(b"".join(p for _, p in sorted(pieces[doc])), "<u4").tolist()
        assert got == (wanted * 2 if doc == 3 else wanted)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_long_texts_are_tokenized_in_parts_with_equal_ids(monkeypatch):
    tokens = WordTokens(os.environ["TOKENIZER_DIR"])
    text = "Some words, and  more\n words. " * 50
    whole = tokens.encode(text)
    monkeypatch.setattr("logweave.llm.packing.PART_CHARS", 70)
    assert tokens.encode(text) == whole


def test_fingerprints_show_equality_and_place_of_edits(odd):
    old, new = build_tree("A one.\nB two.\n\nC three.\n"), build_tree("A one.\nB 2.\n\nC three.\n")
    assert old.root != new.root and old.root == build_tree("A one.\nB two.\n\nC three.\n").root
    paragraphs = [p for _, section in new.sections for p, _ in section]
    changed = [new.sections[i][1][j][0] for i, j in changed_paragraphs(old, new)]
    assert changed == [paragraphs[1]]
    assert 0.5 < likeness(old, new) < 1 and likeness(old, build_tree("")) == 0
    rows = compare_edits(odd).collect()
    assert len(rows) == len(ODD) + 1
    texts = {i: t or "" for i, t in enumerate(ODD)}
    for r in rows:
        assert r.n_chars == len(texts[r.doc_id]) and r.fingerprint == build_tree(texts[r.doc_id]).root
    last = next(r for r in rows if r.doc_id == len(ODD) - 1)
    assert last.edited_fingerprint == build_tree(ODD[-1][: len(ODD[-1]) - len(ODD[-1]) // 2]).root  # the first text is null


def test_languages_are_told_apart_and_texts_without_letters_are_unknown(spark, odd):
    words = {"en": "the house and that thing with", "de": "das haus und der schön mit", "fr": "la maison et les été avec"}
    rows = [(100 + i, " ".join(words[l].split()[(i + k) % 6] for k in range(9)), l) for i in range(60) for l in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    both = docs.unionByName(odd.select("doc_id", "text", "lang"))
    found = identify_languages(both, F.col("doc_id") < 140, keep=("doc_id", "lang"), sample=60, landmarks=20).collect()
    assert len(found) == both.count()
    assert all(r.lang_pred == r.lang for r in found if r.lang)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {0, 1, 2, 7}
    assert {r.lang_pred for r in identify_languages(odd, F.lit(True)).collect()} == {"und"}


def test_quality_is_learned_from_labels(spark, odd):
    good = [(i, f"The {i} of a plain text about thing {i % 7}, and more of it.") for i in range(0, 300, 2)]
    bad = [(i, f"buy$$$ now!!! {i} *** win&&& " * 3) for i in range(1, 300, 2)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    found = score_quality(docs, labels, F.col("doc_id") % 5 != 0).collect()
    held_out = [r.predicted == 1 - r.doc_id % 2 for r in found if r.doc_id % 5 == 0]
    assert sum(held_out) / len(held_out) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
    assert score_quality(odd, labels.limit(0), F.lit(True)).where("predicted = 1").count() == len(ODD) + 1


def test_quality_knows_words_that_no_labelled_text_holds(spark):
    rng = np.random.default_rng(4)

    def text(kind, word, near, turns=12):
        return " ".join(f"{near}{kind}{rng.integers(9)} {near}{kind}{rng.integers(9)} {word}{kind}{rng.integers(40)}" for _ in range(turns))

    labelled = [(i, text(i % 2, "old", "near")) for i in range(300)]
    others = [(1000 + i, text(i % 2, "new", "near")) for i in range(600)]
    asked = [(2000 + i, " ".join(f"new{i % 2}{rng.integers(40)}" for _ in range(36))) for i in range(40)]
    docs = spark.createDataFrame(labelled + others + asked, "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    found = score_quality(docs, labels, F.lit(True)).where("doc_id >= 2000").collect()
    assert sum(r.predicted == r.doc_id % 2 for r in found) >= 38


def test_word_vectors_are_the_same_for_any_split(spark, monkeypatch):
    docs = spark.createDataFrame([(f"a{i % 7} b{i % 5} c{i} a{i % 3}, d",) for i in range(200)] + [(None,), ("",)], "text string")
    words, vectors = learn_vectors(docs.coalesce(1))
    assert len(words) == 7 + 5 + 2  # with the comma and d; every c is in one text alone
    for name, value in {"TASK_WORDS": 5, "PART_WORDS": 4, "READ_BYTES": 200}.items():
        monkeypatch.setattr(f"logweave.llm.quality.{name}", value)
    again = learn_vectors(docs.repartition(5))
    assert (again[0] == words).all() and (again[1] == vectors).all()


def test_context_sums_equal_a_plain_count(monkeypatch):
    rng = np.random.default_rng(6)
    words, first = rng.integers(0, 9, 100).astype(np.uint64), np.array([0, 30, 31, 31, 100])
    rows, vectors = np.where(words < 8, words, 99).astype(int), index_vectors(words)
    rows[rows == 99] = -1
    wanted = np.zeros((8, DIMENSIONS), np.int64)
    for begin, end in zip(first, first[1:]):
        for i in range(begin, end):
            for j in range(max(begin, i - 2), min(end, i + 3)):
                if i != j and rows[i] >= 0:
                    wanted[rows[i]] += vectors[j]
    for places in (7, 1000):
        monkeypatch.setattr("logweave.llm.quality.PLACES", places)
        sums = np.zeros_like(wanted)
        add_contexts(words, first, rows, sums)
        assert (sums == wanted).all()


def test_long_texts_keep_their_language(spark):
    words = {"en": "the house and that thing with", "de": "das haus und der schön mit", "fr": "la maison et les été avec"}
    rng = np.random.default_rng(8)

    def text(lang, n):
        return " ".join(f"{words[lang].split()[i]}{chr(97 + k)}" if k < 3 else words[lang].split()[i] for i, k in zip(rng.integers(0, 6, n), rng.integers(0, 9, n)))

    rows = [(i * 3 + k, text(lang, 30), lang) for i in range(60) for k, lang in enumerate(words)] + [(1000 + k, text(lang, 300_000), lang) for k, lang in enumerate(words)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") < 1000, keep=("doc_id", "lang"), landmarks=40).collect()}
    assert all(r.lang_pred == r.lang for r in found.values())
    for k in range(3):
        assert abs(found[1000 + k].score - np.mean([found[i * 3 + k].score for i in range(60)])) < 0.15


# A made-up page with most of what surrounds an article.
PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header><a href="/">Site</a></header>
<nav><ul><li><a href="/a">Menu</a><li><a href="/b">Other</a></ul></nav><div class="cookie-notice">Cookies</div>
<article><h1>Title</h1><p>One &amp; <b>two<br> three<p>Four<div class="ad">Buy</div><form><p>Sign up</p></form></article>
<section class="comments"><p>First!</p></section><aside><p>See also</p></aside><footer>&copy; Site</footer>"""


def test_page_text_is_the_article_alone(spark):
    assert main_text(PAGE) == "Title\nOne & two three\nFour"
    pages = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav>x</nav>")], "page_id long, url string, html string")
    assert sorted((r.page_id, r.text) for r in extract_text(pages).collect())[2:] == [(2, ""), (3, ""), (4, "")]


def test_formulas_and_fallback_text_are_read():
    html = "<article><h1>Title</h1><p>So <math><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mn>4</mn></math> holds.</p><object data=a.svg><param name=b><p>A chart of x.</p></object><p>The end.</p></article>"
    assert main_text(html) == "Title\nSo x2=4 holds.\nA chart of x.\nThe end."


# Made-up article and ways to lay it out that none of the pages learned from have.
TITLE, TEXT = "<h1>Title here</h1>", "<p>First paragraph of text, with a point. It goes on.</p><p>Second one. It ends.</p>"
MENU, FOOT = "<nav><ul><li><a href=/>Home</a><li><a href=/b>About</a></ul></nav>", "<footer>&copy; Site. All rights.</footer>"
LAYOUTS = {
    "in the body": "{}", "plain div": "<div>{}</div>", "unknown class": '<div class="css-1x">{}</div>', "content": '<div class="content">{}</div>',
    "id": '<div id="content">{}</div>', "article with div": "<article><div>{}</div></article>", "nested": "<article>" + "<div>" * 5 + "{}" + "</div>" * 5 + "</article>",
    "table": "<table width=100%><tr><td>" + MENU + "</td><td>{}</td></tr></table>", "subject in a name": '<div class="legal-history">{}</div>',
    "comments": '<div>{}</div><div class="comments"><h3>3 comments</h3><div><b>Bob</b><p>I like this text a lot. Really nice.</p></div></div>',
    "list of comments": '<main>{}</main><ol class="comment-list"><li><p>I like this text a lot. Really nice.</p></li></ol>',
    "sidebar": '<div id="page"><div id="main-content">{}</div><div id="sidebar-left"><p>I write this blog. It is nice to write.</p></div></div>',
    "advert": '<div class="x">{}<div class="ad-slot">Buy now. Cheap things for you today.</div></div>',
    "form": "<section>{}</section><form><p>Sign up to our letter. It is free of charge.</p><input></form>",
    "names in one word": '<div class="articleBody">{}</div><div class="siteFooter"><p>Some words on the owner. All rights reserved.</p></div>',
    "notice": '<div class="cookie-banner"><p>We use cookies. Please accept them all now.</p></div>{}',
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_article_is_found_in_any_layout(name):
    wanted = "Title here\nFirst paragraph of text, with a point. It goes on.\nSecond one. It ends."
    for title in (TITLE, f"<header>{TITLE}</header>"):
        page = LAYOUTS[name].format(title + TEXT)
        assert main_text(page) == main_text(f"<html><body>{MENU}{page}{FOOT}</body></html>") == wanted


@pytest.mark.parametrize("tags", ["<button>", "<div>", "<li>", "<td><p>", "<div></p>", "<script", "<!--"])
def test_broken_pages_take_time_in_proportion(tags):
    begin = time.perf_counter()
    main_text(tags * 40_000)
    assert time.perf_counter() - begin < 5


def test_empty_tables_give_no_rows(odd):
    none = odd.limit(0)
    assert pack_documents(none).count() == compare_edits(none).count() == identify_languages(none, F.lit(True)).count() == 0


def test_crc_of_ids_matches_spark(odd):
    row = pack_documents(odd.where("doc_id = 5")).select("ids", F.crc32("ids").alias("crc")).first()
    assert zlib.crc32(bytes(row.ids)) == row.crc
