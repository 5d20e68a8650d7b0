"""Corpus operators against brute force, round trips and odd rows. All texts and pages are made up for the tests."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from marquee.llm import bpe, html_text, jaccard, packing, quality, quotes, toxicity, urls, vectors

SYLLABLES = ["ka", "to", "mi", "ren", "sol", "ve", "dar", "lu", "pex", "ti"]
DOCS = "doc_id long, text string, id long, token string, ids string, spans string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(n)]


def frame(spark, texts):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x", None, "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = words(1, 200)
    near = base[:90] + ["changed"] + base[91:]
    far = base[:60] + words(2, 140)
    return [" ".join(base), " ".join(near), " ".join(far), " ".join(base), None, "", " \n\t ", "one two", "One  two",
            "A" * 3000, " ".join(words(3, 4000)), "it's 日本 <|endoftext|> x\u00a0y  z\n", " ".join(base).upper()]


def test_similar_documents_equal_brute_force(spark, texts):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a & b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = min(group[i], group[j])
    got = {r.doc_id: r for r in jaccard.similar_documents(frame(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 20))
    rows = [(i, (centres[i % 6] + rng.normal(size=20) * 0.22).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 20, 0), (204, [float("nan")] * 20, 0), (205, [1.0, None], 0)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), tile_rows=16).collect()}
    good = [r for r in rows if r[0] <= 200]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    link = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    ids = np.array([r[0] for r in good])
    group = ids.copy()
    for _ in ids:
        group = np.array([group[row].min() for row in link])
    assert link.sum() > 2 * len(ids)
    assert [(got[i].n_links, got[i].component_id) for i in ids] == list(zip(link.sum(1) - 1, group, strict=True))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(201, 206))


def test_bpe_agrees_with_tiktoken_and_decodes(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    table = frame(spark, texts).select("doc_id", "text")
    for row in bpe.decode(bpe.encode(table, path), path).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == known.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_packed_pieces_hold_every_token_once(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    rows = packing.pack_documents(frame(spark, texts), path, length=64).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == [*known.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    places = sorted((r.sequence_id * 64 + r.offset, r.length) for r in rows)
    assert [p for p, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()


def test_quality_counts_and_verdicts(spark):
    good = [" ".join(words(100 + i, 120)) for i in range(40)]
    bad = [" ".join(w + "###" for w in words(200, 120)), "\n".join(["buy this now today"] * 40), "too short", None, ""]
    got = {r.doc_id: r for r in quality.judge_quality(frame(spark, good + bad)).collect()}
    assert all(got[i].kept for i in range(40)) and not any(got[40 + i].kept for i in range(5))
    assert not got[40].base_failed and got[41].base_failed and got[41].n_dup_lines == 39 and got[41].n_repeat_words == 160
    assert got[40].n_symbols == 360 and got[43].n_words == 0


def test_toxic_words_are_learnt_and_found(spark):
    def text(i):
        w = words(i, 60)
        return " ".join(w[:30] + (["grumblefoot"] if i % 3 == 0 else []) + w[30:])

    rows = [(i, text(i), int(i % 3 == 0)) for i in range(240)]
    known = spark.createDataFrame(rows[:180], "doc_id long, text string, toxic int")
    tagger = toxicity.learn_tagger(known, known)
    got = {r.doc_id: r for r in toxicity.tag_documents(frame(spark, [r[1] for r in rows] + [None, ""]), tagger).collect()}
    assert all((got[i].score >= 0.5) == (i % 3 == 0) for i in range(180, 240))
    span = got[180].spans[0]
    assert rows[180][1][span.start:span.end] == "grumblefoot" and got[240].score < 0.5 and got[241].spans == []


def test_learning_takes_little_memory_outside_tasks(spark):
    rows = [(i, " ".join(words(i, 60) + ["grumblefoot"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(90)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tracemalloc.start()
    tagger = toxicity.learn_tagger(known, known)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert tagger.weights.any() and peak < 6 * tagger.weights.nbytes


def test_main_text_of_pages():
    page = ("<html><head><title>no</title></head><body><header>Site</header><nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div>"
            "<article><h1>Title &amp; more</h1><p>A long first paragraph of the\n article, with <b>bold</b> text.<p>Short.</article>"
            "<div id=comments><p>I liked it a lot, and here is why at length</p></div><script>var a='<p>x</p>'</script><footer>End")
    assert html_text.main_text(page) == "Title & more\nA long first paragraph of the article, with bold text.\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


def test_every_paragraph_of_nested_regions_is_main_text():
    links = "<div><a href=a>Home</a> <a href=b>About</a></div>"
    texts = [" ".join(words(300 + n, n)) for n in (8, 160, 10, 90, 12, 30, 7)]
    for tag in ("div", "section", "article"):
        page = f"<body>{links}" + "".join(f"<{tag}><p>{t}</p></{tag}>" for t in texts) + links
        assert html_text.main_text(page).split("\n") == texts
    cells = "<table>" + "".join(f"<tr><td>{t}</td></tr>" for t in texts) + "</table>"
    assert html_text.main_text(f"<body>{links}<div>{cells}</div>{links}").split("\n") == texts
    sections = f"<section>{f'<p>{texts[1]}</p>' * 15}</section><section><h2>More</h2><p>{texts[0]}</p></section>"
    assert html_text.main_text(links + sections).split("\n") == [texts[1]] * 15 + ["More", texts[0]]


def test_wrappers_named_like_sidebars_keep_the_content():
    text = " ".join(words(310, 60))
    for name in ("content-sidebar-wrap", "has-sidebar", "elementor-widget-container", "with-comments", "widget", "sidebar-left"):
        for tag in ("div", "article", "main"):
            page = f"<div class='{name}'><{tag}><h2 id=search-trees>Trees</h2><p>{text}</p></{tag}><div class=share>Share this</div></div>"
            assert html_text.main_text(page) == f"Trees\n{text}"
    assert html_text.main_text(f"<div class=widget><article>{text[:50]}</article></div><div class=sidebar>{text}</div>") == text[:50]


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    given = ["http://A.example.COM/en/x?y", "https://www.example.com/en/", "http://example.com", "http://notexample.com/en/", "example.com/en/", None,
             "http://example.org/#a://b.com/"]
    rows = urls.judge_urls(spark.createDataFrame(list(enumerate(given)), "page_id long, url string"), rules, default="block").orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["example.com/en/", "www.example.com/en/", None, "com/", None, None, None]
    assert [r.verdict for r in rows] == ["block", "allow", "block", "allow", "block", "block", "block"]
    assert (rows[0].host, rows[0].path, rows[4].host) == ("a.example.com", "/en/x", "")


def test_quotes_link_replies(spark):
    rows = [(1, "Hello there"), (2, "Hello there"), (3, "Hi!\n> hello  there"), (4, "And?\n> Hi!\n> > Hello there"), (5, None), (6, "> gone\nalone")]
    got = {r.message_id: r for r in quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert [(got[i].conversation_id, got[i].parent_id, got[i].position) for i in range(1, 7)] == [
        (1, None, 0), (2, None, 0), (2, 2, 1), (2, 3, 2), (5, None, 0), (6, None, 0)]
    assert [got[i].text for i in (3, 4, 5, 6)] == ["Hi!", "And?", None, "alone"]


def test_partial_quotes_link_replies(spark):
    # Made-up messages: a trimmed quote, answers between quoted lines, and a quote of two messages.
    rows = [(1, "Shall we meet?\n\nI can do Monday.\nBring the plans."), (2, "Bring the plans."), (3, "> I can do Monday.\nMe too."),
            (4, "> Shall we meet?\nYes.\n> Bring the plans.\nWill do."), (5, "> Me too.\n> Yes.\n> Will do.\nGreat, all agreed."), (6, "> Nobody wrote this.\nOh.")]
    got = {r.message_id: r for r in quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert [got[i].parent_id for i in range(1, 7)] == [None, None, 1, 1, 4, None]
    assert got[5].conversation_id == 1 and got[4].text == "Yes.\nWill do."


def test_odd_markup_does_not_stop_a_page(spark):
    unclosed = "<b><i><span>x" * 30_000
    pages = ["<p>a</p><![foo[x]]><p>b</p>", "<![if !ie]><p>a<![endif]>", "<![", f"<p>a{unclosed}<p>b"]
    assert html_text.main_text(pages[0]) == "a\nb" and html_text.main_text(pages[3]).endswith("\nb")
    table = spark.createDataFrame([(k, p, "old") for k, p in enumerate(pages)], "page_id long, html string, text string")
    got = html_text.extract_text(table)
    assert got.columns == ["page_id", "text"] and got.where("text = 'old'").count() == 0


def test_word_ids_with_dotted_capitals(spark):
    """Made-up words of letters that change when their case is lowered, marks and combining characters."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(8)
    words = ["GEÇTİ.", "TARİHİ,", "İ", "İ!", *("".join(draw.choices(["İ", "I", "ı", "a", "É", "E\u0301", "ß", ".", ",", "!", "\u0307", "'s"], k=draw.randint(1, 6))) for _ in range(600))]
    texts = [" ".join(draw.choices(words, k=9)) for _ in range(300)]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    rows = packing.pack_documents(frame(spark, texts), path, length=1 << 20).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r.start):
        got.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert [got[k][:-1] for k in range(len(texts))] == want
