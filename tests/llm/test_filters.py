"""Filters on texts and URLs, against plain versions or on made-up cases."""

import re
from collections import Counter

import pytest

from siltworks.llm import line_quality, page_text, toxicity, url_filter

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_words(text):
    words = WORDS.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    return len({i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)})


def test_measures_equal_a_plain_count(spark, docs):
    extra = [(100, "one two three four five six seven eight nine " * 4 + "\nsame line.\nsame line.\n", None, None, None)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    for row in line_quality.judge(docs).collect():
        words, repeated = WORDS.findall(row.text or ""), repeated_words(row.text or "")
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert row.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words))


def test_prose_stays_and_menus_go(spark, docs, no_docs):
    prose = " ".join(f"Sentence {i} tells of item{i} and of thing{i}, then it ends." for i in range(9))
    menu = " | ".join(f"Entry{i}" for i in range(40))
    rows = [(1, f"{prose}\n{menu}", "en", "s", 0), (2, menu, "en", "s", 0)]
    kept = line_quality.clean(spark.createDataFrame(rows, docs.schema), max_lost=0.6).collect()
    assert [(row.doc_id, row.text) for row in kept] == [(1, prose)]
    assert line_quality.clean(no_docs).count() == 0


def test_misspelt_insults_score_like_insults(docs):
    plain = [f"the garden was green and quiet on day {i} of our long trip" for i in range(60)]
    rude = [f"{text} you {word}" for text, word in zip(plain, ["idiot", "moron", "worthless"] * 20)]  # made up
    model = toxicity.train(plain + rude, [0] * 60 + [1] * 60)
    import pyarrow as pa

    scores = toxicity.score_texts(model, pa.array(["our trip was quiet", "the trip was long you idiott", None, ""]))
    assert scores[0] < 0.5 < scores[1] and scores[2] == scores[3]
    assert toxicity.score(docs, model).where("score BETWEEN 0 AND 1").count() == docs.count()


def test_urls_follow_the_longest_rule(spark):
    urls = {
        "http://A.example.com/en/1": "block", "https://www.example.com/en/1": "allow", "http://x.net/fr/2?q": "block",
        "http://x.org/en": "allow", None: "allow", "no scheme": "allow", "http://a.com": "allow", "http://a.com#://b/": "allow",
    }
    rows = url_filter.judge_urls(spark.createDataFrame([(url, "old") for url in urls], "url string, host string")).collect()
    assert {row.url: row.verdict for row in rows} == urls
    assert {row.host for row in rows} == {"a.example.com", "www.example.com", "x.net", "x.org", "", "a.com"}


def test_branches_without_examples_follow_their_siblings(spark):
    # Made-up hosts: all examples of a.net are blocked; those of b.net differ by branch, so /en/ stays open.
    urls = [(f"http://{host}.net/{lang}/{i}",) for host in "ab" for lang in ("fr", "es", "de", "en") for i in range(20)]
    rules = [("block", "a.net/fr/"), ("block", "a.net/es/"), ("block", "b.net/fr/"), ("allow", "b.net/es/"), ("allow", "b.net/de/")]
    rows = url_filter.judge_urls(spark.createDataFrame(urls, "url string"), rules).where("rule IS NULL").collect()
    assert {(row.host, row.path.split("/")[1], row.verdict) for row in rows} == {
        ("a.net", "de", "block"), ("a.net", "en", "block"), ("b.net", "en", "allow")
    }


def test_article_text_without_furniture(spark):
    page = (
        '<body><nav><a href="/">Home</a></nav><article><h1>Title</h1><p>One &amp; two,\n  three.<p>Four, five.</article>'
        '<div class="comments"><p>First!</p></div><script>x = "</p>"</script></body>'
    )
    rows = page_text.extract(spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")).collect()
    assert {row.page_id: row.text for row in rows} == {1: "Title\nOne & two, three.\nFour, five.", 2: "", 3: ""}


LONG = "They went down to the river, and the water was cold. " * 4
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'


@pytest.mark.parametrize("html, text", [
    (f"<article><header><h1>Title</h1></header><p>{LONG}</p><figure><img src=a><figcaption>A caption</figcaption></figure></article>",
     f"Title\n{LONG.strip()}\nA caption"),
    (f'<article><h1>Title</h1><div class="story-header"><p>{LONG}</p></div><section id="social-history"><p>{LONG}</p></section></article>',
     f"Title\n{LONG.strip()}\n{LONG.strip()}"),
    (f"<div>{MENU}</div><div><h1>A long walk to the river</h1><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><div>&copy; 2024 The Daily Walk</div>",
     "\n".join(["A long walk to the river"] + [LONG.strip()] * 3)),
    (f'<header>The Daily Walk</header><main><p>{LONG}</p><div class="comments"><p>Nice one, thanks!</p></div></main><div id="site-footer"><p>{LONG}</p></div>',
     LONG.strip()),
    ("<p>" + LONG * 3000 + "</p>", (LONG * 3000).strip()),
])
def test_main_text_of_made_up_pages(html, text, given_pages):
    model = page_text.train(given_pages)
    page = page_text.parse(f"<html><body>{html}</body></html>")
    keep = page_text.choose(page, model.log_odds(page_text.features(page)))
    assert "\n".join(found for node, found in page.texts if keep[node]) == text


def test_branches_that_differ_deep_down_are_told_apart(spark):
    # Made-up paths that part at the sixth segment only; a part of each branch has no example.
    deep = "a/b/c/d/e"
    urls = [(f"http://h.org/{deep}/{name}/{kind}/{i}",) for name in ("good", "bad") for kind in ("known", "open") for i in range(20)]
    rules = [("block", f"h.org/{deep}/bad/known/"), ("allow", f"h.org/{deep}/good/known/")]
    rows = url_filter.judge_urls(spark.createDataFrame(urls, "url string"), rules).where("rule IS NULL").collect()
    assert {(row.path.split("/")[6], row.verdict) for row in rows} == {("good", "allow"), ("bad", "block")}


def test_symbols_and_repeated_lines_equal_a_plain_count(spark, docs):
    texts = ["a # b\na # b\n\n \nc|<d>\na # b", "$%&*\n\n\n$%&*", None, "one line"]
    rows = spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(texts)], docs.schema)
    for row in line_quality.judge(rows).collect():
        lines = [line for line in (row.text or "").split("\n") if WORDS.search(line)]
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == sum(sign in "#*$%&|<>" for sign in row.text or "")
