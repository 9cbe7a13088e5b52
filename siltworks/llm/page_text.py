"""Main text of web pages by boosted trees over the nodes of the page tree.

A page becomes a tree of its block elements. Gradient-boosted trees score each node from
its tag, the words in its attributes, its depth, how dense text and links are below it and
what its siblings are like. Decoding then chooses for the whole page at once: a node is
kept only if its parent is, so a dropped sidebar takes its paragraphs with it.

The trees are trained on pages that mark their article as such.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAGS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<skip>script|style|title|noscript|template|svg|iframe|textarea|select|button)\b.*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements inside a line of text; they do not make a node.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr link meta param source track".split())
#: Elements that an opening block element closes if they are still open.
SELF_CLOSING = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

ARTICLE_TAGS = frozenset(["article", "main"])
FURNITURE_TAGS = frozenset(["nav", "footer", "aside", "form", "menu", "dialog"])
ARTICLE_WORDS = frozenset("article content post story entry main body text prose".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs"
    " masthead footer copyright sidebar side aside related recommended share social cookie cookies"
    " consent notice popup modal overlay newsletter subscribe signup login form search comment comments reply"
    " replies discussion disqus pagination pager toolbar".split()
)
#: Words that may stand beside the others in a name without changing what it says.
PLAIN_WORDS = frozenset(
    "bar block bottom box column container global inner item items left link links list main outer page panel primary right row"
    " secondary section site top widget wrap wrapper".split()
)


@lru_cache(maxsize=10_000)
def kinds_of_names(names: str) -> frozenset[str]:
    """What an element's classes, id and role call it: `article`, `furniture` or `header`.

    A name counts as a whole: `site-footer` is furniture, `social-history` is not.
    """
    kinds = set()
    for name in names.split():
        words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
        for kind, known in (("article", ARTICLE_WORDS), ("furniture", FURNITURE_WORDS), ("header", {"header"})):
            if words & known and words <= known | PLAIN_WORDS:
                kinds.add(kind)
    return frozenset(kinds)


@dataclass
class Page:
    """The nodes of one page in page order, the root first, and its runs of text."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["html"])
    kinds: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    links: list[int] = field(default_factory=lambda: [0])
    texts: list[tuple[int, str]] = field(default_factory=list)


def parse(html: str) -> Page:
    """The block elements of a page; unclosed and truncated markup is taken as browsers do."""
    page, at, open_text, in_link = Page(), 0, [], False
    node, position = 0, 0

    def flush() -> None:
        text = " ".join(unescape("".join(open_text)).split())
        if text:
            page.texts.append((node, text))
        open_text.clear()

    for match in _TAGS.finditer(html):
        piece = html[position : match.start()]
        position = match.end()
        open_text.append(piece)
        if in_link:
            page.links[node] += len(piece)
        tag = (match["tag"] or "").lower()
        if not tag or tag in VOID:
            continue
        if tag in INLINE:
            in_link = not match["close"] if tag == "a" else in_link
            if tag == "br":
                open_text.append(" ")
            continue
        flush()
        in_link = False
        if match["close"]:
            at = node
            while at > 0 and page.tag[at] != tag:
                at = page.parent[at]
            node = page.parent[at] if at > 0 else node
            continue
        closes = SELF_CLOSING.get(page.tag[node], ())
        if closes is None or tag in closes:
            node = page.parent[node]
        page.parent.append(node)
        page.tag.append(tag)
        words = " ".join(filter(None, (name for found in _NAMES.findall(match["rest"]) for name in found)))
        page.kinds.append(kinds_of_names(words))
        page.links.append(0)
        node = len(page.tag) - 1
    open_text.append(html[position:])
    flush()
    return page


def features(page: Page) -> np.ndarray:
    """One row of numbers for each node."""
    n = len(page.tag)
    own, marks, own_links = np.zeros(n), np.zeros(n), np.array(page.links, float)
    for node, text in page.texts:
        own[node] += len(text)
        marks[node] += text.count(".") + text.count(",")
    depth, below, links, nodes = np.zeros(n), own.copy(), own_links.copy(), np.ones(n)
    hints, children = np.zeros((n, 2)), np.zeros(n)
    for i in range(n):
        up = page.parent[i]
        article = page.tag[i] in ARTICLE_TAGS or "article" in page.kinds[i]
        furniture = page.tag[i] in FURNITURE_TAGS or "furniture" in page.kinds[i]
        # An article's own header holds its title.
        furniture |= (page.tag[i] == "header" or "header" in page.kinds[i]) and not (up >= 0 and hints[up, 0])
        hints[i] = (article and not furniture, furniture)
        if up >= 0:
            depth[i] = depth[up] + 1
            hints[i, 0] = max(hints[i, 0], hints[up, 0] * (not furniture))
            hints[i, 1] = max(hints[i, 1], hints[up, 1])
            children[up] += 1
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        below[up] += below[i]
        links[up] += links[i]
        nodes[up] += nodes[i]
    up = np.maximum(0, page.parent)
    heading = [tag[0] == "h" and tag[1:].isdigit() for tag in page.tag]
    item = [tag in ("li", "td", "th", "tr", "ul", "ol", "table") for tag in page.tag]
    return np.column_stack([
        hints, depth, np.log1p(own), marks / (own + 1), np.log1p(below), links / (below + 1), below / nodes,
        children, children[up], below / (below[up] + 1), below / (below[0] + 1), below[up] / (below[0] + 1), links[up] / (below[up] + 1), heading, item,
        [tag == "p" for tag in page.tag], np.arange(n) / n,
    ])


def article_labels(page: Page) -> np.ndarray:
    """1 for nodes in an `article` element, 0 for all others and for made-up `furniture` elements."""
    labels = np.zeros(len(page.tag))
    for i in range(1, len(labels)):
        labels[i] = page.tag[i] != "furniture" and (page.tag[i] == "article" or labels[page.parent[i]])
    return labels


class BoostedTrees:
    """Gradient-boosted trees of fixed depth for two classes, grown on quantile bins."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3):
        self.depth, self.trees = depth, []
        cuts = np.quantile(rows, np.linspace(0.03, 0.97, 31), axis=0)
        binned = np.stack([np.searchsorted(c, r, side="left") for c, r in zip(cuts.T, rows.T)])
        odds = np.zeros(len(rows))
        for _ in range(rounds):
            chance = 1 / (1 + np.exp(-odds))
            slope, bend = labels - chance, chance * (1 - chance)
            at = np.zeros(len(rows), np.int64)
            split = np.zeros(2**depth - 1, np.int64)
            limit = np.full(2**depth - 1, np.inf)
            for node in range(2**depth - 1):
                here = at == node
                best = 1e-6
                for feature, bins in enumerate(binned):
                    g = np.cumsum(np.bincount(bins[here], slope[here], 32))
                    h = np.cumsum(np.bincount(bins[here], bend[here], 32))
                    gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                    cut = int(gain[:-1].argmax())
                    if gain[cut] > best:
                        best, split[node], limit[node] = gain[cut], feature, cuts[cut, feature]
                at[here] = 2 * node + 1 + (rows[here, split[node]] > limit[node])
            leaf = at - (2**depth - 1)
            value = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
            self.trees.append((split, limit, value))
            odds += value[leaf]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for split, limit, value in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (rows[every, split[at]] > limit[at])
            total += value[at - len(split)]
        return total


def choose(page: Page, log_odds: np.ndarray) -> np.ndarray:
    """The nodes to keep: the best total over nodes with text, no node without its parent."""
    own = np.zeros(len(page.tag))
    for node, text in page.texts:
        own[node] += len(text)
    gain = log_odds * np.log1p(own)
    for i in range(len(gain) - 1, 0, -1):
        gain[page.parent[i]] += max(0.0, gain[i])
    keep = gain > 0
    for i in range(1, len(keep)):
        keep[i] &= keep[page.parent[i]]
    return keep


#: Made-up page furniture, so that kinds which a sample of pages lacks are known as well.
FURNITURE = "".join(
    f'<furniture><{tag} class="{name}"><p>{text}</p></{tag}></furniture>'
    for tag, name, text in (
        ("div", "cookie-notice", "We use cookies to make this site work. Accept all, or read our policy."),
        ("section", "comments", "Great read, thanks for sharing this. I had the same problem, and it took days."),
        ("div", "sidebar", "Most read this week, and what our readers liked."),
        ("form", "newsletter", "Subscribe to our newsletter and never miss a story."),
        ("div", "related-links", "You may also like these stories from our archive."),
    )
)
#: A made-up page with an article's own header and caption.
PLAIN_PAGE = (
    '<body><header><p>The Daily Walk</p></header><nav><ul><li><a href="/">Home</a></li><li><a href="/all">All walks</a></li></ul></nav>'
    "<article><header><h1>A day out</h1><p>By our walker</p></header>"
    f'<p>{"We walked for hours, and then it rained. " * 5}</p><figure><figcaption>The path in the rain</figcaption></figure>'
    f'<div><p>{"On the way back, the sun came out. " * 4}</p></div></article><footer><p>Copyright The Daily Walk</p></footer></body>'
)


def train(pages: list[str]) -> BoostedTrees:
    """Fit the trees to the nodes of pages that have an `article` element, which alone gives the labels.

    Half of the pages get made-up furniture after or in the article, or a sidebar that reads like
    it, where only tags and names can tell. The other pages are also seen without these hints, so
    that text, links and place must tell as well.
    """
    rows, labels = [], []
    for i, html in enumerate([PLAIN_PAGE] * 12 + [html for html in pages if "</article>" in html]):
        text = html[html.find("<article") : html.find("</article>")].partition(">")[2]
        sidebar = f'<furniture><div class="sidebar"><header>{text}</header></div></furniture>'
        added = ("</article>", f"</article>{FURNITURE}", f"{FURNITURE}</article>", f"</article>{sidebar}")[i % 4]
        html = html.replace("</article>", added, 1)
        if i % 3 == 0:  # articles often come in sections
            html = html.replace(text, f"<div><section>{text}</section></div>", 1)
        page = parse(html)
        known, label = features(page), article_labels(page)
        seen = np.arange(known.shape[1])
        hidden = np.full(len(label), i % 4 < 2)
        rows += [known, (known * (seen > 0))[hidden], (known * (seen > 1))[hidden]]
        labels += [label, label[hidden], label[hidden]]
    return BoostedTrees(np.concatenate(rows), np.concatenate(labels))


def extract(pages: DataFrame, max_training_pages: int = 500, html_col: str = "html", id_col: str = "page_id") -> DataFrame:
    """Add `text`, the main text of every page: a line for each block, empty if there is none.

    The trees are trained on about `max_training_pages` pages, drawn by a hash of the id. A
    NULL page has no text. A column `text` of the input is replaced.
    """
    count = pages.count()
    limit = 1 << 30
    drawn = F.pmod(F.xxhash64(F.col(id_col)), F.lit(limit)) <= int(limit * min(1, max_training_pages / max(1, count)))
    sample = pages.where(drawn & F.col(html_col).isNotNull()).select(id_col, html_col).sort(id_col, html_col).collect()
    model = pages.sparkSession.sparkContext.broadcast(train([row[1] for row in sample]))
    pages = pages.drop("text")
    kept = [c for c in pages.columns if c != html_col]

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at in range(0, len(batch), 200):
                parsed = [parse(html or "") for html in batch[html_col].slice(at, 200).to_pylist()]
                ends = np.cumsum([len(page.tag) for page in parsed])
                odds = np.split(model.value.log_odds(np.concatenate([features(page) for page in parsed])), ends[:-1])
                for page, own_odds in zip(parsed, odds):
                    keep = choose(page, own_odds)
                    found.append("\n".join(text for node, text in page.texts if keep[node]))
            yield batch.select(kept).append_column("text", pa.array(found, pa.string()))

    schema = pages.select(*kept).withColumn("text", F.lit("")).schema
    return pages.mapInArrow(texts, schema)
