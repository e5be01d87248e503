"""Main text of web pages by a linear-chain conditional random field over their text blocks.

A page is read as a sequence of leaf blocks: runs of text between block-level tags.  Each block
is described by the tags and naming hints of its ancestors, those of the nearest one that has any,
and by its text.  An ancestor that wraps the headline of the article says little about a single
block, so only signs of an article count there.  The chain model learns from labelled pages which blocks are the article, and Viterbi decoding picks the most
likely labelling of a page as a whole.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.crf import Crf, train
from orderlens.llm.textbytes import pieces

LABEL = "data-main"

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_UNSEEN = frozenset("script style template noscript head title svg math iframe object canvas audio video button select option textarea datalist".split())
#: What can stand in a head, whose end tag may be left out: anything else ends it.
_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: Tags that end an open element of the same group when they start.
_ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_SCOPES = frozenset("ul ol dl table article section div body main aside nav header footer form blockquote".split())

_TAGS = "nav header footer aside form article main section ul table figure blockquote h p pre a".split()
#: Words in class names, ids and roles that hint at what an element holds.
_HINTS = (
    r"nav|menu|breadcrumbs?|tabs?|pagination|pager|toc|toolbar",
    r"ads?|adverts?|advertisement|advertorial|sponsor(ed)?|promo(tion)?|banner|adsense|outbrain|taboola",
    r"comments?|repl(y|ies)|discussion|respond|disqus|reviews?|guestbook",
    r"footer|copyright|legal|colophon|imprint|contentinfo",
    r"side|sidebar|aside|widgets?|related|recommend(ed|ations)?|more|share|sharing|social|trending|popular|teasers?|complementary",
    r"cookies?|consent|notices?|gdpr|alert|popup|modal|overlay|dialog|warning|message|info",
    r"newsletter|subscri(be|ption)|signup|login|register|search|forms?|contact|survey",
    r"header|masthead|topbar|logo|branding",
    r"byline|author|date|meta|tags|timestamp|caption|credits?",
    r"content|article|post|entry|story|main|body|text|prose",
)
_HINT = [re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_\d-])") for words in _HINTS]
_SIGNS = len(_TAGS) + len(_HINTS)
_UNSEEN_BIT = 1 << (2 * _SIGNS)
_MAIN_BIT = _UNSEEN_BIT << 1
_LINK_BIT = 1 << _TAGS.index("a")
#: A headline in one of these names the site, not the article.
_HEADER_BITS = 1 << _TAGS.index("nav") | 1 << _TAGS.index("header") | 1 << (len(_TAGS) + 7)
#: The signs that still count on an element around the headline, or around nearly all text of a page without one.
_WRAPPER_BITS = 1 << _TAGS.index("article") | 1 << _TAGS.index("main") | 1 << (_SIGNS - 1)


@lru_cache(4096)
def _bits(tag: str, names: str) -> int:
    """What an element tells about the blocks below it."""
    group = {"ol": "ul", "dl": "ul", "menu": "nav"}.get(tag, "h" if re.fullmatch("h[1-6]", tag) else tag)
    bits = 1 << _TAGS.index(group) if group in _TAGS else 0
    for k, hint in enumerate(_HINT):
        if names and hint.search(names):
            bits |= 1 << (len(_TAGS) + k)
    return bits | (_UNSEEN_BIT if tag in _UNSEEN else 0)


class _Blocks(HTMLParser):
    """Collects ``(text, ancestor bits, characters inside links)`` per leaf block.

    ``elements`` holds of each element its parent, its own signs, and how many characters were seen
    when it opened and closed.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]
        self.elements: list[list[int]] = [[0, 0, 0, 0]]
        self.text: list[str] = []
        self.linked = self.flags = self.seen = 0
        self.inside: set[int] = set()
        self.headline: set[int] = set()
        self.found: list[tuple[str, int, int, set[int]]] = []

    def flush(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.found.append((text, self.flags, self.linked, self.inside))
            self.text, self.linked, self.flags, self.inside = [], 0, 0, set()

    def leave(self, k: int) -> None:
        """Close the open elements from the ``k``-th on."""
        for _, _, element in self.open[k:]:
            self.elements[element][3] = self.seen
        del self.open[k:]

    def blocks(self) -> list[tuple[str, int, int]]:
        self.flush()
        self.leave(1)
        signs, near = [0], [0]
        for k, (parent, own, start, stop) in enumerate(self.elements[1:], start=1):
            share = (stop - start) / max(self.seen, 1)
            if k in self.headline or not self.headline and share >= 0.9:
                own &= _WRAPPER_BITS
            signs.append(signs[parent] | own)
            near.append(own or near[parent])
        result = []
        for text, bits, linked, inside in self.found:
            for k in inside:
                bits |= signs[k] | near[k] << _SIGNS
            result.append((text, bits, linked))
        return result

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in _HEAD:
            self.handle_endtag("head")
        if tag not in _INLINE:
            if tag == "br":
                self.text.append(" ")
                return
            self.flush()
        if tag in _VOID:
            return
        if tag in _ENDS:
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] in _ENDS[tag]:
                    self.leave(k)
                    break
                if self.open[k][0] in _SCOPES:
                    break
        names, bits = "", 0
        for name, value in attrs:
            if name in ("class", "id", "role"):
                names += f" {value or ''}"
            elif name == LABEL:
                bits |= _MAIN_BIT
            elif name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value or ""):
                bits |= _UNSEEN_BIT
        names = names.strip().lower()
        # long lists of names seldom repeat and would fill the cache
        own = _bits(tag, names) if len(names) <= 200 else _bits.__wrapped__(tag, names)
        above, parent = self.open[-1][1:]
        self.open.append((tag, above | bits | own & (_UNSEEN_BIT | _LINK_BIT), len(self.elements)))
        self.elements.append([parent, 0 if tag in ("html", "body") else own & ~_UNSEEN_BIT, self.seen, 0])
        if tag == "h1" and not self.headline and not any(self.elements[k][1] & _HEADER_BITS for _, _, k in self.open):
            self.headline = {element for _, _, element in self.open}

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.flush()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self.leave(k)
                break
            if tag in _INLINE and self.open[k][0] not in _INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        bits = self.open[-1][1]
        if not bits & _UNSEEN_BIT:
            self.text.append(data)
            if data.strip():
                self.flags |= bits & _MAIN_BIT
                self.inside.add(self.open[-1][2])
                self.seen += len(data)
                if bits & _LINK_BIT:
                    self.linked += len(data)


def blocks(html: str | None) -> list[tuple[str, int, int]]:
    """The leaf blocks of a page in order, white space collapsed, character references decoded."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    return parser.blocks()


def block_features(pages: list[list[tuple[str, int, int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every block, and the number of blocks per page."""
    found = [b for page in pages for b in page]
    bits = np.array([b[1] for b in found], np.int64)
    size = np.array([len(b[0]) for b in found], float)
    ancestors = (bits[:, None] >> np.arange(2 * _SIGNS)) & 1
    text = np.stack(
        [
            np.ones(len(found)),
            np.log1p(size) / 8,
            np.array([b[2] for b in found]) / np.maximum(size, 1),
            np.array([b[0][-1] in ".!?…\"”»:" for b in found]),
            np.array([b[0][0] in "©|•›»" for b in found]),
        ],
        axis=1,
    )
    return np.concatenate([ancestors, text], axis=1), np.array([len(p) for p in pages], np.int64)


def labelled_pages(count: int = 400, seed: int = 11) -> Iterator[str]:
    """Pages to learn from, made up by rule: elements marked ``data-main`` hold the article.

    Layouts vary in how they mark the article, and clutter stands before, after and inside it.  Names
    that usually mean clutter also stand on the body, on wrappers and on the article itself.
    """
    rng = random.Random(seed)
    pick = rng.choice
    word = lambda: "".join(pick("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9)))
    say = lambda low, high, end=".": " ".join(word() for _ in range(rng.randint(low, high))).capitalize() + end
    links = lambda: "<ul>" + "".join(f'<li><a href="/x">{say(1, 4, "")}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>"
    prose = lambda: "".join(f"<p>{say(4, 60)}</p>" for _ in range(rng.randint(1, 3)))
    box = lambda names, inner: f'<{(tag := pick(["div", "div", "section", "p"]))} {pick(["class", "id"])}="{pick(names.split())}">{inner}</{tag}>'
    clutter = [
        lambda: f"<nav>{links()}</nav>",
        lambda: box("menu main-menu navbar breadcrumb tabs", links()),
        lambda: box("ad ads advert sponsored promo banner ad-slot", say(3, 40)),
        lambda: f"<aside>{pick([links, prose])()}</aside>",
        lambda: box("sidebar widget related share social side-bar recommended", pick([links, prose])()),
        lambda: box("cookie-notice consent notice alert popup site-notice gdpr", say(5, 40)),
        lambda: f"<form><label>{say(1, 4, ':')}</label><input><p>{say(3, 20)}</p><button>Go</button></form>",
        lambda: box("newsletter subscribe signup login search-form", f"{say(3, 20)}"),
        lambda: box("comments comment-list discussion replies", "".join(f'<div class="comment"><p>{say(3, 60)}</p></div>' for _ in range(rng.randint(1, 5)))),
        lambda: f'<section class="comments"><h2>{say(1, 3, "")}</h2>{prose()}</section>',
        lambda: box("byline meta author post-date", say(2, 6, "")),
    ]
    names = "has-sidebar search-enabled no-ads info with-comments social share-on menu-open alert-free more header-fixed".split()
    for _ in range(count):
        body = [f"<h1 {LABEL}>{say(3, 10, pick(['', '.']))}</h1>"]
        for _ in range(rng.randint(1, 12)):
            body.append(
                pick(
                    [f"<p {LABEL}>{say(1, 80)}</p>"] * 8
                    + [f"<h2 {LABEL}>{say(1, 6, '')}</h2>", f"<ul {LABEL}><li>{say(2, 15)}</li><li>{say(2, 15)}</li></ul>"]
                    + [f"<blockquote {LABEL}>{say(5, 40)}</blockquote>", f"<pre {LABEL}>{say(3, 20, '')}</pre>"]
                    + [f'<p {LABEL}>{say(3, 30, "")} <a href="/y">{say(1, 4, "")}</a> {say(3, 30)}</p>']
                    + [f"<table {LABEL}><tr><td>{say(1, 4, '')}</td><td>{say(1, 9, '')}</td></tr></table>"]
                )
            )
            if rng.random() < 0.12:
                body.append(pick(clutter)())
        if rng.random() < 0.25:
            body.append(pick(clutter[8:10])())
        start, stop = pick(
            [("<article>", "</article>")] * 3
            + [("<main>", "</main>"), ("<main><article>", "</article></main>"), ("<div>", "</div>"), ("", "")]
            + [(f'<div class="{c}">', "</div>") for c in ("content", "post-body", "entry", "story text", "article-body")]
        )
        if rng.random() < 0.3 and start:
            start = start.replace('="', f'="{pick(names)} ') if "=" in start else start[:-1] + f' class="{pick(["post", "entry", "full"])} {pick(names)}">'
        head = "".join(pick(clutter)() for _ in range(rng.randint(0, 4)))
        tail = "".join(pick(clutter)() for _ in range(rng.randint(0, 4)))
        if rng.random() < 0.2:  # more comments than article
            tail = f'<div class="comments">{"".join(f"<p>{say(5, 60)}</p>" for _ in range(rng.randint(8, 30)))}</div>' + tail
        if rng.random() < 0.4:
            head = pick(['<header>{}</header>', '<div class="header">{}</div>', '<div id="masthead">{}</div>']).format(say(1, 8, "") + links()) + head
        if rng.random() < 0.8:
            tail += pick(["<footer>{}</footer>", '<div class="footer">{}</div>', '<div id="copyright">{}</div>']).format(pick(["© ", ""]) + say(2, 30))
        around = pick([("", "")] * 3 + [("<form>", "</form>"), (f'<div class="{pick(names)}">', "</div>"), (f'<div id="{pick(names)}"><div>', "</div></div>")])
        page = f"{head}{around[0]}{start}{''.join(body)}{stop}{around[1]}{tail}" if rng.random() < 0.5 else f"{around[0]}{head}{start}{''.join(body)}{stop}{tail}{around[1]}"
        yield f'<html><body class="{pick(["", *names])}">{page}</body></html>'


def fit_extractor(pages: Iterator[str]) -> Crf:
    """Learn from pages whose article elements carry the attribute ``data-main``."""
    found = [blocks(page) for page in pages]
    labels = np.array([bool(b[1] & _MAIN_BIT) for page in found for b in page], np.int64)
    features, lengths = block_features(found)
    keep = lengths > 0
    return train(features, labels, lengths[keep], rounds=200)


class MainText(NamedTuple):
    """Extracts the main text of pages with a trained model."""

    model: Crf

    def __call__(self, pages: list[str | None]) -> list[str]:
        found = [blocks(page) for page in pages]
        texts = ["" for _ in pages]
        full = [k for k, page in enumerate(found) if page]
        if full:
            features, lengths = block_features([found[k] for k in full])
            chosen = iter(self.model.decode(features, lengths).tolist())
            for k in full:
                texts[k] = "\n\n".join([b[0] for b, main in zip(found[k], chosen, strict=False) if main])
        return texts


def extract_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """``(page_id, url, text)`` with the article of each page, blocks joined by blank lines.

    A missing or empty page, or one without an article, gives an empty text.
    """
    extract = MainText(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            texts = extract(batch.column("html").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    columns = F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html"
    return pages.select(*columns).mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"), fit_extractor(labelled_pages()))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
