"""Extract the main text of web pages with a decision tree over flat text blocks.

A page is cut into blocks at its block-level tags. Each block has its word count and link
density, those of its neighbours, and the kind of container it stands in. A decision tree
trained on a small labelled table keeps or drops it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import free_name, pages

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "place"]
"""``links`` is the share of words inside links; ``place`` is 1 in an article, -1 in a page part
around it (menu, footer, advert, comments and the like), else 0. Containers around the main
part of a page are no such part, whatever their names."""

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<skip>script|style|noscript|template|textarea|select|button|title|svg|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>"
    r".*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article main nav header footer aside form dialog section div ul ol table body".split())
ARTICLE_TAGS = frozenset({"article", "main"})
PAGE_PARTS = re.compile(r"(?:^|[\s_-])(?:nav\w*|menu|header|masthead|footer)(?:[\s_-]|$)", re.I)
AROUND_TAGS = frozenset({"nav", "footer", "aside", "form", "dialog"})
ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story|content|main)(?:[\s_-]|$)", re.I)
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|newsletter|subscribe|"
    r"sidebar|widget|menu|nav\w*|breadcrumbs?|header|masthead|footer|comments?|replies|disqus|related|recommended|share|"
    r"social|popup|modal|login|search|copyright|complementary|contentinfo)(?:[\s_-]|$)", re.I)

# Pages made up to train the tree. Blocks that start with "+" are main text.
LABELLED_PAGES = (
    '<nav><a href="/">Home</a><li><a href="/n">News today</a><li><a>About us</a></nav><div class="ad">Buy new shoes now, half '
    'the price.</div><article><h1>+Rain floods the lower town</h1><p>+Yes.<p>+The river rose two metres overnight and the '
    'market had to close, the mayor said on Monday.<p>+<a href="/x">Full report of the council</a><p>+Schools stay shut.'
    '</article><footer>Copyright 2020, all rights reserved by the publisher.</footer>',
    '<header><a href="/">The Daily</a><p>Independent since 1901 and read in every town of the county</header><main><h1>+Bread</h1>'
    '<ul><li>+Flour<li>+Water and <a>salt</a></ul><p>+Knead the dough for ten minutes, then let it rest under a cloth until '
    'it has doubled.</main><aside><p>Our cook has written three books on baking, which you can order at a discount here.</aside>',
    '<div id="menu"><a>Start</a> <a>Contact</a></div><h1>+How glaciers move</h1><p>+Ice under great pressure deforms slowly, so a '
    'glacier flows downhill like a very thick liquid over many years.</p><p>+Meltwater at its base makes it slide faster in '
    'summer than in winter, as many measurements have shown.</p><div class="comments"><p>Great text, I learned a lot about ice '
    'and would like to read more of this kind!</p></div><p><a>Imprint</a></p>',
    '<div><a>Log in</a> <a>Register</a></div><p>+The committee met on Tuesday to discuss the new timetable and heard from eleven '
    'drivers of the night buses.</p><p>+They asked for longer breaks between two runs, which the company has refused so far '
    'without giving reasons.</p><p><a>Next page</a></p><p><a>More about buses and trains in the region</a></p>',
    '<form>Your e-mail address for our weekly letter <p>We never share it with other companies and you can leave at any time'
    '</form><div class="post"><h2>+Notes</h2><p>+Done.<p>+ok<p>+<a>Source</a></div><div class="cookie notice">This site uses '
    'cookies to remember your settings; by reading on you agree to that.</div><div><a>Top</a></div>',
)


@dataclass
class Container:
    """An open or closed container of a page; it holds the blocks from ``begin`` to ``end``."""

    tag: str
    names: str
    outer: int
    begin: int
    end: int | None = None

    @property
    def around(self) -> bool:
        return self.tag != "body" and (self.tag in AROUND_TAGS or bool(AROUND_NAMES.search(self.names)))


def text_blocks(html: str | None) -> list[list]:
    """Blocks of a page in order: text with single spaces, then the values of ``FEATURES``."""
    html = html or ""
    found, pieces, links, containers, open_tags, in_link, at = [], [], 0, [], [], False, 0

    def flush() -> None:
        nonlocal pieces, links
        if text := " ".join(unescape("".join(pieces)).split()):
            words = text.count(" ") + 1
            found.append([text, float(words), min(1.0, links / words), open_tags[-1][1] if open_tags else -1])
        pieces, links = [], 0

    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            pieces.append(html[at:mark.start()])
            links += len(pieces[-1].split()) if in_link else 0
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "a":
            in_link = not mark["end"]
        elif tag == "br":
            pieces.append(" ")
        if not tag or tag in INLINE:
            continue
        flush()
        in_link = False
        if tag in CONTAINERS and mark["end"]:
            closed = any(name == tag for name, _ in open_tags)
            while closed:
                name, k = open_tags.pop()
                containers[k].end = len(found)
                closed = name != tag
        elif tag in CONTAINERS and not mark["attributes"].endswith("/"):
            names = " ".join(a.strip("\"'") for a in ATTRIBUTE.findall(mark["attributes"]))
            containers.append(Container(tag, names, open_tags[-1][1] if open_tags else -1, len(found)))
            open_tags.append((tag, len(containers) - 1))
    pieces.append(html[at:])
    flush()
    edge, places = ["", 0.0, 0.0, 0], _places(containers, [words for _, words, *_ in found])
    return [[text, words, density, *before[1:3], *after[1:3], places[place]] for (text, words, density, place), before, after
            in zip(found, [edge, *found], [*found[1:], edge])]


def _places(containers: list[Container], words: list[float]) -> list[float]:
    """The ``place`` of every container, and 0 at the end for blocks outside of all."""
    wrappers, places = _wrappers(containers, words), []
    for k, box in enumerate(containers):
        outer = places[box.outer] if box.outer >= 0 else 0.0
        if box.tag == "body":
            places.append(0.0)
        elif k in wrappers:
            places.append(1.0 if outer > 0 or box.tag in ARTICLE_TAGS or (ARTICLE_NAMES.search(box.names) and not box.around) else 0.0)
        elif outer < 0 or box.around or (box.tag == "header" and outer == 0):
            places.append(-1.0)
        else:
            places.append(1.0 if outer > 0 or box.tag in ARTICLE_TAGS or ARTICLE_NAMES.search(box.names) else 0.0)
    return [*places, 0.0]


def _wrappers(containers: list[Container], words: list[float]) -> set[int]:
    """The main part of a page and all that it stands in, if names or tags there speak against it.

    That part is ``main``, else an article, else a container named like one. Articles in a
    small page part are teasers or comments, so what holds them must have half of the words.
    A form that holds a menu, header or footer is the page itself.
    """
    around = [box.around for box in containers]
    if not any(around):
        return set()
    total = [0.0, *accumulate(words)]
    size = [total[len(words) if box.end is None else box.end] - total[box.begin] for box in containers]

    def outside(k: int) -> list[int]:
        line = []
        while (k := containers[k].outer) >= 0:
            line.append(k)
        return line

    wrappers = {j for k, box in enumerate(containers) if box.tag in ("nav", "header", "footer") or PAGE_PARTS.search(box.names)
                for j in outside(k) if containers[j].tag == "form"}
    for kind in (lambda k, box: box.tag == "main" or "main" in box.names.lower().split(), lambda k, box: box.tag == "article",
                 lambda k, box: not around[k] and ARTICLE_NAMES.search(box.names)):
        parts = [k for k, box in enumerate(containers) if size[k] and kind(k, box)]
        if parts:
            best = max(parts, key=lambda k: (not any(around[j] for j in outside(k)), size[k]))
            blocking = [j for j in outside(best) if around[j] and j not in wrappers]
            if containers[best].tag == "main" or all(2 * size[j] >= total[-1] for j in blocking):
                wrappers |= {best, *outside(best)}
            break
    return wrappers


def train_block_tree(spark: SparkSession, labelled_pages: tuple[str, ...] = LABELLED_PAGES) -> Column:
    """A decision tree fitted to labelled blocks, as a condition on the fields of ``FEATURES``."""
    rows = [(float(text.startswith("+")), values) for page in labelled_pages for text, *values in text_blocks(page)]
    table = spark.createDataFrame(rows, "label double, values array<double>").coalesce(1)
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(table.select("label", array_to_vector("values").alias("features")))

    def condition(node) -> str:
        if node.subtreeDepth() == 0:
            return "true" if node.prediction() == 1 else "false"
        split = node.split()
        return (f"if(block.{FEATURES[split.featureIndex()]} <= {split.threshold()!r}D, "
                f"{condition(node.leftChild())}, {condition(node.rightChild())})")

    return condition(model._call_java("rootNode"))


def extract_text(web: DataFrame, tree: str | None = None) -> DataFrame:
    """``web`` with ``text`` added or replaced: main blocks of ``html``, in page order, one per line.

    Character references are decoded and white space inside a block is one space. Null or
    empty html, and pages without main text, give an empty text.
    """
    tree = tree or train_block_tree(web.sparkSession)
    kind = f"array<struct<text: string, {', '.join(f'{name}: double' for name in FEATURES)}>>"

    @F.pandas_udf(kind)
    def blocks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[dict(zip(["text", *FEATURES], b)) for b in text_blocks(page)] for page in batch])

    new = free_name(web, "blocks")
    return (web.withColumn(new, blocks("html"))
            .withColumn("text", F.expr(f"array_join(transform(filter({new}, block -> {tree}), block -> block.text), '\\n')"))
            .drop(new))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return (extract_text(pages(spark, data_dir, "page_id", "url", "html"))
            .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")))
