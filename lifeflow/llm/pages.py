"""Main text of web pages by a graphical model over the element tree.

Every block element of a page is content or not.  What an element looks like
(the region its markup declares, how much text it has, how much of that is
links) speaks for one or the other, and so does its parent: menus sit in menus,
paragraphs in articles.  The model multiplies these potentials over the tree,
and two sweeps of sum-product messages, from the leaves up and from the root
down, give each element's exact probability of being content.

The potentials are counted on labelled pages.  Pages that declare their article
(``<article>`` or ``<main>``) label themselves, and stand in for pages that don't.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.llm import exchange

#: A comment, a tag (quoted values may hold ">") or a declaration.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
#: Elements whose text is never shown as text, read up to their end tag.
UNSEEN = frozenset("script style title textarea template noscript svg iframe object select button"
                   " annotation annotation-xml".split())
#: Elements that don't interrupt the text around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp"
                   " small span strike strong sub sup time tt u var wbr img br input math semantics mrow mi mn mo ms mtext mspace"
                   " mstyle mpadded mphantom menclose merror mfrac msqrt mroot msub msup msubsup munder mover munderover"
                   " mmultiscripts mprescripts mtable mtr mtd".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag ends open elements of these names, up to the nearest of the second set.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "body": ({"head"}, set()),
}
KEEPS_PARAGRAPH = frozenset("html head body".split())
MAIN_TAGS = frozenset({"article", "main"})
SIDE_TAGS = frozenset("nav header footer aside form dialog menu head fieldset".split())
#: Words in class, id and role that mark an element as beside the article.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation"
    " menu breadcrumb breadcrumbs header masthead footer sidebar aside complementary widget related recommended share"
    " sharing social comment comments reply replies disqus respond cookie cookies consent gdpr notice notices alert"
    " newsletter subscribe subscription signup login search popup modal overlay dialog pagination pager copyright"
    " contentinfo disclaimer".split())
MAIN_WORDS = frozenset("article post entry story".split())
WORD = re.compile(r"[a-z]+")

#: How far each kind of evidence may be trusted: the share of surprises that
#: every class is expected to hold, whatever the labelled pages say.
DOUBT = {"region": 1e-5, "tag": 0.05, "length": 0.05, "links": 0.05, "parent": 1e-3}


TAG_GROUPS = {**dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6"), "heading"),
              **dict.fromkeys(("p", "blockquote", "pre"), "text"), **dict.fromkeys(("ul", "ol", "li", "dl", "dd", "dt"), "list")}


class Page:
    """The block elements of a page in document order, and its runs of text."""

    def __init__(self, source: str):
        #: For each element its parent, tag and what its markup declares.
        self.parent, self.tags, self.marks = [-1], ["html"], [None]
        self.own, self.linked = [0], [0]  # letters of text, and of text in links
        self.runs: list[tuple[int, str]] = []
        self.parts: list[str] = []
        open_, links, at = [0], 0, 0
        lowered = None
        for tag in MARKUP.finditer(source):
            if tag.start() < at:
                continue
            if tag.start() > at:
                self.text(open_[-1], source[at:tag.start()], links)
            at = tag.end()
            name = (tag[2] or "").lower()
            if not name:
                continue
            if tag[1]:
                if name == "a":
                    links = 0
                elif name == "br":
                    self.parts.append(" ")
                elif name not in INLINE:
                    self.end_run(open_[-1])
                    for depth in range(len(open_) - 1, 0, -1):
                        if self.tags[open_[depth]] == name:
                            del open_[depth:]
                            break
                continue
            if name in UNSEEN:
                if name == "title" or not tag[3].endswith("/"):
                    lowered = lowered or source.lower() if source.isascii() else source
                    end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(lowered, at)
                    at = end.end() if end else len(source)
                continue
            if name == "br":
                self.parts.append(" ")
            elif name == "a":
                links = 1
            if name in INLINE or name in VOID and name != "hr":
                continue
            self.end_run(open_[-1])
            links = 0
            if name == "hr":
                continue
            ends, until = IMPLIED_ENDS.get(name, (set(), set()))
            if name not in KEEPS_PARAGRAPH:
                ends = ends | {"p"}
            for depth in range(len(open_) - 1, 0, -1):
                if self.tags[open_[depth]] in ends:
                    del open_[depth:]
                elif self.tags[open_[depth]] in until or not until:
                    break
            if name == "body" and "body" in self.tags or name == "html":
                continue
            open_.append(len(self.tags))
            self.parent.append(open_[-2])
            self.tags.append(name)
            self.marks.append(declared(name, tag[3]))
            self.own.append(0)
            self.linked.append(0)
        if at < len(source):
            self.text(open_[-1], source[at:], links)
        self.end_run(open_[-1])
        #: For each element main, side or none.
        self.region = regions(self.parent, self.tags, self.marks)

    def text(self, element: int, raw: str, links: int) -> None:
        self.parts.append(raw)
        self.own[element] += len(raw)
        self.linked[element] += links * len(raw)

    def end_run(self, element: int) -> None:
        """A block boundary: what has gathered is one run of text."""
        if self.parts:
            run = " ".join(html.unescape("".join(self.parts)).split())
            if run:
                self.runs.append((element, run))
            self.parts = []

    def looks(self) -> list[tuple[tuple[str, str], ...]]:
        """The evidence that each element shows."""
        out = []
        for tag, region, own, linked in zip(self.tags, self.region, self.own, self.linked):
            size = "none" if not own else "short" if own < 40 else "medium" if own < 160 else "long"
            share = "none" if not linked else "some" if 3 * linked < own else "most"
            out.append((("region", region), ("tag", TAG_GROUPS.get(tag, "box")), ("length", size), ("links", share)))
        return out

    def labels(self) -> list[int] | None:
        """Which elements are content by the page's own word; None if it doesn't say."""
        if not MAIN_TAGS & set(self.tags):
            return None
        return [int(region == "main") for region in self.region]


def declared(tag: str, attributes: str) -> str | None:
    """The region that an element's markup names, if any: main or side, or
    ``beside`` if only words say the latter, ``mixed`` if they say both."""
    if tag == "body":
        return None
    if tag in SIDE_TAGS:
        return "side"
    words: set[str] = set()
    if "=" in attributes:
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values).lower()
            if name in ("class", "id", "role"):
                words.update(WORD.findall(value))
            elif name == "style" and "none" in value and "display" in value or name == "aria-hidden" and value == "true":
                return "side"
    if words & SIDE_WORDS and tag != "main":
        return "mixed" if tag == "article" and words & MAIN_WORDS else "beside"
    return "main" if tag in MAIN_TAGS or words & MAIN_WORDS else None


def regions(parent: list[int], tags: list[str], marks: list[str | None]) -> list[str]:
    """The region of each element: what it or the nearest element around it declares.

    What is beside the article holds for everything inside.  But words in class
    and id also name features of a whole page (``has-sidebar``), so they don't
    count on an element that holds all of the page's articles.
    """
    n = len(parent)
    marks = list(marks)
    if "beside" in marks or "mixed" in marks:
        apart, inner = [False] * n, [False] * n  # in a side element, in an article
        for i in range(1, n):
            apart[i] = apart[parent[i]] or marks[i] == "side"
            inner[i] = inner[parent[i]] or tags[parent[i]] == "article" and marks[parent[i]] != "beside"
        kinds = (("article", "main"), ("article", "mixed"), ("main", "main"), (None, "main"))
        articles: list[int] = []
        for tag, mark in kinds:
            articles = articles or [i for i in range(1, n) if marks[i] == mark and tag in (None, tags[i])
                                    and not apart[i] and not inner[i]]
        holds = [0] * n
        for i in articles:
            holds[i] = 1
        for i in range(n - 1, 0, -1):
            holds[parent[i]] += holds[i]
        around = [i for i in range(1, n) if holds[i] and marks[i] in ("beside", "mixed")]
        free = [i for i in around if holds[i] == len(articles)]
        for i in free:
            marks[i] = "main" if marks[i] == "mixed" else None
        covered = [False] * n
        for i in range(1, n):
            covered[i] = covered[parent[i]] or marks[i] in ("beside", "mixed")
        if all(covered[i] for i in articles):
            for i in around:
                marks[i] = "main" if tags[i] == "article" else None
    out = ["none"] * n
    for i in range(1, n):
        above = out[parent[i]]
        own = "side" if marks[i] in ("beside", "mixed") else marks[i]
        out[i] = above if above == "side" else own or above
    return out


class ContentModel:
    """Potentials of evidence and of parent-child pairs, from counts on labelled pages."""

    def __init__(self, counts: dict[tuple[str, str, int], int]):
        total: Counter = Counter()
        values: dict[str, set[str]] = {"region": {"none", "side", "main"}, "length": {"none", "short", "medium", "long"},
                                       "links": {"none", "some", "most"},
                                       "tag": {"heading", "text", "list", "box"}, "parent": {"0", "1"}}
        for (kind, _, label), n in counts.items():
            total[kind, label] += n
        self.weight = {}
        for kind, known in values.items():
            for value in known:
                chances = []
                for label in (0, 1):
                    # A parent's class is given, so its potential is P(child | parent).
                    seen = counts.get((kind, value, label), 0)
                    of = (counts.get((kind, value, 0), 0) + counts.get((kind, value, 1), 0) if kind == "parent"
                          else total[kind, label])
                    even = 1 / (2 if kind == "parent" else len(known))
                    chances.append((1 - DOUBT[kind]) * (seen / of if of else even) + DOUBT[kind] * even)
                self.weight[kind, value] = tuple(chances)

    def marginals(self, page: Page) -> list[float]:
        """Each element's probability of being content, by sum-product."""
        (p00, p01), (p10, p11) = self.weight["parent", "0"], self.weight["parent", "1"]
        parent, n = page.parent, len(page.parent)
        up0, up1 = [1.0] * n, [1.0] * n  # own evidence times the children's messages
        for i, looks in enumerate(page.looks()):
            for look in looks:
                w0, w1 = self.weight[look]
                up0[i] *= w0
                up1[i] *= w1
        sent0, sent1 = [1.0] * n, [1.0] * n
        for i in range(n - 1, 0, -1):
            a, b = up0[i], up1[i]
            m0, m1 = p00 * a + p01 * b, p10 * a + p11 * b
            scale = 1 / (m0 + m1)
            sent0[i], sent1[i] = m0 * scale, m1 * scale
            j = parent[i]
            a, b = up0[j] * sent0[i], up1[j] * sent1[i]
            scale = 1 / (a + b)
            up0[j], up1[j] = a * scale, b * scale
        out = [up1[0] / (up0[0] + up1[0])] * n
        for i in range(1, n):
            j = parent[i]
            # The parent's belief without what this element told it.
            a, b = (1 - out[j]) / sent0[i], out[j] / sent1[i]
            d0, d1 = a * p00 + b * p10, a * p01 + b * p11
            a, b = d0 * up0[i], d1 * up1[i]
            out[i] = b / (a + b)
        return out

    def main_text(self, source: str) -> str:
        page = Page(source)
        chances = self.marginals(page)
        return " ".join(run for element, run in page.runs if chances[element] >= 0.5)


def fit_content_model(pages: DataFrame, html_column: str = "html", training_pages: int = 4000) -> ContentModel:
    """Count potentials on labelled pages.

    At most ``training_pages`` different pages that declare their article are used,
    those whose content has the smallest hashes.  Without any, only the doubts speak.
    """
    source = exchange.quoted(html_column).cast("string")
    labelled = (pages.select(source.alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
                .withColumn("order", F.xxhash64("html")))
    # Rank the hashes alone, so that no task gathers whole pages.
    last = labelled.select("order").distinct().orderBy("order").limit(training_pages).agg(F.max("order")).first()[0]
    chosen = labelled.where(F.col("order") <= F.lit(last)).dropDuplicates(["order"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for source in batch["html"].to_pylist():
                page = Page(source)
                labels = page.labels()
                if labels is None:
                    continue
                for i, label in enumerate(labels[1:], 1):
                    counts["parent", str(labels[page.parent[i]]), label] += 1
                # Once as it is and once as if nothing declared the article.
                for _ in range(2):
                    for looks, label in zip(page.looks(), labels):
                        counts.update((kind, value, label) for kind, value in looks)
                    page.region = ["none" if r == "main" else r for r in page.region]
        kinds, values, labels = zip(*counts) if counts else ((), (), ())
        yield pa.record_batch({"kind": pa.array(kinds, pa.string()), "value": pa.array(values, pa.string()),
                               "label": pa.array(labels, pa.int32()), "n": pa.array(counts.values(), pa.int64())})

    totals = (chosen.mapInArrow(count, "kind string, value string, label int, n long")
              .groupBy("kind", "value", "label").agg(F.sum("n").alias("n")))
    return ContentModel({(r["kind"], r["value"], r["label"]): r["n"] for r in totals.collect()})


def extract_main_text(pages: DataFrame, model: ContentModel | None = None, id_column: str = "page_id",
                      html_column: str = "html", keep: Sequence[str] = ("url",)) -> DataFrame:
    """Extract the article of each page.

    Returns the id, the columns in ``keep``, text and n_chars.  Text is that of
    the elements which are more likely content than not, with character
    references decoded, white space within a block turned into one space and
    blocks joined by one.

    Null and empty pages give an empty text; text outside any element counts as
    the page's own.  Repeated rows are treated alike.  An empty table gives an
    empty table.
    """
    model = model or fit_content_model(pages, html_column)
    carried = exchange.Carried(pages, id_column, html_column, keep)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(source) for source in batch["text"].to_pylist()]
            yield from exchange.with_results(pa.Table.from_batches([batch]), {
                "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(np.fromiter(map(len, texts), np.int64, len(texts)))}).to_batches()

    schema = carried.schema("text string, n_chars long")
    return carried.named(carried.frame.mapInArrow(extract, schema), ["text", "n_chars"])


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
