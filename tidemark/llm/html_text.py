"""The main text of web pages, found where their hosts agree that it is.

Each page scores its containers (``article``, ``div``, ...) by the text that
they hold and votes for the best of them by path: the tags and classes from the
body down, without digits, so that ``div.post-17`` and ``div.post-18`` count as
one.  The votes are added up per host.  Every page is then read again, and the
text comes from the container that its host voted for most.  So a page whose
own layout misleads, for it is short or has a long advert, follows its host.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import prepare, read_table

# Elements that the reader of an article does not read.
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe math menu nav noscript object option script "
    "select style svg template textarea title video".split()
)
# Words in a class, id or role that mark an element as no part of the article.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising adsense alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disclaimer discussion disqus footer gdpr login masthead menu "
    "menubar modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo promotion promoted "
    "recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "subscription toolbar widget widgets".split()
)
# Words before which the furniture is elsewhere: "has-sidebar", "no-comments".
ABOUT = frozenset("has have no not with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start and end a block of text.
BLOCKS = HEADINGS | frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure header hgroup html li "
    "main ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements that no open paragraph, heading or phrase reaches into from outside.
BOXES = ("article", "div", "li", "main", "section", "td", "th")
# Elements that end one of their own kind, and the lists or tables inside which they do.
SIBLINGS = {
    **dict.fromkeys(("li",), (("li",), ("ul", "ol"))),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    "tr": (("tr",), ("table",)),
}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# How much a container counts for being what authors wrap articles in.
PRIOR = {"article": 2.0, "main": 1.6, "": 0.5}
# What a level of nesting between a container and a text takes from its score.
DEPTH = 0.8
# What the page's title inside a container adds to its score.
TITLED = 1.3
# Containers below this depth count as the one at this depth.
DEEPEST = 64
# Votes that a path needs, as a share of its host's pages: so a host has few.
AGREED = 0.05

_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _label(tag: str, attrs: dict) -> str:
    classes = sorted({re.sub(r"\d+", "", c) for c in (attrs.get("class") or "").split()} - {""})
    return ".".join([tag, *classes])


def _is_furniture(tag: str, attrs: dict) -> bool:
    """Whether an element's own attributes say that it is no part of the article."""
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in (attrs.get("style") or "").replace(" ", ""):
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in (attrs.get("role"), attrs.get("id"), *(attrs.get("class") or "").split()):
        words = {w.lower() for w in _WORDS.findall(name or "")}
        if words & FURNITURE and not words & ABOUT:
            return True
    return False


# Which text of an element counts.
NONE, TITLES, ALL = range(3)


class Page(HTMLParser):
    """The blocks of text of a page and the containers that they are in.

    ``paths`` and ``parents`` list the containers, each behind its parent; the
    first is the body.  ``blocks`` holds (container, text, linked characters,
    whether it is a main heading).  Furniture has no blocks.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.paths, self.parents, self.depths = [""], [-1], [0]
        self.blocks: list[tuple[int, str, int, bool]] = []
        self._open: list[tuple[str, int, int]] = []  # tag, container, which of its text counts
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False
        self.feed(html)
        self.close()
        self._end_block()

    def _top(self) -> tuple[str, int, int]:
        return self._open[-1] if self._open else ("", 0, ALL)

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            tag, container, _ = self._top()
            self.blocks.append((container, text, self._linked, tag == "h1"))
        self._parts, self._linked = [], 0

    def _close_to(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` is nearer."""
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] in tags:
                self._end_block()
                del self._open[k:]
                return
            if self._open[k][0] in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self._parts.append(" " if tag in ("br", "hr") else "")
            return
        if tag == "a":
            self._in_link = True
            return
        if tag in BLOCKS or tag in ("td", "th"):
            if tag in SIBLINGS:
                self._close_to(*SIBLINGS[tag])
            self._close_to(("p", *HEADINGS), BOXES)
            self._end_block()
            self._in_link = False
        elif tag == "body":
            self._open.clear()
        _, container, counts = self._top()
        attrs = dict(attrs)
        furniture = tag in SKIPPED or _is_furniture(tag, attrs)
        if tag not in BLOCKS and tag not in ("td", "th") and not furniture:
            return
        if furniture:
            counts = NONE
        elif tag == "header":
            # An article's own header holds its title, that of a page does not.
            counts = min(counts, TITLES if any(t == "article" for t, _, _ in self._open) else NONE)
        elif tag in HEADINGS and counts == TITLES:
            counts = ALL
        if counts == ALL and tag not in HEADINGS and tag not in ("html", "body", "p"):
            if self.depths[container] < DEEPEST:
                self.paths.append(f"{self.paths[container]}/{_label(tag, attrs)}")
                self.parents.append(container)
                self.depths.append(self.depths[container] + 1)
                container = len(self.paths) - 1
        self._open.append((tag, container, counts))

    def handle_endtag(self, tag):
        if tag == "a":
            self._in_link = False
        elif tag not in ("body", "html"):
            self._close_to((tag,), () if tag in BLOCKS or tag in ("td", "th") else BOXES)

    def handle_data(self, data):
        if self._top()[2] == ALL:
            self._parts.append(data)
            if self._in_link:
                self._linked += len(data)

    def scores(self) -> list[float]:
        """How well each container holds the page's text, and only that."""
        held, titled = [0.0] * len(self.paths), [False] * len(self.paths)
        for container, text, linked, title in self.blocks:
            held[container] += max(0, len(text) - 2 * linked)
            titled[container] |= title
        total = sum(held) or 1.0
        for k in range(len(held) - 1, 0, -1):
            held[self.parents[k]] += DEPTH * held[k]
            titled[self.parents[k]] |= titled[k]
        return [
            h / total * PRIOR.get(p.rpartition("/")[2].partition(".")[0], 1.0) * (TITLED if t else 1.0)
            for h, p, t in zip(held, self.paths, titled)
        ]

    def vote(self) -> str:
        """The path of the best container, the innermost of equals."""
        scores = self.scores()
        return self.paths[max(range(len(scores)), key=lambda k: (scores[k], k))]

    def text(self, agreed: list[str]) -> str:
        """The blocks inside the container that comes first in ``agreed``.

        A container counts only if it scores at least half as much as the
        page's own best, which is taken when there is none.
        """
        scores = self.scores()
        best: dict[str, float] = {}
        for path, score in zip(self.paths, scores):
            best[path] = best.get(path, 0.0) + score
        enough = max(scores) / 2
        chosen = next((p for p in agreed if best.get(p, -1.0) >= enough), None)
        if chosen is None:
            chosen = self.vote()
        inside = [False] * len(self.paths)
        for k, path in enumerate(self.paths):
            inside[k] = path == chosen or (k > 0 and inside[self.parents[k]])
        return "\n".join(text for container, text, _, _ in self.blocks if inside[container])


def _host(url):
    """The host of a URL in lower case, without ``www.``; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """The container paths that each host's pages agree on: ``host``, ``paths``.

    ``pages`` has ``host`` and ``html``.  ``paths`` starts with the one voted for
    most and holds only those with a share ``AGREED`` of the votes, so its length
    is bounded.
    """

    def votes(batches):
        import pyarrow as pa

        for batch in batches:
            paths = [Page(html or "").vote() for html in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    cast = pages.select("host", "html").mapInArrow(votes, "host string, path string")
    counts = cast.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("host").agg(F.sum("n").alias("total"))
    agreed = counts.join(totals, "host").where(F.col("n") >= AGREED * F.col("total"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "path")))
    return agreed.groupBy("host").agg(ranked["path"].alias("paths"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``.

    Blocks are joined by line breaks; white space inside a block, a ``<br>``
    included, becomes one space.  One row per input row: a null or empty page has
    an empty text, and so has one that is all furniture.  Pages without a URL
    count as one host.  Broken markup is read as far as it goes.
    """
    prepare(pages.sparkSession)
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), _host(F.col(url_col)).alias("host")
    )

    def texts(batches):
        import pyarrow as pa

        for batch in batches:
            found = [Page(h or "").text(p or []) for h, p in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.string())], ["page_id", "url", "text"])

    kind = rows.schema["page_id"].dataType.simpleString()
    both = rows.join(host_paths(rows), "host", "left").select("page_id", "url", "html", "paths")
    return both.mapInArrow(texts, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table, with its length."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
