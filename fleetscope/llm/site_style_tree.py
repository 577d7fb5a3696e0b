"""Main text of web pages by a style tree per site.

The pages of a host are merged into one tree: elements that share a path of
tags and classes are one node.  Two things are counted at a node over all
pages: how its children are laid out, and the texts it holds.  Where they
differ from page to page their entropy is high, and the node matters; where a
site repeats itself it is low.  Branches of low importance are removed from
every page of the host.

What a page declares counts before statistics: menus, footers, forms and the
like have no importance, unless the page's article stands in them.  Within
articles the counts decide as elsewhere, but an article that a site shows on
many pages counts once, so copies don't make it look like boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.texts import slices, staged

SLICE_BYTES = 4 << 20
#: Branches seen on fewer pages of a host are kept: their entropy says little.
MIN_PAGES = 8
#: Importance, 0 to 1, below which a branch goes; and the share of it that the texts have, the layout has the rest.
MIN_IMPORTANCE, TEXT_SHARE = 0.3, 0.8

INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
ENDS_ITSELF = {"li", "dt", "dd", "tr", "td", "th", "option"}
ARTICLE = {"article", "main"}
#: Elements whose text nobody reads, and those that don't hold the article unless it visibly stands in them.
HIDDEN = {"head", "script", "style", "noscript", "template", "select", "option", "textarea", "svg", "iframe", "object",
          "canvas", "audio", "video"}
DROPPED = {"nav", "footer", "aside", "button", "dialog", "menu"}
DROPPED_OUTSIDE = {"header"}
#: Classes, roles and ids that name such parts.  They count as a whole: "no-sidebar" is no "sidebar".
NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "menu", "nav",
         "navbar", "navigation", "breadcrumb", "breadcrumbs", "sidebar", "footer", "cookie", "cookies", "consent",
         "notice", "notices", "comment", "comments", "share", "social", "related", "newsletter", "subscribe", "popup",
         "modal", "complementary", "contentinfo", "search", "main-nav", "main-menu", "nav-menu", "site-nav",
         "site-footer", "page-footer", "cookie-banner", "cookie-notice", "related-posts", "social-share"}
#: Elements whose id names a part of the page; those of headings and the like are made from titles.
BOXES = {"div", "ul", "ol", "table", "section"}
#: A form or named part with so much of the text around it wraps the article.
MOST = 0.8


class Page(HTMLParser):
    """Reads a page into blocks (path, in an article, text) and the layout of every element, without declared boilerplate.

    What is boilerplate is settled when the page has been read, since an
    element that holds the page's article is none, whatever it is called.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, element, hidden
        # Of every element, the page itself being the first: its parent, the article around it, style, path and mark.
        self.parent, self.article, self.style, self.path, self.mark = [0], [0], [""], [""], [""]
        self.articles: list[int] = []
        self.text: list[str] = []
        self.found: list[tuple[int, str]] = []
        self.feed(html)
        self.close()
        self.flush()
        dropped = self.dropped()
        self.blocks = [(self.path[i], self.article[i] > 0, text) for i, text in self.found if not dropped[i]]
        self.children: dict[str, list[str]] = {}
        for i in range(1, len(dropped)):
            if not dropped[i]:
                self.children.setdefault(self.path[self.parent[i]], []).append(self.style[i])

    def flush(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text = []
            if text:
                self.found.append((self.open[-1][1], text))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            if attrs and not self.open[-1][2] and self.named(tag, attrs):
                self.push(tag, attrs)
            return
        if tag in VOID:
            self.text.append(" ")
            return
        # A new block ends an open paragraph, a new list item or cell the one before.
        if self.open[-1][0] == "p" or tag in ENDS_ITSELF and self.open[-1][0] == tag:
            self.flush()
            self.open.pop()
        self.push(tag, attrs)

    def named(self, tag: str, attrs: list) -> bool:
        for k, v in attrs:
            if v and (k in ("class", "role") and not NAMES.isdisjoint(v.lower().split())
                      or k == "id" and tag in BOXES and v.lower() in NAMES
                      and not (tag == "section" and self.article[self.open[-1][1]])):
                return True
        return False

    def push(self, tag: str, attrs: list) -> None:
        self.flush()
        _, above, hidden = self.open[-1]
        number, article = len(self.parent), self.article[above]
        hidden = hidden or tag in HIDDEN
        mark = ("hidden" if hidden else "part" if tag in DROPPED or tag in DROPPED_OUTSIDE and not article
                else "wrapper" if tag == "form" or attrs and tag not in ("html", "body") and self.named(tag, attrs) else "")
        if tag in ARTICLE and not hidden:
            article = number
            self.articles.append(number)
        # Classes with a number mostly name the one page, as in "postid-7"; they would part it from its site.
        style = tag + "".join(f".{name}" for k, v in attrs if k == "class" and v for name in v.split()
                              if not any(map(str.isdigit, name)))
        self.parent.append(above)
        self.article.append(article)
        self.style.append(style)
        self.path.append(f"{self.path[above]}/{style}")
        self.mark.append(mark)
        self.open.append((tag, number, hidden))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self.flush()
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)

    def above(self, i: int) -> set[int]:
        """The element and all that hold it."""
        out = {i}
        while i:
            i = self.parent[i]
            out.add(i)
        return out

    def dropped(self) -> list[bool]:
        """Of every element, whether it is boilerplate."""
        sizes = [0] * len(self.parent)
        for i, text in self.found:
            sizes[i] += len(text)
        for i in range(len(sizes) - 1, 0, -1):
            if self.mark[i] != "part":
                sizes[self.parent[i]] += sizes[i]
        # The page's article is the longest, or the one within it that has most of its text.
        holds = {0}
        if self.articles:
            best = max(self.articles, key=sizes.__getitem__)
            for i in self.articles:
                if self.article[self.parent[i]] == best and 2 * sizes[i] > sizes[best]:
                    best = i
            holds = self.above(best)
        out = [False] * len(sizes)
        for i in range(1, len(sizes)):
            mark, above = self.mark[i], self.parent[i]
            if out[above] or mark == "hidden":
                out[i] = True
            elif mark and i not in holds:
                around = self.article[above]
                wraps = mark == "wrapper" and (around or not self.articles) and sizes[i] >= MOST * sizes[around]
                out[i] = not wraps
        return out


def host(url: str):
    """The host of a URL column, in lower case; an empty text where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_branches(pages: DataFrame) -> DataFrame:
    """Branches of low importance per site, from (site, html): site and their paths.

    Counts are summed within each task first, so a text that a large site
    repeats outside its articles is one row per task.  Texts in articles carry
    a hash of all that the page's articles say, by which copies are told.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        def digest(text: str) -> int:
            return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - 2**63

        for part in slices(batches, SLICE_BYTES, "html"):
            counts: Counter = Counter()
            for site, html in zip(part.column("site").to_pylist(), part.column("html").to_pylist()):
                page = Page(html)
                article = digest("\n".join(text for _, declared, text in page.blocks if declared))
                counts.update({(site, path, True, digest(text), article if declared else None)
                               for path, declared, text in page.blocks})
                counts.update((site, path, False, digest(" ".join(styles)), None) for path, styles in page.children.items())
            if counts:
                site, path, is_text, value, article = zip(*counts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(site), pa.array(path), pa.array(is_text), pa.array(value, pa.int64()),
                    pa.array(article, pa.int64()), pa.array(counts.values(), pa.int64())],
                    names=["site", "path", "is_text", "value", "article", "n"])

    seen = pages.mapInArrow(run, "site string, path string, is_text boolean, value long, article long, n long")
    value = ["site", "path", "is_text", "value"]
    once = seen.groupBy(*value, "article").agg(F.sum("n").alias("n")).withColumn(
        "n", F.when(F.col("article").isNull(), F.col("n")).otherwise(1))
    values = once.groupBy(*value).agg(F.sum("n").alias("n"))
    n = F.col("n")
    nodes = values.groupBy("site", "path", "is_text").agg(F.sum(n).alias("n"), F.sum(n * F.log(n)).alias("s"))
    nodes = staged(nodes.withColumn("importance", F.when(n < MIN_PAGES, 1.0).otherwise(1 - F.col("s") / n / F.log(n))), "site-nodes")
    # A branch has the texts of all nodes below it.
    steps = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(2), F.greatest(F.size(steps), F.lit(2))),
                        lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    texts = (nodes.where("is_text").select("site", F.explode(above).alias("path"), "n", "importance")
             .groupBy("site", "path").agg((F.sum(n * F.col("importance")) / F.sum(n)).alias("texts")))
    layout = nodes.where("NOT is_text").select("site", "path", F.col("importance").alias("layout"))
    both = texts.join(layout, ["site", "path"], "left")
    importance = TEXT_SHARE * F.col("texts") + (1 - TEXT_SHARE) * F.coalesce("layout", "texts")
    return both.where(importance < MIN_IMPORTANCE).groupBy("site").agg(F.collect_list("path").alias("low"))


def main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: page_id, url and text, the page's article.

    White space within a block becomes one space, and blocks are joined by a
    line end in page order.  Null, empty or textless pages have an empty
    text.  Pages without a host form one site.  Repeated rows and null ids
    stay; other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host("url").alias("site"))
    low = staged(site_branches(rows.select("site", "html")), "site-branches")
    joined = rows.join(low, "site", "left").select("page_id", "url", "html", "low")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES, "html"):
            texts = []
            for html, low in zip(part.column("html").to_pylist(), part.column("low").to_pylist()):
                low = {f"{path}/" for path in low or []}
                texts.append("\n".join([
                    text for path, _, text in Page(html).blocks
                    if not low or not any(f"{path}/".startswith(branch) for branch in low)]))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return joined.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
