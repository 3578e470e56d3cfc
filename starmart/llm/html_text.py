"""Main text of web pages by tree scoring.

Every text block passes points for its length and commas to the elements
around it, fewer the more of it is link text. The element with most points
holds the article, or the one around it that has nearly all text; siblings
that are not mostly links belong to it too. Navigation,
adverts, forms, comments and the like are left out before scoring.

Pages are parsed as browsers do as far as this needs: unclosed and
misnested tags are common.
"""

from __future__ import annotations

import re
import sys
from html import unescape

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.S
)
# The content of these is never markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Elements that never hold article text.
LEFT_OUT = RAW | {
    "head", "nav", "footer", "aside", "form", "button", "select", "option", "menu", "dialog", "svg", "canvas", "object", "video", "audio",
}
# Names of such parts; a name like "has-sidebar" says what surrounds the element.
LEFT_OUT_NAMES = re.compile(
    r"(?:class|id|role)\s*=\s*(?:\"[^\"]*|'[^']*|)(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|site-?header|sponsor\w*|promo\w*|banner|cookies?|consent|notice|"
    r"sidebar|comments?|disqus|respond|footer|masthead|menu|nav|navbar|navigation|breadcrumbs?|share|sharing|social|related|"
    r"popup|modal|newsletter|subscribe|complementary|contentinfo)(?![a-z])",
    re.I,
)
# An element named "header" outside an article is the site's.
SITE_HEADER = re.compile(r"id\s*=\s*[\"']?header(?![\w-])", re.I)
# Elements that a page marks as its article; the best container is widened to the one around it.
ARTICLES = {"article", "main"}
# A new element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Characters outside links and headings that are enough for an article beside doubtful elements, or half of what these have.
ENOUGH_TEXT = 80
# Elements around a block that get points for it, each half as many as the one inside it.
LEVELS = 20
# A sibling of a marked article belongs to it from this share of its points.
SIBLING_SHARE = 0.2
# Without a marked article, the best container is widened until it holds this share of the page's text outside links.
WHOLE_SHARE = 0.9
# A sibling of the best container belongs to the article unless more than this share of its text is in links.
MAX_LINKED = 0.5


class Page:
    """Elements by number: parent, tag, points, and how much of their text is in links; and the text blocks in order."""

    def __init__(self):
        self.parent, self.tag, self.points, self.chars, self.linked = [-1], ["html"], [0.0], [0], [0]
        self.doubtful: set[int] = set()  # left out unless they wrap the article
        self.blocks: list[tuple[int, str, int]] = []

    def summed(self, values: list[float]) -> list[float]:
        """Each element's value plus those of all elements inside it. Children come after their parents."""
        for node in range(len(values) - 1, 0, -1):
            values[self.parent[node]] += values[node]
        return values

    def leave_out(self) -> None:
        """Drop the blocks of doubtful elements, but not of those that wrap the article.

        If there is an article or enough running text beside the doubtful
        elements, that is the page's, and all of them go: comments and teasers
        may be longer, and articles themselves. Else the one with most to
        offer wraps it, and is searched in the same way.
        """
        if not self.doubtful:
            return
        zone = [0] * len(self.tag)  # the innermost doubtful element around each element
        inside: dict[int, list[int]] = {0: []}
        text, articles = [0] * len(self.tag), [0] * len(self.tag)
        for node in range(1, len(self.tag)):
            zone[node] = node if node in self.doubtful else zone[self.parent[node]]
            if zone[node] == node:
                inside[node] = []
                inside[zone[self.parent[node]]].append(node)
            articles[zone[node]] += self.tag[node] in ARTICLES
        for holder, block, linked in self.blocks:
            text[zone[holder]] += 0 if self.tag[holder] in HEADINGS else max(len(block) - linked, 0)
        all_text, all_articles = (self.summed(list(v)) for v in (text, articles))
        kept, here = {0}, 0
        while inside[here]:
            best = max(inside[here], key=lambda n: (all_articles[n] > 0, all_text[n]))
            if articles[here] or text[here] >= min(ENOUGH_TEXT, all_text[best] / 2):
                break
            here = best
            kept.add(here)
        self.blocks = [b for b in self.blocks if zone[b[0]] in kept]

    def score(self) -> None:
        """Pass the blocks' points to the elements around them."""
        for holder, text, linked in self.blocks:
            points = (1 + text.count(",") + text.count("、") + min(len(text) / 100, 3)) * (1 - min(linked / len(text), 1))
            self.chars[holder] += len(text)
            self.linked[holder] += linked
            node = self.parent[holder] if self.tag[holder] in HEADINGS | {"p", "li", "pre"} else holder
            for level in range(LEVELS):
                if node < 0:
                    break
                self.points[node] += points / 2 ** level
                node = self.parent[node]
        self.summed(self.chars)
        self.summed(self.linked)


def parse(html: str) -> Page:
    """Read a page's elements and text blocks, without those left out."""
    page = Page()
    stack, is_open = [0], {"html": 1}
    outer = [0]  # places in the stack of elements that aren't inline
    pieces: list[str] = []
    # No tag ends after the last ">".
    last = html.rfind(">") + 1
    hidden_at, link_at, linked, at = 0, 0, 0, 0  # depths of the outermost left-out element and link, 0 if none

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            page.blocks.append((block_around(), text, linked))
        pieces.clear()
        linked = 0

    def block_around() -> int:
        return stack[outer[-1]]

    def innermost(tag: str) -> int:
        return next(i for i in range(len(stack) - 1, -1, -1) if page.tag[stack[i]] == tag)

    def close(down_to: int) -> None:
        nonlocal hidden_at, link_at
        if outer[-1] >= down_to:
            flush()
        while outer[-1] >= down_to:
            outer.pop()
        for n in stack[down_to:]:
            is_open[page.tag[n]] -= 1
        del stack[down_to:]
        hidden_at = 0 if hidden_at >= len(stack) + 1 else hidden_at
        link_at = 0 if link_at >= len(stack) + 1 else link_at

    def take(text: str) -> None:
        nonlocal linked
        if text and not hidden_at:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text.strip()) if link_at else 0

    while found := _TAG.search(html, at, max(at, last)):
        take(html[at:found.start()])
        at = found.end()
        if found[0].startswith("<!--") and not found[0].endswith("-->"):
            at = len(html)
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if is_open.get(tag) and tag != "html":
                close(innermost(tag))
            continue
        if tag in VOID:
            if tag == "br":
                take(" ")
            elif tag == "hr":
                flush()
            continue
        if tag not in INLINE:
            if is_open.get("p"):
                close(innermost("p"))
            elif tag in ENDS and page.tag[block_around()] in ENDS[tag]:
                close(outer[-1])
            flush()
        named = tag not in ARTICLES and tag != "body" and bool(found[3]) and bool(LEFT_OUT_NAMES.search(found[3]))
        hides = tag in LEFT_OUT and tag != "form" or ((tag == "header" or SITE_HEADER.search(found[3] or "")) and not any(is_open.get(a) for a in ARTICLES)) or (
            named and tag in INLINE
        )
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
        page.parent.append(block_around())
        page.tag.append(tag)
        for column in (page.points, page.chars, page.linked):
            column.append(0)
        stack.append(len(page.tag) - 1)
        if tag not in INLINE:
            outer.append(len(stack) - 1)
        if tag == "form" or named:
            page.doubtful.add(stack[-1])
        is_open[tag] = is_open.get(tag, 0) + 1
        hidden_at = hidden_at or (len(stack) if hides else 0)
        link_at = link_at or (len(stack) if tag == "a" else 0)
    take(html[at:].partition("<!--")[0])
    flush()
    page.leave_out()
    page.score()
    return page


def main_text(html: str) -> str:
    """The article's blocks, one a line; empty if the page has no text outside what is left out."""
    page = parse(html)
    if not page.blocks:
        return ""
    score = [p * (1 - k / c) if c else 0.0 for p, c, k in zip(page.points, page.chars, page.linked)]
    best = max(range(len(score)), key=lambda n: (score[n], n))
    around = best
    while around >= 0 and page.tag[around] not in ARTICLES:
        around = page.parent[around]
    marked = around >= 0
    best = around if marked else best
    plain = [c - k for c, k in zip(page.chars, page.linked)]
    while not marked and page.parent[best] >= 0 and plain[best] < WHOLE_SHARE * plain[0]:
        best = page.parent[best]
    wanted = [False] * len(score)
    for node, parent in enumerate(page.parent):  # parents come before their children
        sibling = node and parent == page.parent[best] and (
            score[node] >= SIBLING_SHARE * score[best] > 0 if marked else page.linked[node] <= MAX_LINKED * page.chars[node]
        )
        wanted[node] = node == best or sibling or parent >= 0 and wanted[parent]
    return "\n".join(text for holder, text, _ in page.blocks if wanted[holder])


def extracted(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the html and of any earlier ``text``. A null page has no text.

    Repeated rows each have a row, and an empty table gives an empty one.
    """
    source = pages.drop("text") if html_column != "text" else pages
    kept = source.drop(html_column)
    names = kept.columns

    def extract(batches):
        import pyarrow as pa

        for batch in batches:
            texts = pa.array([main_text(h or "") for h in batch.column(html_column).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), texts], [*names, "text"])

    return source.mapInArrow(extract, kept.withColumn("text", F.lit("")).schema)
