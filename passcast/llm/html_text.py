"""Main text of web pages by the distribution of text over their lines.

Markup is stripped into lines, one for each block element.  The lengths of the
lines, without their links, are summed over sliding windows.  The article lies
between the surge where these sums rise over a threshold and the dive where
they fall for good; every line between them stays, short ones too.  Elements
that surround articles (menus, adverts and so on) are left out before, and an
article element that holds this part sets its exact ends.
"""

import re
import sys
from html import unescape

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_LINES = 3
DENSE = 80  # characters in a window, about a short sentence
SHORT = 25
# Elements whose content is no text of the page.
SKIPPED = frozenset("script style noscript template svg math iframe object canvas video audio select textarea button "
                    "title".split())
# Elements that hold what surrounds an article.
ALWAYS_AROUND = frozenset("nav footer dialog menu head".split())
OFTEN_AROUND = frozenset("header aside form".split())
# Words in a class, id or role that mark such content in other elements.
AROUND_WORDS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                         "consent cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
                         "notice notices popup promo promoted related replies reply respond share sharing sidebar signup "
                         "social sponsor sponsored subscribe toolbar widget alert complementary contentinfo search".split())
COMMENT_WORDS = frozenset("comment comments reply replies".split())
# Elements that don't break a line.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 "
                           "h4 h5 h6 header hr main menu nav ol p pre section table ul".split())

# Lines that belong to an article at its ends, however short.
SOLID = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre figcaption dd".split())

NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
REST = re.compile(r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?""")
DISPLAY_NONE = re.compile(r"display\s*+:\s*+none")
# How sure it is that an element surrounds the article.
MAYBE, LIKELY, SURE = 1, 2, 3


def surrounds(tag: str, attributes: str, in_article: bool) -> int:
    """How sure it is that an element surrounds the article, 0 if nothing says so."""
    if tag in ALWAYS_AROUND:
        return SURE
    found = (MAYBE if tag == "form" else 0 if tag == "header" and in_article else LIKELY) if tag in OFTEN_AROUND else 0
    if not attributes or tag in ("html", "body"):
        return found
    for name, value in ATTRIBUTE.findall(attributes.lower()):
        value = value.strip("\"'").strip()
        if (name == "hidden" and value in ("", "hidden") or name == "aria-hidden" and value == "true"
                or name == "style" and DISPLAY_NONE.search(value)):
            return SURE
        if name not in ("class", "id", "role"):
            continue
        for names in value.split():
            words = set(re.split(r"[^a-z]+", names))
            if words & COMMENT_WORDS and (names in COMMENT_WORDS or tag not in SOLID):
                return SURE
            if tag not in ("article", "main") and words & AROUND_WORDS:
                # A name such as "share-price" or "has-sidebar" only hints at it.
                found = max(found, LIKELY if names in AROUND_WORDS else MAYBE if tag not in SOLID and tag not in INLINE else 0)
    return found


class Page:
    """Lines of a page, with the surroundings and article elements that they lie in.

    ``lines`` holds text, length without links, whether it is solid, and the
    numbers of the innermost surrounding and article element (0 for none).
    """

    def __init__(self, html: str):
        self.lines = []
        self.around, self.articles = [(0, 0)], [(0, 0)]  # number of the outer one; certainty or surrounding
        self._text, self._linked = [], 0
        self._open, self._blocks, self._count = [], [], {}
        self._now = (0, 0)
        self._read(html)

    def _end_line(self):
        line = " ".join(unescape("".join(self._text)).split())
        if line:
            tag = self._open[self._blocks[-1]][0] if self._blocks else ""
            self.lines.append((line, max(0, len(line) - self._linked), tag in SOLID, *self._now))
        self._text.clear()
        self._linked = 0

    def _add(self, text):
        self._text.append(text)
        if self._count.get("a"):
            self._linked += len(text)

    def _close(self, down_to):
        while len(self._open) > down_to:
            tag, self._now = self._open.pop()
            self._count[tag] -= 1
            if self._blocks and self._blocks[-1] == len(self._open):
                self._blocks.pop()

    def _read(self, html):
        position = 0
        while True:
            start = html.find("<", position)
            self._add(html[position:start if start >= 0 else len(html)])
            if start < 0:
                break
            name = NAME.match(html, start)
            if not name:
                if html.startswith("<!--", start):
                    end, size = html.find("-->", start + 4), 3
                elif html.startswith(("<!", "<?", "</"), start):
                    end, size = html.find(">", start), 1
                else:
                    self._add("<")
                    end, size = start, 1
                if end < 0:
                    break
                position = end + size
                continue
            rest = REST.match(html, name.end())
            end = rest.end() if rest else html.find(">", name.end()) + 1
            if not end:
                break  # a tag that never ends
            position = self._tag(html, name[2].lower(), bool(name[1]), html[name.end():end - 1], end)
        self._end_line()

    def _tag(self, html, tag, closing, attributes, position):
        """Take in a tag; returns where the text goes on."""
        empty = attributes.endswith("/") and (len(attributes) == 1 or attributes[-2] in " \t\n\"'")  # not in href=/
        if tag == "br":
            self._add(" ")
        elif tag not in INLINE:
            self._end_line()
        if closing:
            if self._count.get(tag):
                at = len(self._open) - 1
                while self._open[at][0] != tag:
                    at -= 1
                if self._open[at][1] != self._now:
                    self._end_line()
                self._close(at)
        elif tag in SKIPPED:
            if not empty:
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, position)
                return html.find(">", end.end()) + 1 or len(html) if end else len(html)
        elif tag not in VOID and not empty:
            if tag in ENDS_PARAGRAPH and self._blocks and self._open[self._blocks[-1]][0] == "p":
                self._close(self._blocks[-1])
            around, article = self._now
            sure = surrounds(tag, attributes, article > 0)
            if sure:
                self._end_line()
            if tag not in INLINE:
                self._blocks.append(len(self._open))
            self._open.append((tag, self._now))
            self._count[tag] = self._count.get(tag, 0) + 1
            if sure:
                self.around.append((around, sure))
                around = len(self.around) - 1
            if tag in ("article", "main") and sure != SURE:
                self.articles.append((article, around))
                article = len(self.articles) - 1
            self._now = around, article
        return position

    def _sizes(self, field, outer, counted):
        """Text without links in each surrounding or article element, inner ones included."""
        sizes = [0] * len(outer)
        for line in self.lines:
            if counted[line[3]]:
                sizes[line[field]] += line[1]
        for number in range(len(outer) - 1, 0, -1):
            sizes[outer[number][0]] += sizes[number]
        return sizes

    def unsurrounded(self) -> list:
        """The lines outside of all surroundings.

        What only may surround the article doesn't if it holds most of the
        text, and nothing likely to does if it holds an article element with
        most of the text.
        """
        free = [True] * len(self.around)
        for number, (outer, sure) in enumerate(self.around):
            free[number] = free[outer] and sure != SURE
        sizes, articles = self._sizes(3, self.around, free), self._sizes(4, self.articles, free)
        wraps = [sure == MAYBE and 2 * size > sizes[0] for (_, sure), size in zip(self.around, sizes, strict=True)]
        for (_, around), size in zip(self.articles[1:], articles[1:], strict=True):
            while around and 2 * size > sizes[0] and not (wraps[around] and self.around[around][1] == LIKELY):
                wraps[around] = True
                around = self.around[around][0]
        for number, (outer, sure) in enumerate(self.around):
            free[number] = free[outer] and (not sure or sure != SURE and wraps[number])
        return [line for line in self.lines if free[line[3]]]

    def article_of(self, lines) -> int:
        """The outermost article element that holds most of the text of some lines, 0 if none does."""
        sizes = [0] * len(self.articles)
        for line in lines:
            sizes[line[4]] += line[1] or 1
        for number in range(len(sizes) - 1, 0, -1):
            sizes[self.articles[number][0]] += sizes[number]
        return next((number for number in range(1, len(sizes)) if 2 * sizes[number] > sizes[0]), 0)

    def inside(self, lines, article: int) -> list:
        """Those of the lines that lie in an article element."""
        held = [number == article for number in range(len(self.articles))]
        for number in range(article + 1, len(held)):
            held[number] = held[self.articles[number][0]]
        return [line for line in lines if held[line[4]]]


def between_surge_and_dive(lines: list) -> list:
    """The run of lines whose windows exceed the threshold by most in sum; empty if no window does."""
    lengths = [line[1] for line in lines]
    half = WINDOW_LINES // 2
    best, ends, total, surge = 0, (0, 0), 0, 0
    for i in range(len(lengths)):
        if total <= 0:
            total, surge = 0, i
        total += sum(lengths[max(0, i - half):i + half + 1]) - DENSE
        if total > best or total == best > 0:
            best, ends = total, (surge, i + 1)
    start, end = ends
    # The windows reach over the ends; short lines there that are no paragraphs or headings belong to something else.
    while start < end and lengths[start] < SHORT and not lines[start][2]:
        start += 1
    while start < end and lengths[end - 1] < SHORT and not lines[end - 1][2]:
        end -= 1
    return lines[start:end]


def main_text(html: str | None) -> str:
    """The article of a page: blocks in order, joined by an empty line; empty for a null page."""
    page = Page(html or "")
    lines = page.unsurrounded()
    found = between_surge_and_dive(lines)
    article = page.article_of(found or [line for line in lines if line[4]])
    if article:
        found = page.inside(lines, article)
    return "\n\n".join(line[0] for line in found or lines)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The pages with ``main_text`` added, and their other columns kept.

    A null or empty page, and one without an article, has an empty text.
    Pages are read whole, one by one; repeated rows give repeated results.
    """
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("main_text", extract(html_col))
