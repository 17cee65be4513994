"""The main text of web pages, from parser events and the density of text between tags.

The standard library's parser reports tags and text as it reads the page. Text
between two block tags is a line. A line's ratio of text to tags, smoothed with
its neighbours' by a Gaussian, tells running text from the rest; the lines
above a threshold mark the page's content regions. All lines of the element
that holds those regions make up the text, so a short paragraph or a headline
stays, while menus, headers, footers, sidebars, notices, adverts, forms and
reader comments are left out wherever they stand.

A compound name says what a part of the page is by its last word: a
``cookie-notice`` is a notice, but ``social-history`` is history. Where only an
earlier word speaks against a part, its links decide. An article's own header
is its headline.

Null and empty pages, and pages without such text, give an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderstar.llm.tables import read

#: Elements that never hold article text.
LEFT_OUT = set("head script style noscript template svg nav footer aside form button select textarea iframe "
               "dialog menu object canvas audio video".split())
#: Last words of an element's class, id or role that say the same.
LEFT_OUT_NAMES = set("ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice "
                     "popup modal newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs "
                     "footer header masthead comment comments replies disqus share sharing social related "
                     "search login signup toolbar widget complementary contentinfo".split())
#: Words behind them that only say how a part is shown.
SHAPES = set("area bar block body box button buttons card column container content form group icons inner item items "
             "left links list outer panel region right row section slot top unit widget wrap wrapper".split())
ARTICLE_WORDS = set("article entry post story".split())
#: Elements that begin and end a line.
BLOCKS = set("html body article main section header div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody "
             "tfoot tr td th caption blockquote pre figure figcaption address hr details summary center".split())
CONTENT = {"article", "main"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag is often missing: a new line ends them, and they hold no other blocks.
LOOSE = set("p li dt dd tr td th h1 h2 h3 h4 h5 h6".split())
SIGMA, RADIUS, THRESHOLD = 1.0, 2, 0.5


@lru_cache(4096)
def _said(names: str, inside: bool) -> int:
    """What names say about an element: 2 to leave it out, 1 to do so if it is mostly links, else 0.

    ``inside`` tells that it stands in an article.
    """
    found = 0
    for name in names.lower().split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        while len(words) > 1 and words[-1] in SHAPES:
            words.pop()
        if not words or words[-1] == "header" and (inside or ARTICLE_WORDS & set(words)):
            continue
        found = max(found, 2 if words[-1] in LEFT_OUT_NAMES else int(bool(LEFT_OUT_NAMES & set(words))))
    return found


class _Lines(HTMLParser):
    """Collects lines as (text, tags, characters in links, path of open elements or None if left out)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, tuple[int, ...] | None]] = []
        self.open: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        self.tags = self.linked = self.links = self.number = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            said = max((x for _, _, x in self.open), default=0)
            out = said == 2 or (said == 1 and 2 * self.linked > len(text))
            path = None if out else tuple(n for tag, n, _ in self.open if tag not in LOOSE)
            self.lines.append((text, self.tags, self.linked, path))
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag == "a":
            self.links += 1
        inside = any(t in CONTENT for t, _, _ in self.open)
        said = 0
        if tag not in ("html", "body", *CONTENT) and not (tag == "header" and inside):
            said = _said(" ".join(v for k, v in attrs if v and k in ("class", "id", "role")), inside)
        if tag in LEFT_OUT or (tag == "header" and not inside):
            said = 2
        if tag not in BLOCKS and (tag in VOID or said < 2):
            return
        self._end_line()
        if tag in VOID:
            return
        if tag in LOOSE and self.open and self.open[-1][0] == tag:
            self.open.pop()
        self.number += 1
        self.open.append((tag, self.number, said))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.links = max(0, self.links - 1)
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._end_line()
                del self.open[i:]
                return
            if tag in LOOSE and self.open[i][0] not in LOOSE:
                break
        if tag in BLOCKS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.links:
            self.linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def main_text(html: str) -> str:
    """The article's lines, in page order, one under the other."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = parser.lines
    usable = np.array([path is not None for *_, path in lines], bool)
    if not usable.any():
        return ""
    ratio = np.array([max(0, len(text) - linked) / max(1, tags) for text, tags, linked, _ in lines]) * usable
    kernel = np.exp(-0.5 * (np.arange(-RADIUS, RADIUS + 1) / SIGMA) ** 2)
    smooth = np.convolve(np.pad(ratio, RADIUS), kernel / kernel.sum(), "valid")
    dense = usable & (smooth >= THRESHOLD * smooth[usable].mean())
    holder = _common([lines[i][3] for i in np.flatnonzero(dense)])
    return "\n".join(text for text, _, _, path in lines if path is not None and path[:len(holder)] == holder)


def _common(paths: list[tuple[int, ...]]) -> tuple[int, ...]:
    """The elements that all paths lie in."""
    first, last = min(paths), max(paths)
    n = 0
    while n < min(len(first), len(last)) and first[n] == last[n]:
        n += 1
    return first[:n]


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for each row of ``pages`` (page_id, url, html)."""
    rows = pages.select(pages["page_id"].alias("page_id"), pages["url"].alias("url"), pages["html"].alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "") for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return rows.mapInArrow(run, rows.drop("html").schema.add("text", "string").add("n_chars", "long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(read(spark, sf_dir, "pages"))
