"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one per block element, and parts that are never article text (menus, adverts, scripts, reader
comments) leave no line. Each line counts for the text it adds: nothing if it is mostly links, more if the page marks it as
article. Over sums of neighbouring lines a text shows as a plateau, which starts where the sums surge and ends where they dive.
Plateaus with little between them are one text. The largest is the article, and everything in it is kept.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundmart.llm.text import free_name
from fundmart.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: Neighbouring lines that are summed: a gap of as many lines without text ends a plateau.
LINES = 3
#: How much more a line counts inside an article tag, and the share of the article that another marked part must reach to belong to it.
ARTICLE_WEIGHT, LEAST_SHARE = 3, 0.25
#: Characters in a line that make it prose rather than a label.
PROSE = 60
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = {"br", "td", "th", "option"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
NEVER_TEXT = set(
    "aside button canvas datalist dialog footer head iframe menu nav noscript object script select style svg template textarea title".split()
)
ARTICLE = {"article", "main"}
#: Elements whose end tag may be left out: the start tags that end them, and the elements around them, whose end does so too.
OPEN_ENDED = {
    "p": (BLOCKS, BLOCKS - {"p"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "tbody", "tfoot"}, {"table"}),
    "td": ({"td", "th", "tr"}, {"table"}),
    "th": ({"td", "th", "tr"}, {"table"}),
}
#: Class, id and role names of parts around an article, and a number or further words behind them.
AROUND = re.compile(
    r"(?:ad|ads|advert|advertisement|alert|banner|breadcrumb|breadcrumbs|comment|comments|complementary|consent|contentinfo|cookie|"
    r"cookies|disqus|footer|gdpr|login|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|search|share|"
    r"sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)(?P<number>[-_]?\d+)?(?P<more>[-_].*)?",
    re.IGNORECASE,
)
SURELY, PERHAPS = 2, 1


class Part:
    """An element that is open, to tell where it ends."""

    def __init__(self, tag: str) -> None:
        self.tag, self.inner = tag, 0
        self.enders, self.around = OPEN_ENDED.get(tag, ((), {tag}))

    def ends_before(self, tag: str) -> bool:
        """Whether it ends where the element ``tag`` starts."""
        if not self.inner and tag in self.enders:
            return True
        self.inner += tag in self.around
        return False

    def ends_with(self, tag: str) -> bool:
        """Whether it ends at the end tag ``tag``, its own or that of an element around it."""
        if not self.inner and (tag == self.tag or tag in self.around):
            return True
        self.inner -= tag in self.around
        return False


class Line:
    """Text of one block: its pieces, characters in links, number of the article around it, and whether it perhaps is none."""

    def __init__(self, article: int, doubtful: bool) -> None:
        self.pieces: list[str] = []
        self.text, self.linked, self.article, self.doubtful = "", 0, article, doubtful


class LineReader(HTMLParser):
    """Collects the ``lines`` of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines = [Line(0, False)]
        self.skipped: Part | None = None
        self.doubtful: Part | None = None
        self.articles, self.depth, self.links = 0, 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        around = self._is_around(tag, attrs)
        if self.skipped:
            # An article that begins ends a part that was never closed.
            opens = tag in ARTICLE and not around and self.skipped.tag not in ARTICLE and not self.depth
            if not self.skipped.ends_before(tag) and not opens:
                return
            self.skipped = None
        if self.doubtful and self.doubtful.ends_before(tag):
            self.doubtful = None
        if tag not in VOID:
            if around == SURELY:
                self.skipped = Part(tag)
                self._new_line()
                return
            if around and not self.doubtful:
                self.doubtful = Part(tag)
        if tag in ARTICLE:
            self.articles += not self.depth
            self.depth += 1
        self.links += tag == "a"
        if tag in BLOCKS:
            self._new_line()
        elif tag in SPACES:
            self.lines[-1].pieces.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            own = tag == self.skipped.tag
            if not self.skipped.ends_with(tag):
                return
            self.skipped = None
            if own:
                return
        if self.doubtful and self.doubtful.ends_with(tag):
            self.doubtful = None
        self.depth = max(0, self.depth - (tag in ARTICLE))
        self.links = max(0, self.links - (tag == "a"))
        if tag in BLOCKS:
            self._new_line()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.lines[-1].pieces.append(data)
            self.lines[-1].linked += len(data) * bool(self.links)

    def _new_line(self) -> None:
        self.links = 0  # a link never spans blocks; forget one that was not closed
        self.lines.append(Line(self.articles if self.depth else 0, self.doubtful is not None))

    def _is_around(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """Whether an element surely or perhaps stands around an article. Names with further words, as in ad-free, leave a doubt."""
        if tag in NEVER_TEXT or tag == "header" and not self.depth:
            return SURELY
        if tag in ("html", "body"):
            return 0
        named = dict(attrs)
        if "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", ""):
            return SURELY
        names = " ".join(named.get(key) or "" for key in ("class", "id", "role")).split()
        found = [match for name in names if (match := AROUND.fullmatch(name))]
        if any(not match["more"] for match in found):
            return SURELY
        return PERHAPS if found or tag in ("form", "fieldset") else 0


def without_doubtful(lines: list[Line]) -> list[Line]:
    """The lines without forms and the like, unless these hold most of the page's text, as a form around the whole page does."""
    doubtful = [line for line in lines if line.doubtful]
    prose = any(len(line.text) >= PROSE and 2 * line.linked <= len(line.text) for line in doubtful)
    if prose and 2 * sum(len(line.text) for line in doubtful) > sum(len(line.text) for line in lines):
        return lines
    return [line for line in lines if not line.doubtful]


def find_plateaus(lines: list[Line]) -> list[tuple[int, int]]:
    """First line and line after the last of every text between a surge and a dive; an article tag is one text by itself."""
    added = [len(line.text) if line.article or 2 * line.linked <= len(line.text) else 0 for line in lines]
    plateaus: list[tuple[int, int]] = []
    start = None
    for at in range(len(lines) + 1):
        leaves = start is not None and (at == len(lines) or lines[at].article != lines[start].article)
        if leaves or start is not None and not sum(added[at : at + LINES]):
            plateaus.append((start, at))  # dive
            start = None
        if start is None and at < len(lines) and added[at]:
            start = at  # surge
    joined: list[tuple[int, int]] = []
    for start, end in plateaus:
        if joined and lines[joined[-1][0]].article == lines[start].article:
            before = joined[-1]
            between, first, second = (sum(len(line.text) for line in lines[a:b]) for a, b in ((before[1], start), before, (start, end)))
            if between < min(first, second) and not any(line.article for line in lines[before[1] : start] if not lines[start].article):
                joined[-1] = (before[0], end)
                continue
        joined.append((start, end))
    return joined


def main_text(html: str | None) -> str:
    """The article's blocks, joined by empty lines."""
    reader = LineReader()
    reader.feed(html if isinstance(html, str) else "")
    reader.close()
    for line in reader.lines:
        line.text = " ".join("".join(line.pieces).split())
    lines = without_doubtful([line for line in reader.lines if line.text])
    weights = {
        (start, end): sum(len(line.text) for line in lines[start:end]) * (ARTICLE_WEIGHT if lines[start].article else 1) for start, end in find_plateaus(lines)
    }
    if not weights:
        return ""
    best = max(weights, key=weights.__getitem__)
    # An article may be marked in several parts.
    parts = [p for p, weight in weights.items() if p == best or lines[p[0]].article and lines[best[0]].article and weight >= LEAST_SHARE * weights[best]]
    return "\n\n".join(line.text for start, end in parts for line in lines[start:end])


@F.pandas_udf(StringType())
def extract_main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def page_texts(pages: DataFrame) -> DataFrame:
    """``pages`` with their main ``text`` (empty if there is none, as for null html) and its length ``n_chars``.

    Returns page_id, url, text, n_chars. Each row is read by itself, so repeated rows get equal texts.
    """
    text = free_name(pages, "main_text")
    found = pages.withColumn(text, extract_main_text(F.coalesce("html", F.lit(""))))
    return found.select("page_id", "url", F.col(text).alias("text"), F.length(text).cast("long").alias("n_chars"))
