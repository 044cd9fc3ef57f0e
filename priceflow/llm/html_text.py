"""Main text of web pages by the maximum-scoring run of tokens.

Words score positive and tags negative. The weights are log-odds counted on labelled pages: those whose markup
names the content with an ``article`` or ``main`` element. One linear scan per page finds the contiguous region with the
highest score; what is known to be furniture inside it (menus, forms, adverts, comments) is left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that run inside a line of text; every other element starts and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the main text.
FURNITURE = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
# Elements whose start ends an open paragraph, by the HTML standard.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
# Elements whose start ends an open one of these kinds, as their end tags may be left out.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
}
# Words in class, id and role that mark such elements.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promotion related replies respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription toolbar widget".split()
)
# Words that may stand beside them in one name, as in "site-footer"; others, as in "has-sidebar", give the name another meaning.
PLAIN_NAMES = frozenset(
    "area article bar block bottom box button buttons container content entry form global header inner item items left link links list "
    "main page post posts primary right secondary section site social top wrap wrapper".split()
)
CONTENT = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

_NAME = re.compile(r"[a-z]+")


@lru_cache(maxsize=10_000)
def names_furniture(value: str) -> bool:
    """Whether one of the names in a class, id or role attribute marks an element as furniture."""
    names = (set(_NAME.findall(name)) for name in value.lower().split())
    return any(name & FURNITURE_NAMES and name <= FURNITURE_NAMES | PLAIN_NAMES for name in names)


@dataclass
class Block:
    """A stretch of text between block tags, and the tags before it."""

    tags: list[str]
    parts: list[str] = field(default_factory=list)
    content: bool = False
    furniture: bool = False

    @cached_property
    def words(self) -> list[str]:
        return "".join(self.parts).split()

    @property
    def text(self) -> str:
        return " ".join(self.words)


class PageParser(HTMLParser):
    """Cuts a page into blocks and notes whether each lies in content or furniture elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = [Block([])]
        self._open: list[tuple[str, bool, bool]] = []
        self._count: defaultdict[str, int] = defaultdict(int)  # of open elements by tag

    def updatepos(self, i: int, j: int) -> int:
        """Lines and columns aren't needed, so they aren't counted."""
        return j

    def _state(self) -> tuple[bool, bool]:
        return self._open[-1][1:] if self._open else (False, False)

    def _next_block(self) -> None:
        if self.blocks[-1].parts:
            self.blocks.append(Block([]))
        self.blocks[-1].content, self.blocks[-1].furniture = self._state()

    def _end(self, place: int) -> None:
        """End the open element at ``place`` and all inside it."""
        before, block = self._state(), False
        while len(self._open) > place:
            tag = self._open.pop()[0]
            self._count[tag] -= 1
            block = block or tag not in INLINE
        if block or self._state() != before:
            self._next_block()

    def _end_implied(self, kinds: set[str]) -> None:
        """End open elements of these kinds that have nothing but inline elements open inside them."""
        place = len(self._open) - 1
        while place >= 0 and any(self._count[kind] for kind in kinds):
            tag = self._open[place][0]
            if tag in kinds:
                self._end(place)
            elif tag not in INLINE:
                return
            place -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in ENDS_PARAGRAPH and self._count["p"]:
            self._end_implied({"p"})
        if tag in ENDS:
            self._end_implied(ENDS[tag])
        if tag in VOID:
            if tag not in INLINE:
                self._next_block()
            return
        content, furniture = self._state()
        hidden = marked = False
        if attrs:
            # The id of a heading is made from its words.
            naming = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
            hidden = any(key == "hidden" or key == "aria-hidden" and value == "true" for key, value in attrs)
            marked = tag not in ("html", "body") and any(key in naming and value and names_furniture(value) for key, value in attrs)
        own = tag in FURNITURE or tag == "header" and not content or hidden
        if tag in CONTENT and not marked:
            content, furniture = True, False
        elif own or marked:
            furniture = True
        same = tag in INLINE and furniture == self._state()[1]
        if same and not self._count[tag]:
            return
        self._open.append((tag, content, furniture))
        self._count[tag] += 1
        if same:  # open only so that its end tag doesn't end the outer element of the same kind
            return
        self._next_block()
        self.blocks[-1].tags.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._count[tag]:
            place = len(self._open) - 1
            while self._open[place][0] != tag:
                place -= 1
            self._end(place)

    def handle_data(self, data: str) -> None:
        self.blocks[-1].parts.append(data)


def blocks_of(html: str) -> list[Block]:
    """The blocks of one page, in order; markup that ends too early is read as far as it goes."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


def tag_weights(pages: DataFrame, html_column: str = "html") -> dict[str, float]:
    """Log-odds of each tag, and of a word, to lie in the content of labelled pages.

    Every labelled page counts. The result has a row for each known element at most, as other tags are counted together.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for html in batch.column("html"):
                blocks = blocks_of(html.as_py())
                if any(block.content for block in blocks):
                    for block in blocks:
                        to = inside if block.content and not block.furniture else outside
                        to.update(tag if tag in KNOWN else "other" for tag in block.tags)
                        to["#word"] += len(block.words)
        names = sorted(inside.keys() | outside.keys())
        columns = [pa.array(names, pa.string()), *(pa.array([side[name] for name in names], pa.int64()) for side in (inside, outside))]
        yield pa.RecordBatch.from_arrays(columns, names=["tag", "inside", "outside"])

    rows = pages.select(F.col(html_column).cast("string").alias("html")).where(F.lower("html").rlike("<(article|main)[ >]"))
    counts = rows.mapInArrow(count, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside"), F.sum("outside"))
    table = {tag: (inside, outside) for tag, inside, outside in counts.collect()}
    all_in, all_out = (1 + sum(row[side] for row in table.values()) for side in (0, 1))
    return {tag: math.log((inside + 1) / all_in) - math.log((outside + 1) / all_out) for tag, (inside, outside) in table.items()}


KNOWN = frozenset("article blockquote body dd div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header html li main ol p pre section table tbody td th thead tr ul".split()) | FURNITURE


def main_region(blocks: list[Block], weights: dict[str, float]) -> list[Block]:
    """The blocks of the best-scoring contiguous region.

    A tag counts against a region as far as labelled pages have it outside their content, and never for it. A page that marks its
    content has its other words count against it; furniture counts as its tags alone, so that it can't cut an article in two.
    """
    word = max(weights.get("#word", 0.0), 0.5)
    marked = any(block.content for block in blocks)
    best, best_score, start, score = (0, 0), 0.0, 0, 0.0
    for place, block in enumerate(blocks):
        if score <= 0:
            start, score = place, 0.0
        score += sum(max(min(weights.get(tag, -0.5), 0.0), -4.0) for tag in block.tags) / 8
        if not block.furniture:
            score += len(block.words) * word * (1 if block.content or not marked else -1)
        if score > best_score:
            best, best_score = (start, place + 1), score
    return blocks[slice(*best)]


def main_text(html: str, weights: dict[str, float]) -> str:
    """The main text of one page, its blocks joined by an empty line."""
    found = (block.text for block in main_region(blocks_of(html), weights) if not block.furniture)
    return "\n\n".join(text for text in found if text)


def extract_main_text(
    pages: DataFrame,
    weights: dict[str, float] | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; weights are counted on ``pages`` unless given.

    A null or empty html, and a page without main text, gives an empty text. Repeated rows stay repeated. Without labelled
    pages all tags weigh the same.
    """
    weights = tag_weights(pages, html_column) if weights is None else weights
    rows = pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(html.as_py(), weights) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], names=["page_id", "url", "text"])

    schema = T.StructType([rows.schema["page_id"], rows.schema["url"], T.StructField("text", T.StringType())])
    return rows.mapInArrow(extract, schema).withColumn("n_chars", F.length("text").cast("long"))
