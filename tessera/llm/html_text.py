"""Main text of web pages, by comparing each page with its nearest neighbour.

Pages of a site share their menus, notices and footers, and pages with nearly
the same URL share most of them.  Within each host, pages are ordered by URL
path and each is paired with the nearer of its two neighbours.  Their text
lines are aligned by a longest common subsequence, and what both have outside
the article is deleted.  Elements that can only be page furniture (menus,
forms, adverts, reader comments) go as well, shared or not.

The order comes from a distributed sort of addresses and line hashes, so a
host with any share of all pages is spread over many tasks.
"""

from __future__ import annotations

import html
import re
import string
from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common_lines import common_places
from tessera.llm.url_reputation import url_parts
from tessera.operators.numbering import number_rows
from tessera.session import read_table

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/<>"']*)""")
_MARK = re.compile("""[>"']""")
_TAG_STARTS = frozenset("/!?" + string.ascii_letters)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

ARTICLE = frozenset("article main".split())
#: Their content is never text of the page.
HIDDEN = frozenset("script style title template noscript textarea iframe object svg select".split())
FURNITURE = frozenset("nav footer aside form menu dialog button".split())
#: The same by class, id or role, each taken apart at marks and underscores.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus footer masthead "
    "menu modal nav navbar navigation newsletter notice notices popup promo related replies search share sharing sidebar social sponsored widget".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li "
    "main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not in_article:
        return True
    if name in ("html", "body") or name in ARTICLE or not attributes:
        return False
    return any(FURNITURE_NAMES.intersection(re.split(r"[\W_]+", "".join(found).lower())) for found in _NAMES.findall(attributes))


def _tag_ends(page: str) -> Callable[[int], tuple[int, bool]]:
    """A function that finds the ``>`` of the tag at a place, asked for places in rising order.

    It is the first one outside quotes, or where quotes stay open the first at
    all (-1 if there is none); which of them is the second value.  What was
    found is kept, so all answers together take time in proportion to the page.
    """
    ends: dict[int, int] = {}  # by the place of an opening quote
    mark = close = -1  # the next mark and the next ">" from the last place on

    def following(at: int) -> int:
        found = _MARK.search(page, at)
        return found.start() if found else len(page)

    def end(at: int) -> tuple[int, bool]:
        nonlocal mark, close
        if mark < at:
            mark = following(at)
        place, passed = mark, []
        while place < len(page) and page[place] != ">" and place not in ends:
            passed.append(place)
            quote = page.find(page[place], place + 1)
            place = following(quote + 1) if quote >= 0 else len(page)
        place = ends.get(place, place)
        ends.update(dict.fromkeys(passed, place))
        if place < len(page):
            return place, True
        if close < at and close != len(page):
            close = page.find(">", at) % (len(page) + 1)
        return (close if close < len(page) else -1), False

    return end


def text_lines(page: str | None) -> list[tuple[str, bool, bool]]:
    """``(text, in the article, furniture)`` of each text block in page order."""
    lines: list[tuple[str, bool, bool]] = []
    parts: list[str] = []
    open_elements: list[tuple[str, bool, bool]] = []  # name, in the article, furniture
    places: dict[str, list[int]] = defaultdict(list)  # of the open elements, by name
    article = furniture = False
    page = page or ""
    tag_end = _tag_ends(page)
    at = 0

    def end_block():
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                lines.append((text, article, furniture))
            parts.clear()

    def close_from(place: int):
        for element in reversed(open_elements[place:]):
            places[element[0]].pop()
        del open_elements[place:]

    while at < len(page):
        start = page.find("<", at)
        if start != at:
            parts.append(page[at : start if start >= 0 else len(page)])
            at = start if start >= 0 else len(page)
            continue
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        end, quotes_closed = tag_end(at) if page[at + 1 : at + 2] in _TAG_STARTS else (-1, False)
        if end < 0:
            parts.append("<")
            at += 1
            continue
        tag = _TAG.match(page, at)
        if not tag or not quotes_closed:  # a declaration or broken markup, which ends at any ">"
            at = page.find(">", at) + 1
            continue
        attributes = page[tag.end() : end]
        at = end + 1
        closing, name = tag.groups()
        name = name.lower()
        if name in BLOCKS:
            end_block()
        elif name in ("br", "td", "th"):
            parts.append(" ")
        if closing:
            if places[name]:
                place = places[name][-1]
                if name not in BLOCKS and article != open_elements[place][1]:
                    continue  # a stray inline end does not close the article around it
                end_block()
                close_from(place)
        elif name in HIDDEN:
            end = re.compile(rf"</{re.escape(name)}\b", re.I).search(page, at)
            at = page.find(">", end.end()) + 1 if end else 0
            at = at or len(page)
            continue
        elif name not in VOID and not attributes.endswith("/"):
            if name in CLOSED_BY_NEXT and open_elements and open_elements[-1][0] == name:
                close_from(len(open_elements) - 1)
                article, furniture = open_elements[-1][1:] if open_elements else (False, False)
            inside = article or name in ARTICLE
            odd = furniture or _is_furniture(name, attributes, article)
            if (inside, odd) != (article, furniture):
                end_block()
            if (inside, odd) != (article, furniture) or name in BLOCKS:
                places[name].append(len(open_elements))
                open_elements.append((name, inside, odd))
        article, furniture = open_elements[-1][1:] if open_elements else (False, False)
    end_block()
    return lines


def main_text(page: str | None, neighbour: list[int] | None) -> str:
    """The page's text without what it shares with its neighbour outside the article, and without furniture.

    ``neighbour`` holds the hashes of the neighbour's lines outside its article.
    """
    lines = text_lines(page)
    outside = [k for k, (_, article, _) in enumerate(lines) if not article]
    shared = {outside[k] for k in common_places(hashes_outside(lines), neighbour or [])}
    plain = [k for k, (_, _, furniture) in enumerate(lines) if not furniture]
    if all(k in shared for k in plain):
        shared = set()  # a copy of its neighbour: all of its text is shared
    return "\n".join(lines[k][0] for k in plain if k not in shared)


def hashes_outside(lines: list[tuple[str, bool, bool]]) -> list[int]:
    from xxhash import xxh3_64_intdigest

    return [xxh3_64_intdigest(text) - (1 << 63) for text, article, _ in lines if not article]


def _neighbours(pages: DataFrame) -> DataFrame:
    """``(_row, neighbour)``: line hashes of the page with the nearest URL path on the same host."""

    def summarise(batches):
        for batch in batches:
            found = [hashes_outside(text_lines(page.as_py())) for page in batch.column(3)]
            yield pa.record_batch([*batch.columns[:3], pa.array(found, pa.list_(pa.int64()))], ["row", "host", "path", "lines"])

    host, path = url_parts(F.col("url"))
    addressed = pages.select("row", host.alias("host"), path.alias("path"), "html")
    lines = addressed.mapInArrow(summarise, "row long, host string, path string, lines array<long>")
    ranked = number_rows(lines, [F.col("host"), F.col("path"), F.col("row"), F.col("lines")], "rank")

    def beside(name: str, step: int) -> DataFrame:
        return ranked.select((F.col("rank") + step).alias("rank"), F.struct("host", "path", "lines").alias(name))

    both = ranked.join(beside("before", 1), "rank", "left").join(beside("after", -1), "rank", "left")
    distance = [F.when(F.col(f"{n}.host") == F.col("host"), F.levenshtein(f"{n}.path", "path")) for n in ("before", "after")]
    nearest = F.when(distance[0] <= F.coalesce(distance[1], distance[0]), F.col("before.lines")).when(distance[1].isNotNull(), F.col("after.lines"))
    return both.groupBy(F.col("row").alias("_row")).agg(F.any_value(nearest).alias("neighbour"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    Blocks are joined by line feeds, white space inside one is a single space.
    A null or textless page has an empty text.  A page that is alone on its
    host is judged by its elements only; so is the copy of a neighbour.  Rows
    that share a ``page_id`` are pages of their own, repeated rows give the same
    text each.  Long and deeply nested pages take time in proportion to their length.
    """
    pages = pages.select("page_id", "url", "html").withColumn("row", F.xxhash64("page_id", "url", "html"))
    paired = pages.join(_neighbours(pages), F.col("row") == F.col("_row"), "left").select("page_id", "url", "html", "neighbour")

    def extract(batches):
        for batch in batches:
            texts = [main_text(page.as_py(), lines.as_py()) for page, lines in zip(batch.column(2), batch.column(3))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return paired.mapInArrow(extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main texts of the whole ``pages`` table."""
    return extract_text(read_table(spark, tables_dir, "pages"))
