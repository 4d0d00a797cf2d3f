"""Main text of web pages, without what pages of a site share."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilefactor.config import scratch_path
from tilefactor.llm.url_filter import url_parts
from tilefactor.operators.numbering import sequence_numbers
from tilefactor.sources.tables import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)
                     |<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
                 re.DOTALL | re.IGNORECASE | re.VERBOSE)
#: elements that never hold the main text
ASIDE = frozenset("head nav footer aside form menu dialog noscript template select button iframe svg object".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: classes, ids and roles of such elements
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promos promotion banner cookie cookies consent "
    "notice popup modal newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments "
    "replies share sharing social related widget".split())
#: words that may stand beside them in a name, as in comment-list; any other word makes it a name of its own, as in ad-free
LAYOUT_NAMES = frozenset(
    "area bar block body bottom box button buttons center col column container content form group icons inline inner item items "
    "left links list main outer page panel post row section site slot thread top right unit user users wrap wrapper".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN = frozenset(("article", "main"))


@lru_cache(1 << 12)
def named_aside(attributes: str, inside: bool) -> bool:
    """Whether the element's class, id or role says that it is no main text; a header is one only outside the article."""
    for found in NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            words = {word for word in re.split(r"[^a-z]+", name) if word}
            aside = words & ASIDE_NAMES or not inside and words & {"header"}
            if aside and words <= ASIDE_NAMES | LAYOUT_NAMES | {"header"}:
                return True
    return False


def marked_lines(html: str) -> list[tuple[str, bool]]:
    """Lines of text in page order, and whether each stands in the page's article.

    A line is the text between two block elements. Elements that hold menus, forms,
    adverts and the like, by their kind or name, are left out with all they hold. A page
    header is one only outside the article.
    """
    lines: list[tuple[str, bool]] = []
    opened: list[str] = []
    aside = main = 0  # how many open elements there are around the first such one, and it
    text: list[str] = []
    at = 0

    def flush() -> None:
        line = " ".join(unescape("".join(text)).split())
        text.clear()
        if line:
            lines.append((line, bool(main)))

    for tag in TAG.finditer(html):
        if not aside:
            text.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in INLINE and not named_aside(tag[4], bool(main)) and name not in opened[aside - 1:aside]:
            continue
        if tag[2]:
            if name in opened:
                while opened.pop() != name:
                    pass
                if not aside:
                    flush()
                aside = 0 if len(opened) < aside else aside
                main = 0 if len(opened) < main else main
            continue
        if not aside:
            flush()
        if name in EMPTY or tag[4].endswith("/"):
            continue
        opened.append(name)
        if not aside and (name in ASIDE or name == "header" and not main
                          or name not in ("html", "body") and (main or name not in MAIN) and named_aside(tag[4], bool(main))):
            aside = len(opened)
        elif not aside and not main and name in MAIN:
            main = len(opened)
    if not aside:
        text.append(html[at:])
        flush()
    return lines


def page_lines(html: str) -> tuple[list[str], list[str]]:
    """Lines of text of the page's article, and lines outside one, in page order."""
    lines = marked_lines(html)
    return [line for line, inside in lines if inside], [line for line, inside in lines if not inside]


def shared_lines(lines: list, other: list) -> set[int]:
    """Places in `lines` of a longest common subsequence with `other`.

    The n-th copy of a line only matches the n-th copy in the other page, which makes the
    search take n log n steps.
    """
    places, seen = {}, defaultdict(int)
    for k, line in enumerate(other):
        places[line, seen[line]] = k
        seen[line] += 1
    seen.clear()
    tails, ends, before = [], [], {}
    for k, line in enumerate(lines):
        place = places.get((line, seen[line]))
        seen[line] += 1
        if place is None:
            continue
        at = bisect_left(tails, place)
        before[k] = ends[at - 1] if at else None
        tails[at:at + 1], ends[at:at + 1] = [place], [k]
    found, k = set(), ends[-1] if ends else None
    while k is not None:
        found.add(k)
        k = before[k]
    return found


def corrected_lines(lines: list, sizes: list[int], inside: list[bool], other: list) -> list[int]:
    """Places of lines outside an article for which the other page tells more than the markup does.

    By its markup alone, a page's text is its article or, without one, all of it. On a page
    without an article, lines that the other page has too are no main text. Beside an
    article, lines that the other page lacks are. Pages that are mostly copies tell nothing.
    """
    shared = shared_lines(lines, other)
    if 2 * sum(sizes[k] for k in shared) > sum(sizes):
        return []
    marked = any(inside)
    return [k for k in range(len(lines)) if not inside[k] and (k in shared) != marked]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parsed = [marked_lines(html or "") for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], *(pa.array([[line[k] for line in page] for page in parsed], pa.list_(kind))
                                   for k, kind in enumerate((pa.string(), pa.bool_())))],
            names=["page_id", "url", "host", "path", "lines", "inside"])


def _nearer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the pages before and after on the same host, the one whose path begins most alike."""
    for batch in batches:
        partners = []
        for row in batch.to_pylist():
            likes = [(len(commonprefix([row["path"], row[f"{side}_path"]])), row[f"{side}_row"])
                     for side in ("before", "after") if row[f"{side}_host"] == row["host"]]
            partners.append(max(likes, key=lambda like: like[0], default=(0, None))[1])
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(partners, pa.int64())], names=["row", "partner"])


def nearest_pages(pages: DataFrame) -> DataFrame:
    """Row and partner for rows of row, host and path: the nearest page of the same host by path.

    Only addresses are sorted and numbered; neighbours meet in joins on their numbers, so
    neither a large host nor the edge of a partition parts them.
    """
    numbered = sequence_numbers(pages.select("row", "host", "path"), ["host", "path", "row"], name="number").checkpoint()
    beside = [numbered.select((F.col("number") + step).alias("number"),
                              *(F.col(c).alias(f"{side}_{c}") for c in ("row", "host", "path")))
              for side, step in (("before", 1), ("after", -1))]
    return (numbered.join(beside[0], "number", "left").join(beside[1], "number", "left")
            .mapInArrow(_nearer, "row long, partner long"))


def _correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [corrected_lines(*page) for page in zip(*(batch.column(c).to_pylist() for c in ("prints", "sizes", "inside", "other")),
                                                         strict=True)]
        found = pa.RecordBatch.from_arrays([batch.column("row"), pa.array(places, pa.list_(pa.int32()))], names=["row", "places"])
        yield found.filter(pa.array([bool(p) for p in places], pa.bool_()))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of page_id, url and html: page_id, url and text.

    All pages are sorted by host and path, and each is paired with the neighbour on its
    host whose path begins most alike. Their lines are aligned by the longest common
    subsequence, and those that both have are deleted, as menus and notices are. If over
    half of the text is shared, the two are copies and nothing is deleted. A check by the
    markup follows: what stands in an article stays, even if another page has it too.
    Beside an article, only lines that the neighbour is known to lack stay.

    White space inside a line becomes one space, lines are joined by one. A null or empty
    page gives an empty text; a page without a host has no partner. Pages are compared by
    fingerprints of their lines, so texts only move where the comparison changes many.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    schema = "page_id long, url string, host string, path string, lines array<string>, inside array<boolean>"
    stored, corrected = scratch_path(spark, "page-lines"), scratch_path(spark, "page-corrections")
    (pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), path.alias("path"), "html")
     .mapInArrow(_parse, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(stored))
    lines = spark.read.schema(f"{schema}, row long").parquet(stored)
    prints = lines.where((F.size("lines") > 0) & (F.col("host") != "")).select(
        "row", "host", "path", "inside", F.transform("lines", lambda line: F.xxhash64(line)).alias("prints"),
        F.transform("lines", F.char_length).alias("sizes"))
    others = prints.select(F.col("row").alias("partner"), F.col("prints").alias("other"))
    (prints.join(nearest_pages(prints), "row").join(others, "partner").select("row", "prints", "sizes", "inside", "other")
     .mapInArrow(_correct, "row long, places array<int>").write.parquet(corrected))
    places = F.coalesce("places", F.array().cast("array<int>"))
    marked = F.array_contains("inside", True)
    kept = F.filter("lines", lambda line, k: (F.get("inside", k) | ~marked) != F.array_contains(places, k))
    return (lines.join(spark.read.schema("row long, places array<int>").parquet(corrected), "row", "left")
            .select("page_id", "url", F.array_join(kept, " ").alias("text")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
