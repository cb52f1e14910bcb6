"""The main text of web pages, by differencing each page with its nearest neighbour.

Pages of one host share their template, and pages with near URLs share the most. Pages are sorted by
host and path; each is paired with the page under the URLs next to its own that has the longest path in
common and is no copy of it. Their lines are aligned by longest common subsequence, and the lines
both share are deleted as template text, however much of the page they make up.

Copies would delete the text itself. Pages of a host with the same text are differenced once, and the
result holds for all of them. Pages stored under one URL are versions of one page and are never paired;
however many there are, each is compared with the pages of the next URLs.
Among the others, a page is a changed copy if it has most of the text that few pages nearby have.

Markup then settles what differencing cannot know. Text in menus, page headers, footers, sidebars,
notices, adverts, forms and reader comments is no main text even where it differs on every page.
Lines within the marked article stay even if the neighbour has them too, since articles may quote
one another or be copies, and if a page marks an article, nothing outside it is main text. Labels are
weaker than elements: a marked article inside an element that only its class, id or role calls
template is still the main text, unless the page marks one elsewhere or has more text in the open. Articles
in a comment section are comments.

A line is the text of one block element, with white space reduced to single spaces. The result joins
the lines of a page by blank lines; a page without main text, or without html, gives an empty text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regflow.llm.batches import annotate_texts
from regflow.operators.ordering import numbered
from regflow.workspace import staged

# What markup says about a line. LABELLED is template only by a label, FRAMED an article inside of that.
TEMPLATE, LABELLED, OPEN, FRAMED, ARTICLE = range(5)
# Elements that never hold main text, and those that do not outside an article.
NEVER = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe svg canvas menu dialog".split()
)
OUTSIDE = frozenset(["header"])
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in the class, id or role of an element that say it is no main text, unless another word shows that the
# name only mentions them, such as has-sidebar or no-comments.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising alert sponsor sponsored banner promo cookie cookies consent notice popup "
    "modal sidebar menu nav navbar navigation breadcrumb breadcrumbs respond share sharing social newsletter subscribe "
    "subscription footer".split()
)
# Comment sections hold articles that are comments themselves.
COMMENTS = frozenset("comment comments disqus".split())
MENTIONS = frozenset("has no not with without hide hidden after before above below".split())
# A weaker word, which counts alone or joined with labels and PARTS only: related-work is a subject.
WEAK = frozenset(["related"])
PARTS = frozenset(
    "area articles bar block body bottom box button buttons container content form group header icons inner item items left "
    "link links list main message news outer overlay panel post posts primary right secondary section site slot stories "
    "text title top unit widget widgets wrap wrapper".split()
)
REACH = 4  # how many URLs before and after a page's own hold its neighbours, and how many of them are compared
BLOCK_PAGES = 200


def says_template(names: str) -> bool:
    """Whether one of the names in a class, id or role is a label."""
    words = [set(re.findall("[a-z]+", name)) for name in names.lower().split()]
    return any(w & LABELS and not w & MENTIONS or w & WEAK and w <= WEAK | LABELS | PARTS for w in words)


def says_comments(names: str) -> bool:
    """Whether one of the names in a class, id or role says that the element holds reader comments."""
    words = [set(re.findall("[a-z]+", name)) for name in names.lower().split()]
    return any(w & COMMENTS and not w & MENTIONS for w in words)


class _Lines(HTMLParser):
    """Collects the lines of a page with what markup says about each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.stack: list[tuple[str, int]] = []
        self.parts: list[str] = []

    def kind(self) -> int:
        return self.stack[-1][1] if self.stack else OPEN

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, self.kind()))
        self.parts = []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE and tag != "br":
            self.end_line()
        if tag in VOID:
            return
        if tag in ("p", "li") and self.stack and self.stack[-1][0] == tag:
            self.stack.pop()
        kind = self.kind()
        names = [value for name, value in attrs if name in ("class", "id", "role") and value and tag not in ("html", "body")]
        labelled = any(map(says_template, names))
        if tag in NEVER or tag in OUTSIDE and kind < FRAMED or any(map(says_comments, names)):
            kind = TEMPLATE
        elif tag in ("article", "main"):
            # A labelled one among labelled elements is a comment or a teaser.
            kind = {OPEN: ARTICLE, LABELLED: LABELLED if labelled else FRAMED}.get(kind, kind)
        elif labelled:
            kind = LABELLED if kind in (LABELLED, OPEN) else TEMPLATE
        if tag in INLINE and kind == self.kind():
            return  # changes nothing
        if tag in INLINE:
            self.end_line()
        self.stack.append((tag, kind))

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                self.end_line()
                del self.stack[depth:]
                return
        if tag not in INLINE:
            self.end_line()

    def handle_data(self, data):
        self.parts.append(data)


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """The lines of a page, each with what markup says about it."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines


def shared_lines(own: list, other: list) -> set[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``."""
    places: dict[object, list[int]] = {}
    for i in range(len(other) - 1, -1, -1):
        places.setdefault(other[i], []).append(i)
    ends: list[int] = []  # the least end in ``other`` of a common subsequence of each length
    chains: list[tuple] = []
    for i, line in enumerate(own):
        for at in places.get(line, ()):
            length = bisect_left(ends, at)
            link = (i, chains[length - 1] if length else None)
            ends[length : length + 1], chains[length : length + 1] = [at], [link]
    shared, link = set(), chains[-1] if chains else None
    while link:
        shared.add(link[0])
        link = link[1]
    return shared


def wanted_kind(lines: list[tuple[str, int]]) -> int:
    """Which kind of line is the main text of a page."""
    sizes = Counter()
    for text, kind in lines:
        sizes[kind] += len(text)
    return ARTICLE if sizes[ARTICLE] else FRAMED if sizes[FRAMED] > sizes[OPEN] else OPEN


def template_lines(own: list[dict], neighbours: list[list[dict]]) -> list[int]:
    """Which open lines of a page to delete, given the prints of its lines and its neighbours', nearest first."""
    places = [i for i, x in enumerate(own) if x["kind"] == OPEN]

    def size(lines: set[int]) -> int:
        return sum(own[i]["size"] for i in lines)

    prints = [x["print"] for x in own]
    found = [shared_lines(prints, [x["print"] for x in other]) & set(places) for other in neighbours]
    found = [shared for shared in found if shared]  # a page with nothing in common tells nothing
    if len(found) == 1 and len(found[0]) == len(places):
        return []  # contained in its only neighbour
    common = Counter(chain.from_iterable(found))
    text = {i for i in places if 2 * common[i] <= len(found)}
    template = next((shared for shared in found if 2 * size(shared & text) <= size(text)), set())
    return [n for n, i in enumerate(places) if i in template]


PRINTS = "array<struct<print:long,kind:int,size:int>>"
KEY = ["host", "path", "url_key", "page_key", "html_key"]
TEXT = ["host", "text_key", "marked"]  # equal for copies
URL = ["host", "path", "url_key"]  # equal for versions of one page


def _keyed(pages: DataFrame) -> DataFrame:
    """Pages with host, path and two hashes that together tell rows apart."""
    address, html = F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))
    name = F.coalesce(F.col("page_id").cast("string"), F.lit("\0"))
    return pages.select(
        "page_id",
        "url",
        "html",
        F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1).alias("path"),
        F.when(address != "", F.xxhash64(address)).alias("url_key"),
        F.xxhash64(name, address, html).alias("page_key"),
        F.xxhash64(html).alias("html_key"),
    )


def _prints(pages: DataFrame) -> DataFrame:
    """A hash, kind and size of every line of every page, and a hash of its text: all that differencing needs."""

    def one(html: str | None) -> tuple[list[dict], int, bool]:
        lines = page_lines(html)
        prints = np.array([xxhash.xxh64_intdigest(t.encode("utf-8", "replace")) for t, _ in lines], np.uint64).view(np.int64)
        kinds = [kind for _, kind in lines]
        wanted = wanted_kind(lines)
        text = xxhash.xxh64_intdigest(prints[np.array(kinds, np.int64) == wanted].tobytes())
        found = [{"print": p, "kind": kind, "size": len(t)} for p, (t, kind) in zip(prints.tolist(), lines)]
        return found, int(np.uint64(text).view(np.int64)), wanted != OPEN

    fields = StructType.fromDDL(f"lines {PRINTS}, text_key long, marked boolean")
    found = annotate_texts(pages, "html", KEY, fields, lambda: lambda texts: list(zip(*map(one, texts))) or [[], [], []])
    return found.select("row.*", *fields.names)


def _in_blocks(prints: DataFrame) -> DataFrame:
    """One page per text and host, sorted and dealt into blocks, each with a page of every URL next to it.

    Pages are numbered across all partitions, so a host or URL with very many pages is split, and the
    blocks do not depend on how the pages were partitioned. Columns: block, own (false for the pages
    next to the block), position, and those that comparing needs.
    """
    url_key = F.coalesce("url_key", "text_key").alias("url_key")  # pages without a URL are no versions
    first = prints.groupBy(*TEXT).agg(F.min(F.struct("path", url_key, "lines")).alias("page")).select(*TEXT, "page.*")
    pages = numbered(first, *URL, "text_key", "marked")
    block = F.floor(F.col("position") / BLOCK_PAGES)
    urls = pages.groupBy(*URL).agg(F.min("position").alias("first"), F.max("position").alias("last"))
    urls = numbered(urls.select("first", "last"), "first").withColumnRenamed("position", "place")
    held = F.sequence(F.floor(F.col("first") / BLOCK_PAGES), F.floor(F.col("last") / BLOCK_PAGES))
    blocks = urls.select("place", F.explode(held).alias("block")).groupBy("block").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    beside = F.concat(F.sequence(F.col("low") - REACH, F.col("low") - 1), F.sequence(F.col("high") + 1, F.col("high") + REACH))
    beside = blocks.select("block", F.explode(beside).alias("place")).join(urls, "place")
    beside = beside.groupBy(F.col("first").alias("position")).agg(F.collect_list("block").alias("beside"))
    own = F.array(F.struct(block.alias("block"), F.lit(True).alias("own")))
    others = F.transform(F.coalesce("beside", F.array().cast("array<bigint>")), lambda b: F.struct(b.alias("block"), F.lit(False).alias("own")))
    placed = pages.join(beside, "position", "left").withColumn("to", F.explode(F.concat(own, others)))
    return placed.select("to.*", "position", *URL, "text_key", "marked", "lines")


def url_neighbours(block: list[dict]) -> Iterator[tuple[int, list[int]]]:
    """Each page of a block without a marked article, with the pages to compare it with, nearest first, as positions."""
    groups = [list(g) for _, g in groupby(range(len(block)), lambda i: [block[i][name] for name in URL])]
    for at, versions in enumerate(groups):
        around = [(abs(at - g), groups[g][0]) for g in range(max(0, at - REACH), min(len(groups), at + REACH + 1)) if g != at]
        path, host = block[versions[0]]["path"], block[versions[0]]["host"]
        around = [(-len(commonprefix([block[i]["path"], path])), away, i) for away, i in around if block[i]["host"] == host]
        around = [i for *_, i in sorted(around)]
        for page in versions:
            if block[page]["own"] and not block[page]["marked"]:
                yield page, [i for i in around if block[i]["text_key"] != block[page]["text_key"]][:REACH]


def find_template_lines(prints: DataFrame) -> DataFrame:
    """Texts that share lines with a neighbour: host, text_key, deleted (positions among the open lines)."""

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Scalar]]:
        for batch in batches:
            yield from zip(batch.drop_columns(["lines"]).to_pylist(), batch.column("lines"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in groupby(pages(batches), lambda p: p[0]["block"]):
            block, packed = zip(*found)
            lines = lru_cache(4 * REACH)(lambda i, packed=packed: packed[i].as_py())
            rows = []
            for i, near in url_neighbours(block):
                if deleted := template_lines(lines(i), [lines(n) for n in near]):
                    rows.append({"host": block[i]["host"], "text_key": block[i]["text_key"], "deleted": deleted})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("host", pa.string()), ("text_key", pa.int64()), ("deleted", pa.list_(pa.int32()))])
    together = _in_blocks(prints).repartition("block").sortWithinPartitions("block", "position")
    return together.mapInArrow(run, "host string, text_key long, deleted array<int>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of page_id, url and html: page_id, url, text."""

    def one(html: str | None) -> list[dict]:
        lines = page_lines(html)
        wanted = wanted_kind(lines)
        return [{"position": i, "text": t} for i, t in enumerate(t for t, kind in lines if kind == wanted)]

    keyed = _keyed(pages)
    prints = staged(_prints(keyed), "page-lines")
    found = prints.where(~F.col("marked")).join(find_template_lines(prints), ["host", "text_key"])
    by_page = found.groupBy("page_key", "html_key").agg(F.min("deleted").alias("deleted"))  # equal rows are one
    # Written first, so that Spark knows its size and joins the texts without moving them if it is small.
    deletions = staged(by_page, "template-lines")
    fields = StructType.fromDDL("lines array<struct<position:int,text:string>>")
    keep = ["page_id", "url", "page_key", "html_key"]
    texts = annotate_texts(keyed, "html", keep, fields, lambda: lambda htmls: [[one(h) for h in htmls]])
    joined = texts.select("row.*", "lines").join(deletions, ["page_key", "html_key"], "left")
    kept = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("deleted", x["position"]), F.lit(False)))
    return joined.select("page_id", "url", F.array_join(F.transform(kept, lambda x: x["text"]), "\n\n").alias("text"))
