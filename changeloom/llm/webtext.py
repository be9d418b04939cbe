"""Main text of web pages, by markup and by comparison with the page at the nearest URL.

A page is cut into lines, one for each block of text; menus, adverts and the like
are none.  The lines of every page are aligned with those of the page of the same
host whose path is nearest and whose lines differ.  Their longest common
subsequence is what the site repeats.

Where a page names no article, the repeated lines are the site's frame and go.
Lines within an article element stay, as pages of a site repeat passages and
licence lines that belong to their texts; how many of them are repeated is told
beside the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from html import unescape
from os.path import commonprefix
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeloom.llm.groups import stored
from changeloom.llm.text import chunks
from changeloom.session import read_table

# Elements that hold no text of the page's own.
_FRAME = frozenset(
    "head title script style noscript template nav aside form button select textarea iframe object svg canvas audio video dialog menu".split()
)
# Frame outside an article; within one they hold its title or its notes.
_OUTER_FRAME = frozenset(("header", "footer"))
_TEXT = frozenset(("article", "main"))
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE_SPACE = frozenset(("br", "wbr"))
# Words in a class, id or role that name parts of a site's frame.
_FRAME_NAMES = (
    r"(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promotion|related|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)"
)
_NAMED_FRAME = re.compile(rf"(?:^|[\s_-]){_FRAME_NAMES}(?=$|[\s_-])", re.IGNORECASE)
# An article can have such a word in a longer name and still be the page's text.
_NAMED_FRAME_ONLY = re.compile(rf"(?<!\S){_FRAME_NAMES}(?!\S)", re.IGNORECASE)
# Names that tell how a page is laid out, not what the element is: no-sidebar, comments-open.
_LAYOUT_NAME = re.compile(r"(?<!\S)(?:(?:no|has|with|without)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled))(?!\S)", re.IGNORECASE)
# A comment, a tag with its attributes, or another declaration.
_MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[!?/A-Za-z][^>]*+>)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
# Elements whose content is no markup.
_RAW = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("script", "style", "title", "textarea", "iframe")}


class _Lines:
    """Collects a page's lines outside its frame, and whether each lies in an article."""

    def __init__(self, html: str) -> None:
        self.lines: list[tuple[str, bool]] = []
        self._open: list[tuple[str, bool, bool]] = []  # elements with whether they are frame, and text
        self._frames = self._texts = 0
        self._parts: list[str] = []
        at = 0
        while found := _MARKUP.search(html, at):
            if not self._frames:
                self._parts.append(html[at : found.start()])
            at = found.end()
            if name := found[2]:
                tag = name.lower()
                if found[1]:
                    self._end_tag(tag)
                    continue
                self._start_tag(tag, found[3])
                if tag in _RAW:
                    end = _RAW[tag].search(html, at)
                    at = end.start() if end else len(html)
        if not self._frames:
            self._parts.append(html[at:])
        self._end_line()

    def _end_line(self) -> None:
        line = " ".join(unescape("".join(self._parts)).split()) if self._parts else ""
        if line:
            self.lines.append((line, self._texts > 0))
        self._parts = []

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_line()
            self._close_left_open()
        if tag in _INLINE_SPACE:
            self._parts.append(" ")
        if tag in _VOID or (tag == "p" or tag not in _BLOCKS) and tag not in _FRAME and not attributes:
            return
        values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
        names = _LAYOUT_NAME.sub("", " ".join(values[k] for k in ("class", "id", "role") if k in values))
        text = tag in _TEXT
        named = _NAMED_FRAME_ONLY if text else _NAMED_FRAME
        if text:  # some sites wrap the whole page in a form
            self._frames -= sum(frame for name, frame, _ in self._open if name == "form")
            self._open = [(name, frame and name != "form", inside) for name, frame, inside in self._open]
        frame = tag in _FRAME or tag in _OUTER_FRAME and not self._texts or tag not in ("html", "body", "main") and ("hidden" in values or bool(names and named.search(names)))
        self._open.append((tag, frame, text))
        self._frames += frame
        self._texts += text

    def _close_left_open(self) -> None:
        """A block ends a head or a paragraph before it that has no end tag."""
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] in ("p", "head"):
                return self._close(place)
            if self._open[place][0] in _BLOCKS:
                return None
        return None

    def _close(self, keep: int) -> None:
        for _, frame, text in self._open[keep:]:
            self._frames -= frame
            self._texts -= text
        del self._open[keep:]

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_line()
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] == tag:
                return self._close(place)
            if self._open[place][0] in _BLOCKS and tag not in _BLOCKS:  # an inline end tag closes nothing around its block
                return None
        return None


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """The lines of a page that markup leaves, and whether it settles them: then they are the article's alone."""
    return _settled(_Lines(html or "").lines)


def _settled(lines: list[tuple[str, bool]]) -> tuple[list[str], bool]:
    own = [line for line, inside in lines if inside]
    return (own, True) if own else ([line for line, _ in lines], False)


def common_lines(own: Sequence[int], other: Sequence[int]) -> list[int]:
    """Positions in ``own`` of a longest common subsequence of both.

    Works on whole rows of the table at once, each row being one long integer;
    only lines that occur in both take part.
    """
    known = set(other)
    places = [i for i, line in enumerate(own) if line in known]
    where: dict[int, int] = defaultdict(int)
    for bit, i in enumerate(places):
        where[own[i]] |= 1 << bit
    everything = (1 << len(places)) - 1
    row, rows = everything, []
    for line in other:
        if line in where:
            met = row & where[line]
            row = (row + met | row - met) & everything
            rows.append(row)
    found, at, bit = [], len(rows), len(places)
    while at and bit:
        if rows[at - 1] >> bit - 1 & 1:
            bit -= 1
        else:
            at -= 1
            if not at or rows[at - 1] >> bit - 1 & 1:
                bit -= 1
                found.append(places[bit])
    return found[::-1]


def _place(url: str | None) -> tuple[str, str]:
    """Host and path of a URL; both empty if it has none."""
    try:
        parts = urlsplit(url or "")
        return (parts.hostname or "").removeprefix("www."), parts.path
    except ValueError:
        return "", url or ""


def _outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place and the lines of each page, whether markup settles them, their positions among all lines, those around an article too, and hashes of all."""
    for part in chunks(batches, column="html"):
        hosts, paths = zip(*map(_place, part["url"].to_pylist()), strict=True)
        every = [_Lines(html or "").lines for html in part["html"].to_pylist()]
        lines, settled = zip(*map(_settled, every), strict=True)
        places = [[i for i, (_, inside) in enumerate(own) if inside or not kept] for own, kept in zip(every, settled, strict=True)]
        hashes = [[xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace")) >> 1 for line, _ in own] for own in every]
        found = [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(settled, pa.bool_()), pa.array(lines, pa.list_(pa.string()))]
        found += [pa.array(places, pa.list_(pa.int32())), pa.array(hashes, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([part["id"], part["url"], part["key"], *found], ["id", "url", "key", "host", "path", "settled", "lines", "places", "hashes"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted rows with their task and how often host or lines have changed in it so far."""
    part, run, last = TaskContext.get().partitionId(), 0, None
    for batch in batches:
        runs = []
        for now in zip(batch["host"].to_pylist(), batch["digest"].to_pylist(), strict=True):
            run += last is not None and now != last
            last = now
            runs.append(run)
        yield batch.append_column("part", pa.array([part] * len(runs), pa.int64())).append_column("run", pa.array(runs, pa.int64()))


def _framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines that each page shares with the nearer of its neighbours."""
    for batch in batches:
        keys, shared = [], []
        for row in batch.to_pylist():
            near = max((n for n in (row["before"], row["after"]) if n), key=lambda n: len(commonprefix([n["path"], row["path"]])), default=None)
            if near and (found := common_lines(row["lines"], near["lines"])):
                keys.append(row["key"])
                shared.append(found)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(shared, pa.list_(pa.int32()))], ["key", "shared"])


def _neighbours(outlines: DataFrame) -> DataFrame:
    """Every page with the nearest pages before and after it by path on its host whose lines differ from its own.

    Pages in a row with the same lines are a run.  Runs are numbered over the
    whole order, so a host, or a run, may lie in many tasks.
    """
    sorted_rows = outlines.withColumn("digest", F.xxhash64("lines")).repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key")
    columns = "key long, host string, path string, lines array<long>, digest long, part long, run long"
    rows = stored(sorted_rows.select("key", "host", "path", "lines", "digest").mapInArrow(_runs, columns), "page-order")
    kind = F.struct("host", "digest")
    parts = rows.groupBy("part").agg(F.max("run").alias("last"), F.min_by(kind, "run").alias("head"), F.max_by(kind, "run").alias("tail"))  # one row a task of the sort
    order = Window.orderBy("part")
    new = F.when(F.col("head") == F.lag("tail").over(order), 0).otherwise(1)
    parts = parts.withColumn("new", new).withColumn("first", F.sum(F.col("last") + F.col("new")).over(order) - F.col("last"))
    rows = rows.join(F.broadcast(parts.select("part", "first")), "part").withColumn("run", F.col("first") + F.col("run"))
    runs = rows.groupBy("run").agg(F.first("host").alias("host"), F.first("lines").alias("lines"), F.min("path").alias("low"), F.max("path").alias("high"))
    runs = stored(runs, "page-runs")
    found = rows.select("run", "key", "host", "path", "lines")
    for name, step, end in (("before", 1, "high"), ("after", -1, "low")):
        near = runs.select((F.col("run") + step).alias("run"), F.col("host").alias(f"{name}_host"), F.struct(F.col(end).alias("path"), "lines").alias(name))
        found = found.join(near, "run", "left").withColumn(name, F.when(F.col("host") == F.col(f"{name}_host"), F.col(name)))
    return found.select("key", "path", "lines", "before", "after")


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url``, ``text``, ``n_chars`` and ``n_repeated`` for every page.

    The text's blocks are joined by an empty line; white space within a block is
    one space.  ``n_repeated`` counts the blocks of the text that the nearest page has too.  A null or empty page has an empty text.  Pages without a URL
    count as one host; a page is never compared with a copy of itself, whatever
    the copy's URL.
    """
    kind = pages.schema[id_col].dataType.simpleString()
    plain = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    plain = plain.withColumn("key", F.xxhash64(F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))))
    columns = f"id {kind}, url string, key long, host string, path string, settled boolean, lines array<string>, places array<int>, hashes array<long>"
    outlines = stored(plain.mapInArrow(_outlined, columns), "page-lines")
    hashed = outlines.select("key", "host", "path", F.col("hashes").alias("lines"))
    frames = stored(_neighbours(hashed.dropDuplicates(["key"])).mapInArrow(_framed, "key long, shared array<int>"), "page-frames")
    marked = outlines.join(frames, "key", "left")
    repeated = F.coalesce("shared", F.array().cast("array<int>"))
    own = F.when(F.col("settled"), F.col("lines")).otherwise(F.filter("lines", lambda _, i: ~F.array_contains(repeated, i)))
    n_repeated = F.when(F.col("settled"), F.size(F.array_intersect("places", repeated))).otherwise(0).cast("long")
    texts = marked.select(F.col("id").alias(id_col), "url", F.array_join(own, "\n\n").alias("text"), n_repeated.alias("n_repeated"))
    return texts.select(id_col, "url", "text", F.char_length("text").cast("long").alias("n_chars"), "n_repeated")


def run_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_table(spark, base, "pages"))
