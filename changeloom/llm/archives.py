"""Web archives: pages written as WARC records, read back, and indexed by merging sorted runs.

Every task writes archives of its own and they are read one a task.  The
captures of an archive, sorted by URL key and time, are a run.  The runs are
dealt out by ranges of that order, and within a range a loser tree merges them
into the capture history.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.text import chunks
from changeloom.session import read_table, run_folder

ARCHIVE_BYTES = 256 << 20
_BLOCK = 64 << 10
_ID = "urn:x-capture:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")

_CAPTURE = pa.schema(
    [
        ("run", pa.string()),
        ("place", pa.int64()),
        ("url_key", pa.string()),
        ("captured", pa.string()),
        ("id", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_CAPTURE_DDL = ", ".join(f"`{f.name}` {'long' if f.type == pa.int64() else 'string'}" for f in _CAPTURE)


def url_key(url: str | None) -> str:
    """The sort key of a URL: its host from the top domain down, then path and query; empty for null."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url or ""
    path = (parts.path.rstrip("/") or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(host.split('.')))}){path}" if host else path if url else ""


def record(key: str | None, url: str | None, captured: datetime, payload: bytes, refers_to: str | None) -> bytes:
    """A compressed WARC record; one that refers to another leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{quote(key or '', safe='')}>",
        "WARC-Date": captured.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": _UNSAFE.sub(lambda m: quote(m[0]), url) if url else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{_ID}{quote(refers_to, safe='')}>",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parsed(data: bytes) -> tuple[dict[str, str], int, str]:
    """The fields of a WARC record, and its payload's size and digest.

    A payload is checked against the digest that the record states; a revisit
    has none and states both.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), stated
    if base64.b32encode(hashlib.sha1(payload).digest()).decode() != stated:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return fields, len(payload), stated


def _members(stream) -> Iterator[tuple[int, int, bytes]]:
    """Offset, compressed length and content of each record of an archive, one in memory at a time."""
    offset, left = 0, b""
    while left or (left := stream.read(_BLOCK)):
        unpack, content, used = zlib.decompressobj(31), [], 0
        while not unpack.eof:
            left = left or stream.read(_BLOCK)
            if not left:
                raise EOFError("the archive ends within a record")
            content.append(unpack.decompress(left))
            used += len(left)
            left = unpack.unused_data
        used -= len(left)
        yield offset, used, b"".join(content)
        offset += used


def _writer(folder: str, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes the records of a task and returns the archives' names, which a lost attempt never gets to do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        names, out, size = [], None, 0
        for part in chunks(batches, column="html"):
            for row in part.to_pylist():
                if out is None or size > most:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{top}/{names[-1]}", compression=None), 0
                size += out.write(data := record(row["id"], row["url"], row["captured"], (row["html"] or "").encode(), row["refers_to"])) or len(data)
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])

    return run


def _own(uri: str | None) -> str | None:
    return unquote(uri[1:-1].removeprefix(_ID)) if uri else None


def _reader(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads archives and returns the captures of each as a sorted run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch["archive"].to_pylist()):
            rows = []
            with store.open_input_stream(f"{top}/{name}", compression=None) as stream:
                for offset, length, content in _members(stream):
                    fields, size, digest = parsed(content)
                    key = url_key(fields.get("WARC-Target-URI"))
                    rows.append((key, fields["WARC-Date"], _own(fields["WARC-Record-ID"]), fields["WARC-Type"], _own(fields.get("WARC-Refers-To")), size, digest, offset, length))
            rows.sort(key=lambda r: r[:3])
            if rows:
                columns = [[name] * len(rows), range(len(rows)), *zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _CAPTURE, strict=True)], schema=_CAPTURE)

    return run


def merged_order(keys: Sequence[tuple], bounds: Sequence[int]) -> list[int]:
    """The positions of ``keys`` in order, by a loser tree over the sorted runs between ``bounds``."""
    k = len(bounds) - 1
    if k < 2:
        return list(range(len(keys)))
    heads, ends, losers = list(bounds[:-1]), bounds[1:], [0] * k

    def beats(a: int, b: int) -> bool:
        if heads[a] == ends[a]:
            return False
        return heads[b] == ends[b] or (keys[heads[a]], a) < (keys[heads[b]], b)

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if beats(a, b) else (b, a)
        return winner

    winner, order = play(1), []
    while len(order) < len(keys):
        order.append(heads[winner])
        heads[winner] += 1
        node = (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
    return order


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches, schema=_CAPTURE).combine_chunks()
    if not len(table):
        return
    runs = table["run"].to_pylist()
    bounds = [i for i in range(len(runs)) if not i or runs[i] != runs[i - 1]] + [len(runs)]
    keys = list(zip(*(table[c].to_pylist() for c in ("url_key", "captured", "id")), strict=True))
    yield from table.take(pa.array(merged_order(keys, bounds))).to_batches(max_chunksize=10_000)


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, html_col: str, captured: Column, most: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes a record for each page below ``folder``; returns the archives' names.

    Of equal payloads the page with the largest id is stored and the others refer to it.
    """
    spark = pages.sparkSession
    plain = pages.select(F.col(id_col).alias("own"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), captured.alias("captured"))
    plain = plain.withColumn("digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    copies = plain.groupBy("digest").agg(F.max("own").alias("kept"), F.count("*").alias("rows")).filter("rows > 1")
    refers = F.when(F.col("own") != F.col("kept"), F.col("kept").cast("string"))
    rows = plain.join(copies, "digest", "left").select(F.col("own").cast("string").alias("id"), "url", "html", "captured", refers.alias("refers_to"))
    store, top = fs.FileSystem.from_uri(folder)
    store.create_dir(top, recursive=True)
    names = run_folder(spark, "archive-names")
    rows.mapInArrow(_writer(folder, most), "archive string").write.parquet(names)
    return spark.read.parquet(names)


def capture_history(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives, in order of URL key, capture time and id over the whole result."""
    spark, runs = archives.sparkSession, run_folder(archives.sparkSession, "capture-runs")
    archives.repartition("archive").mapInArrow(_reader(folder), _CAPTURE_DDL).write.parquet(runs)
    dealt = spark.read.parquet(runs).repartitionByRange("url_key", "captured", "id")
    return dealt.sortWithinPartitions("run", "place").mapInArrow(_merged, _CAPTURE_DDL)


def archived(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", captured: Column | None = None) -> DataFrame:
    """Writes all pages as archives in the shared folder and returns the capture history read back from them.

    A null html is an empty payload, a null URL sorts first.  Pages without a
    capture time are dated to the start of 1970.
    """
    folder = run_folder(pages.sparkSession, "archives")
    date = F.coalesce(captured, F.timestamp_seconds(F.lit(0))) if captured is not None else F.timestamp_seconds(F.lit(0))
    kind = pages.schema[id_col].dataType
    history = capture_history(write_archives(pages, folder, id_col, url_col, html_col, date), folder)
    return history.select(
        F.col("id").cast(kind).alias(id_col), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"),
        "url_key", "captured", F.col("run").alias("archive"), "offset", "length",
    )


def run_page_archives(spark: SparkSession, base: str) -> DataFrame:
    """The capture history of all pages."""
    return archived(read_table(spark, base, "pages"))
