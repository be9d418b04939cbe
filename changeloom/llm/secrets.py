"""Secrets in texts: known forms, and strings near sensitive words that nothing explains.

Each candidate is compressed after the text around it, by a compressor primed with the
identifiers that recur around the corpus's candidates.  A name, a path or a published
fingerprint repeats something known and adds few bytes; a key adds most of its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.groups import stored
from changeloom.llm.text import chunks
from changeloom.session import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]+")
RUN = re.compile("[A-Za-z0-9+/_=-]{16,}")  # holds every access key and every hex string that counts
SENSITIVE = re.compile("password|passwd|passphrase|secret|token|credential|bearer|authori[sz]ation|private|signature|session|cookie|key", re.IGNORECASE | re.ASCII)
BASE_KINDS = ["assign", "access", "hex"]
ADDED_KIND = "novel"

NEAR = 48  # characters on each side that may hold a sensitive word
AROUND = 400  # characters on each side that may explain a candidate
WORDS = 4096  # identifiers in the dictionary, the most widespread first
SEEN = 3  # different surroundings in which an identifier must occur
NOVELTY = 0.45  # bytes that a character of a secret adds at least

_MAY_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
_CANDIDATE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("around", pa.string())])


def known_forms(text: str, runs: list[re.Match], assigned: bool = True) -> list[tuple[int, int, str]]:
    """The spans of assigned secrets, access keys and long hex strings, by start and then kind."""
    found = [(m.start(), m.end(), 0) for m in (ASSIGN.finditer(text) if assigned else ()) if len(m[2]) >= 8]
    for run in runs:
        for kind, pattern, size in ((1, ACCESS, 16), (2, HEX, 32)):
            found += [(run.start() + m.start(), run.start() + m.end(), kind) for m in pattern.finditer(run[0]) if len(m[0]) >= size]
    return [(start, end, BASE_KINDS[kind]) for start, end, kind in sorted(found, key=lambda span: (span[0], span[2]))]


def candidates(text: str, runs: list[re.Match]) -> Iterator[tuple[int, int, str, str]]:
    """Strings of letters and digits near a sensitive word, each with the text around it."""
    for run in runs:
        start, end, value = run.start(), run.end(), run[0]
        if value.isalpha() or not re.search("[A-Za-z]", value) or not re.search("[0-9]", value):
            continue
        if SENSITIVE.search(text, max(0, start - NEAR), start) or SENSITIVE.search(text, end, end + NEAR):
            yield start, end, value, text[max(0, start - AROUND) : start] + "\n" + text[end : end + AROUND]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        texts = part["text"]
        assigned = pc.fill_null(pc.match_substring_regex(texts, _MAY_ASSIGN), False)
        wanted = pc.or_(assigned, pc.fill_null(pc.match_substring_regex(texts, RUN.pattern.rstrip(",}") + "}"), False))
        spans, strings = [[] for _ in texts], [[] for _ in texts]
        for k in pc.indices_nonzero(wanted).to_pylist():
            text = texts[k].as_py()
            runs = list(RUN.finditer(text))
            spans[k], strings[k] = known_forms(text, runs, assigned[k].as_py()), list(candidates(text, runs))
        lists = [pa.array([[dict(zip(kind.names, own)) for own in row] for row in rows], pa.list_(kind)) for rows, kind in ((spans, _SPAN), (strings, _CANDIDATE))]
        yield pa.RecordBatch.from_arrays([part["id"], *lists], ["id", "spans", "candidates"])


def widespread_identifiers(found: DataFrame, words: int = WORDS) -> list[str]:
    """The identifiers and candidates that occur in most different surroundings, copies of a passage counting once."""
    own = found.select(F.explode("candidates").alias("own")).select("own.value", "own.around")
    named = own.select(F.explode(F.array_distinct(F.concat(F.array("value"), F.regexp_extract_all("around", F.lit("([A-Za-z0-9_]{5,})"), 1)))).alias("word"), F.xxhash64("around").alias("place"))
    counted = named.groupBy("word").agg(F.count_distinct("place").alias("places")).filter(F.col("places") >= SEEN)
    return [row.word for row in counted.orderBy(F.desc("places"), "word").limit(words).collect()]


def added_bytes(value: str, around: str, compressor: zstandard.ZstdCompressor) -> float:
    """How many bytes each character of ``value`` adds to the compressed text around it."""
    alone = len(compressor.compress(around.encode()))
    return (len(compressor.compress(f"{around}\n{value}".encode())) - alone) / len(value)


def _judged(words: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What comes last in a dictionary is cheapest to refer to.
        primed = zstandard.ZstdCompressionDict("\n".join(reversed(words)).encode() + b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(level=9)
        compressor = zstandard.ZstdCompressor(dict_data=primed, write_checksum=False, write_content_size=False)
        for batch in batches:
            rows = []
            for spans, strings in zip(batch["spans"].to_pylist(), batch["candidates"].to_pylist(), strict=True):
                judged = [span | {"novelty": None} for span in spans]
                for own in strings:
                    novelty = added_bytes(own["value"], own["around"], compressor)
                    over = [span for span in judged if span["start"] < own["end"] and own["start"] < span["end"]]
                    for span in over:
                        span["novelty"] = max(novelty, span["novelty"] or 0.0)
                    if not over and novelty >= NOVELTY:
                        judged.append({"start": own["start"], "end": own["end"], "kind": ADDED_KIND, "novelty": novelty})
                rows.append(sorted(judged, key=lambda span: (span["start"], [*BASE_KINDS, ADDED_KIND].index(span["kind"]))))
            kind = pa.list_(pa.struct([*_SPAN, pa.field("novelty", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(rows, kind)], ["id", "spans"])

    return run


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id and its secrets' ``spans`` in order: start and end in characters, kind, and novelty.

    Known forms always count; their ``novelty`` is null where no sensitive word is near.  A
    null or empty text has no spans.  Rows with equal or null ids are judged each by itself.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    span = "start: bigint, end: bigint, kind: string"
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = plain.mapInArrow(_found, f"id {kind}, spans array<struct<{span}>>, candidates array<struct<start: bigint, end: bigint, value: string, around: string>>")
    found = stored(found, "secret-candidates")
    judged = found.mapInArrow(_judged(widespread_identifiers(found)), f"id {kind}, spans array<struct<{span}, novelty: double>>")
    return judged.withColumnRenamed("id", id_col)


def run_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Per document the number of secrets of each known form, their hash, and all spans."""
    found = secrets(read_table(spark, base, "documents"))

    def written(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = written(F.filter("spans", lambda s: s["kind"] != ADDED_KIND))
    return found.select("doc_id", *map(number, BASE_KINDS), F.sha2(known.cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
