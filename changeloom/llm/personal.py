"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust a score.

E-mail addresses, IP addresses, payment cards and phone numbers that pass their
check always count.  Other kinds are proposed as well, and kept if their score,
raised or lowered by the words around them, reaches the threshold.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from changeloom.llm.text import chunks
from changeloom.session import read_table

THRESHOLD = 0.5
NEAR = 48

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "short_card", "national_id")

# Patterns start where no match can have begun earlier, so each text is read once even if it is one long run.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Characters in an account number of each country, by the IBAN registry.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST",
        26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HU LB NI PL SV",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}
# What follows the country code and check digits, in groups of four.
_IBAN_RESTS = {
    length: re.compile(rf"(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "") + "(?![A-Za-z0-9])")
    for length in set(_IBAN_LENGTHS.values())
}


def _any_of(words: str) -> re.Pattern[str]:
    """Any of the words, whole and in either case."""
    return re.compile(rf"(?<![^\W_])(?:{words.replace(' ', '|')})(?![^\W_])", re.IGNORECASE)


# Words that make a span of a kind likelier, and words that speak against any kind.
_FOR = {
    "iban": _any_of("iban accounts? konto kontonummer compte cuenta bank bankverbindung transfers?"),
    "short_card": _any_of("cards? karte kreditkarte carte tarjeta credit amex payments?"),
    "national_id": _any_of("ssn social security tax identity ausweis personalausweis national"),
}
_AGAINST = _any_of(r"orders? invoices? versions? isbn serial tracking part\sno models?")
_START_SCORES = {"iban": 0.7, "short_card": 0.4, "national_id": 0.3}


class Span(NamedTuple):
    """A found span in code points, end exclusive."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int("0246813579"[int(d)]) for d in even)) % 10 == 0


def mod97(code: str) -> bool:
    """Whether an account number passes the mod-97 check of ISO 13616."""
    plain = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done:
            piece = _LOCAL.search(text[max(done, start - 256) : start])
            if not piece:
                break
            start -= len(piece[0])
            if len(piece[0]) < 256:
                break
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    for head in _IBAN.finditer(text):
        rest = _IBAN_RESTS[_IBAN_LENGTHS[head[1]]].match(text, head.end()) if head[1] in _IBAN_LENGTHS else None
        if rest and mod97(text[head.start() : rest.end()]):
            yield head.start(), rest.end()


def _digits(text: str) -> str:
    return text.replace(" ", "").replace("-", "")


def find(text: str) -> list[Span]:
    """All personal data of a text, by kind and then by place."""
    spans = [Span("email", a, b, 1.0) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(Span("ip", m.start(), m.end(), 1.0))
    short = []
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() <= 38 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            kind = "card" if len(digits) >= 16 else "short_card"
            (spans if kind == "card" else short).append(Span(kind, m.start(), m.end(), 1.0))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(m[0].count, "0123456789")) <= 15:
            spans.append(Span("phone", m.start(), m.end(), 1.0))
    added = [Span("iban", a, b, 1.0) for a, b in _ibans(text)]
    added += short + [Span("national_id", m.start(), m.end(), 1.0) for m in _NATIONAL.finditer(text)]
    return spans + [s for s in (_weighed(text, s) for s in added) if s.score >= THRESHOLD]


def _weighed(text: str, span: Span) -> Span:
    """An added span with its score: the kind's own, more or less by the words near it."""
    near = text[max(0, span.start - NEAR) : span.start] + " " + text[span.end : span.end + NEAR]
    score = _START_SCORES[span.kind] + 0.3 * bool(_FOR[span.kind].search(near)) - 0.3 * bool(_AGAINST.search(near))
    return span._replace(score=round(score, 2))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        counts: dict[str, list[int]] = {kind: [] for kind in BASE_KINDS}
        digests, listed, scores = [], [], []
        for text in part["text"].to_pylist():
            spans = find(text or "")
            for kind, own in counts.items():
                own.append(sum(s.kind == kind for s in spans))
            named = [f"{s.kind}:{s.start}:{s.end}" for s in spans]
            base = ",".join(named[: sum(s.kind in BASE_KINDS for s in spans)])
            digests.append(hashlib.sha256(base.encode()).hexdigest())
            listed.append(",".join(named))
            scores.append([s.score for s in spans])
        columns = [pa.array(counts[kind], pa.int64()) for kind in BASE_KINDS]
        columns += [pa.array(digests, pa.string()), pa.array(listed, pa.string()), pa.array(scores, pa.list_(pa.float64()))]
        names = ["id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans", "scores"]
        yield pa.RecordBatch.from_arrays([part["id"], *columns], names)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data of every text, one row a document.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone``; ``spans`` lists
    ``kind:start:end`` by kind and place, ``scores`` their scores, and
    ``base_sha256`` digests the part of the list that those four kinds make.
    A null text counts as empty; rows that repeat an id each get their row.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    found = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        _rows, f"id {kind}, {counts}, base_sha256 string, spans string, scores array<double>"
    )
    return found.withColumnRenamed("id", id_col)


def run_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, base, "documents"))
