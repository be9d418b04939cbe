"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds all substrings of a bounded sample of
labelled text.  A text is cut greedily into the longest phrases that the sample
contains; the language that needs the fewest phrases for the text wins.

Automata are small tables, so a batch of texts walks through all of them at once
with array operations.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from changeloom.llm.text import chunks, releasing
from changeloom.session import read_table

SAMPLES = 64
SAMPLE_CHARS = 600
SYMBOLS = 64
STRETCH = 512
_SPACE, _UNKNOWN = 1, 0
_CODES = 0x110000


@dataclass
class Model:
    """Languages, the symbol of each code point, and the automata's transitions in one table.

    ``steps[state * SYMBOLS + symbol]`` is the next state, 0 if there is none;
    ``roots`` has each language's first state.
    """

    languages: list[str]
    symbols: np.ndarray
    steps: np.ndarray
    roots: np.ndarray


def _automaton(word: np.ndarray) -> np.ndarray:
    """Transitions of the suffix automaton of a symbol sequence: a row a state, -1 for none."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in word.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.full((len(moves), SYMBOLS), -1, np.int32)
    for state, own in enumerate(moves):
        for c, to in own.items():
            table[state, c] = to
    return table


def _spelled(texts: list[str], symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as symbols in a row, runs of non-letters as one space, and where each text starts."""
    lowered = [t.lower() for t in texts]
    found = symbols[np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in lowered], dtype=np.int64)])
    keep = np.ones(len(found), bool)
    keep[1:] = (found[1:] != _SPACE) | (found[:-1] != _SPACE)
    return found[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def _symbols(samples: dict[str, list[str]]) -> np.ndarray:
    """A symbol for each code point: letters by frequency; rarer ones share the last symbols by their block of 128."""
    counts = Counter(c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha())
    table = np.full(_CODES, _SPACE, np.uint8)
    codes = np.array([c for c in range(_CODES) if chr(c).isalpha()])
    table[codes] = SYMBOLS - 16 + (codes >> 7) % 16
    for k, (c, _) in enumerate(counts.most_common(SYMBOLS - 18)):
        table[ord(c)] = k + 2
    return table


def learn_model(samples: dict[str, list[str]]) -> Model:
    """Automata of the sample texts of each language."""
    languages, symbols = sorted(samples), _symbols(samples)
    tables, roots, at = [np.zeros((1, SYMBOLS), np.int32)], [], 1
    for language in languages:
        own = _automaton(_spelled([" " + " ".join(samples[language]) + " "], symbols)[0])
        roots.append(at)
        tables.append(np.where(own < 0, 0, own + at).astype(np.int32))
        at += len(own)
    return Model(languages, symbols, np.concatenate(tables).ravel(), np.array(roots, np.int32))


def phrases(texts: list[str], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text needs in each language, and each text's number of symbols.

    Texts are walked in stretches of a fixed length, side by side; a stretch
    costs at most one phrase more than the text in one piece.
    """
    spelled, starts = _spelled(texts, model.symbols)
    pieces = -(-np.diff(starts) // STRETCH)
    owner = np.repeat(np.arange(len(texts)), pieces)
    first = np.concatenate([[0], np.cumsum(pieces)])[:-1]
    begin = starts[owner] + (np.arange(len(owner)) - first[owner]) * STRETCH
    size = np.minimum(starts[owner + 1] - begin, STRETCH)
    order = np.argsort(-size, kind="stable")
    owner, begin, size = owner[order], begin[order], size[order]
    roots = model.roots[:, None]
    state = np.repeat(roots, len(owner), axis=1)
    count = np.ones(state.shape, np.int32)
    for t in range(int(size[0]) if len(size) else 0):
        live = int(np.searchsorted(-size, -t, side="left"))
        symbol = spelled[begin[:live] + t].astype(np.int32)
        to = model.steps[state[:, :live] * SYMBOLS + symbol]
        ended = to == 0
        count[:, :live] += ended
        again = model.steps[roots * SYMBOLS + symbol]
        state[:, :live] = np.where(ended, np.where(again == 0, roots, again), to)
    total = np.zeros((len(model.languages), len(texts)))
    for k in range(len(model.languages)):
        total[k] = np.bincount(owner, count[k], len(texts))
    return total, np.diff(starts)


def sample_texts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[str]]:
    """At most SAMPLES passages of SAMPLE_CHARS characters for each label, drawn by the hash of the text.

    The hash also draws where in its text a passage begins.  Copies of a text
    give one passage.  This bounds what the driver and the model hold by the number of languages.
    Rows without label or letter are left out.
    """
    drawn = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    slot = F.pmod(F.xxhash64(text_col), F.lit(SAMPLES))
    begin = F.pmod(F.xxhash64(F.col(text_col), F.lit(2)), F.greatest(F.char_length(text_col) - SAMPLE_CHARS + 1, F.lit(1))) + 1
    passage = F.struct(F.xxhash64(F.col(text_col), F.lit(1)).alias("draw"), F.substring(F.col(text_col), begin.cast("int"), F.lit(SAMPLE_CHARS)).alias("passage"))
    rows = drawn.groupBy(F.col(lang_col).alias("lang"), slot.alias("slot")).agg(F.min(passage).alias("one")).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.slot)):
        samples.setdefault(row.lang, []).append(row.one.passage)
    return samples


def _labelled(model: Model, text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array(model.languages + ["und"], dtype=object)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text_col, limit=4 << 20):
            texts = ["" if t is None else t for t in part[text_col].to_pylist()]
            needed, _ = phrases(texts, model)
            best = needed.argmin(axis=0)
            ranked = np.sort(needed, axis=0)
            next_best = ranked[1] if len(ranked) > 1 else ranked[0] * 2
            sure = 1 - np.divide(ranked[0], next_best, out=np.ones(len(best)), where=next_best > 0)
            lettered = np.fromiter((any(map(str.isalpha, t)) for t in texts), bool, len(texts))
            lang = names[np.where(lettered, best, len(model.languages))]
            yield part.append_column("lang_pred", pa.array(lang, pa.string())).append_column("score", pa.array(np.where(lettered, sure, 0.0)))

    return run


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows with their ``lang_pred`` and ``score``; columns of these names are replaced.

    The score is the share of phrases that the winner saves against the next
    language.  Texts that are null or have no letter are ``und`` with score 0;
    ties go to the first language by name.
    """
    plain = docs.drop("lang_pred", "score")
    if not model.languages:
        return plain.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    found = StructType([*plain.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return plain.mapInArrow(_labelled(model, text_col), found)


def fold(id_col: str, folds: int) -> Column:
    """A row's fold by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def run_language_id(spark: SparkSession, base: str) -> DataFrame:
    """Languages of the whole table, learned from two of three folds."""
    docs = read_table(spark, base, "documents")
    model = learn_model(sample_texts(docs.filter(fold("doc_id", 3) != 1)))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
