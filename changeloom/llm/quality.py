"""Quality rules: robust multivariate outliers among the statistics of texts.

Every text gets a few counts.  Their transformed values form a vector; for each
language and source the minimum covariance determinant gives a centre and a
shape that junk cannot pull away, and vectors too far from it by Mahalanobis
distance are rejected.

The estimate is found by concentration: keep the vectors nearest to the current
centre, estimate anew from those, repeat.  Only sums for each group travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.groups import stored
from changeloom.llm.text import chunks, hashed_words, is_space, mixed, utf8, windows
from changeloom.session import read_table

WINDOW = 5
STEPS = 4
CORE = 0.75
PRIOR_ROWS = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Deviations below these never matter, whatever the group: a group may have no symbols or repeats at all.
FLOORS = (0.5, 0.1, 0.3, 0.3, 0.1)
# Squared distances of usual texts follow the chi-squared law of as many degrees as there are COUNTS: its median, and what one in a thousand exceeds.
_MEDIAN_OF_CHI2 = 4.351
CUTOFF = 20.515
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[starts])


def _repeated_lines(data: np.ndarray, starts: np.ndarray, solid: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, for each text."""
    breaks = data == 10
    heads = np.unique(np.concatenate([starts[:-1][np.diff(starts) > 0], np.flatnonzero(breaks) + 1, [len(data)]]))
    heads = heads[: np.searchsorted(heads, len(data)) + 1]
    if len(heads) < 2:
        return np.zeros(len(starts) - 1, np.int64)
    kept = np.concatenate([[0], np.cumsum(~breaks, dtype=np.int64)])[heads]
    lines = pa.Array.from_buffers(pa.large_binary(), len(heads) - 1, [None, pa.py_buffer(kept), pa.py_buffer(data[~breaks])])
    codes = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    owner = np.searchsorted(starts, heads[:-1], side="right") - 1
    worded = _per_text(solid, heads) > 0
    keys, counts = np.unique(owner[worded] * len(heads) + codes[worded], return_counts=True)
    return np.bincount(keys // len(heads), counts - 1, len(starts) - 1).astype(np.int64)


def _repeated_words(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Words inside a window that its text holds twice or more, for each text."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    found = windows(hashes, WINDOW)
    inside = np.flatnonzero(owner[: len(found)] == owner[WINDOW - 1 :]) if len(found) else np.zeros(0, np.int64)
    keys = mixed(found[inside] ^ mixed(owner[inside].astype(np.uint64) + np.uint64(1)))
    _, where, counts = np.unique(keys, return_inverse=True, return_counts=True)
    begins = inside[counts[where] > 1]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, begins, 1)
    np.add.at(cover, begins + WINDOW, -1)
    return _per_text(np.cumsum(cover[:-1]) > 0, at)


def counted(texts: pa.Array) -> list[np.ndarray]:
    """The COUNTS of each text; null counts as empty."""
    data, starts = utf8(texts)
    solid = ~is_space(data)
    hashes, at = hashed_words(texts)
    chars = _per_text(solid & ((data & 0xC0) != 0x80), starts)
    return [np.diff(at), chars, _per_text(_SYMBOLS[data], starts), _repeated_lines(data, starts, solid), _repeated_words(hashes, at)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        found = [pa.array(x, pa.int64()) for x in counted(part["text"])]
        yield pa.RecordBatch.from_arrays([part["id"], part["key"], *found], ["id", "key", *COUNTS])


def _vector() -> Column:
    """The transformed statistics: length, word length, and the shares of symbols, repeated lines and repeated words."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return F.array(
        F.log1p("n_words"),
        F.log1p(F.col("word_chars") / words),
        F.log1p(F.col("n_symbols") * 10 / words),
        F.log1p(F.col("n_dup_lines")),
        F.col("n_repeat_words") / words,
    )


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from the joined ``centre`` under the joined ``shape``."""
    n = len(COUNTS)
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(n)]
    return sum((F.col("shape")[i * n + j] * off[i] * off[j] for i in range(n) for j in range(n)), F.lit(0.0))


def _moments(rows: DataFrame) -> DataFrame:
    """Row count, sums and sums of products of ``x`` for each key."""
    n = range(len(COUNTS))
    x = F.col("x")
    first = F.array(*[F.sum(x[i]) for i in n]).alias("first")
    second = F.array(*[F.sum(x[i] * x[j]) for i in n for j in n]).alias("second")
    return rows.groupBy("key").agg(F.count("*").alias("rows"), first, second)


def _solved(prior: tuple[np.ndarray, np.ndarray]):
    """Centres and inverse covariances from moments; small groups lean on the whole corpus."""
    mean_all, cov_all = prior

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            centres, shapes = [], []
            for rows, first, second in zip(frame["rows"], frame["first"], frame["second"], strict=True):
                own = np.asarray(first) / rows
                spread = np.asarray(second).reshape(len(own), -1) / rows - np.outer(own, own)
                part = rows / (rows + PRIOR_ROWS)
                cov = part * spread + (1 - part) * cov_all + np.diag(np.square(FLOORS))
                centres.append(part * own + (1 - part) * mean_all)
                shapes.append(np.linalg.inv(cov).ravel())
            yield pd.DataFrame({"key": frame["key"], "centre": centres, "shape": shapes})

    return run


def _core(measured: DataFrame) -> DataFrame:
    """The nearest CORE of each group's rows."""
    edge = measured.groupBy("key").agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
    return measured.join(edge, "key").filter("distance <= edge")


def outliers(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """``id``, ``key`` and ``distance``: how far each ``x`` lies from the robust centre of its ``key``.

    Distances are squared and scaled so that half of a group lies within the
    median of its chi-squared law, or closer.
    """
    n = range(len(COUNTS))
    x = F.col("x")
    middle = vectors.groupBy("key").agg(F.array(*[F.percentile_approx(x[i], 0.5, 1000) for i in n]).alias("centre"))
    flat = np.diag(1 / np.square(FLOORS)).ravel().tolist()
    fitted = stored(middle.withColumn("shape", F.array(*map(F.lit, flat))), "outlier-fit")
    # Half of all rows, those with typical values, stand behind groups with few rows of their own.
    whole = _moments(_core(vectors.join(fitted, "key").withColumn("distance", _distance())))
    total = whole.agg(F.sum("rows"), *[F.sum(F.col("first")[i]) for i in n], *[F.sum(F.col("second")[i]) for i in range(len(COUNTS) ** 2)]).first()
    if not total[0]:
        return vectors.select("id", "key", F.lit(0.0).alias("distance"), *COUNTS)
    mean = np.array(total[1 : len(COUNTS) + 1]) / total[0]
    cov = np.array(total[len(COUNTS) + 1 :]).reshape(len(COUNTS), -1) / total[0] - np.outer(mean, mean)
    for _ in range(steps):
        near = _core(vectors.join(fitted, "key").withColumn("distance", _distance()))
        fitted = stored(_moments(near).mapInPandas(_solved((mean, cov)), "key string, centre array<double>, shape array<double>"), "outlier-fit")
    measured = vectors.join(fitted, "key").withColumn("distance", _distance())
    halves = measured.groupBy("key").agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / _MEDIAN_OF_CHI2, F.lit(1.0)).alias("scale"))
    return measured.join(halves, "key").select("id", "key", (F.col("distance") / F.col("scale")).alias("distance"), *COUNTS)


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", by: tuple[str, ...] = ("lang", "source"), cutoff: float = CUTOFF) -> DataFrame:
    """The COUNTS of every text, ``base_failed`` (too short or too repetitive), its ``distance``, and ``kept``.

    Null texts have no words.  Nulls in the ``by`` columns form a group of
    their own; a group of any size, one row included, gets an estimate.
    """
    marks = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in by]
    plain = docs.select(F.col(id_col).alias("id"), F.concat_ws("\x01", *marks).alias("key"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    table = stored(plain.mapInArrow(_rows, f"id {kind}, key string, {counts}"), "text-statistics")
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    measured = outliers(table.withColumn("x", _vector()))
    return measured.select(F.col("id").alias(id_col), *COUNTS, failed.alias("base_failed"), (~failed & (F.col("distance") <= cutoff)).alias("kept"), "distance")


def run_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdicts for every document."""
    return quality_rules(read_table(spark, base, "documents"))
