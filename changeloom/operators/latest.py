"""Collapsing a change log to its last row per key.

``max_by`` over a struct is a declarative aggregate: Spark computes a partial
result per key on the map side before the shuffle, so a hot key (one row with a
tenth of all changes) costs one row per map task in the exchange, not all its
changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_ORDER = ("seq", "offset", "partition")


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = LOG_ORDER) -> DataFrame:
    """The last row per key by ``order_by`` (default log order: seq, offset)."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order: Column = F.struct(*[F.col(c) for c in order_by])
    row = F.struct(*[F.col(c) for c in rest])
    return df.groupBy(*keys).agg(F.max_by(row, order).alias("_last")).select(*keys, "_last.*")


def apply_changes(changes: DataFrame, keys: Sequence[str] = ("id",), order_by: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Mirror semantics: the last change per key decides; a delete removes the row.

    ``changes`` carries ``op`` and ``after``; the result holds the live keys and
    their ``after`` image.  Replays and duplicates are harmless because the
    winner is chosen by log order, not by arrival.
    """
    last = latest_by_key(changes, keys, order_by)
    return last.where(F.col("op") != "d")
