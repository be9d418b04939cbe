"""Connected groups of links."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.session import run_folder

TASK_LINKS = 1 << 20  # that a task connects at a time
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries run in here delete their shuffle files when they end, not when the driver next collects garbage.

    For queries that run once, as a second run of the same DataFrame would shuffle again.
    """
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def stored(table: DataFrame, name: str = "step") -> DataFrame:
    """The table written to the shared folder and read back, so that its lineage ends there."""
    folder = run_folder(table.sparkSession, name)
    with shuffles_freed(table.sparkSession):
        table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _smallest(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of some links, and the smallest node that they connect it with."""
    nodes, ends = np.unique(np.concatenate([one, two]), return_inverse=True)
    a, b = ends[: len(one)], ends[len(one) :]
    root = np.arange(len(nodes))
    while len(apart := np.flatnonzero(root[a] != root[b])):
        a, b = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (further := root[root]).tobytes() != root.tobytes():
            root = further
    return nodes, nodes[root]


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's links as links to the smallest node, for each TASK_LINKS of them."""
    held, size = [], 0

    def stars() -> pa.RecordBatch:
        ends = (np.concatenate([batch[c].to_numpy() for batch in held]) for c in "ab")
        return pa.RecordBatch.from_arrays([pa.array(nodes) for nodes in _smallest(*ends)], ["a", "b"])

    for batch in batches:
        if held and size + len(batch) > TASK_LINKS:
            yield stars()
            held, size = [], 0
        held.append(batch)
        size += len(batch)
    if held:
        yield stars()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked with, for every node of the links ``a``, ``b``.

    Each task first connects the links that it holds, which settles a table of up
    to TASK_LINKS.  In a larger one every node then points its larger neighbours,
    then its smaller ones, to the smallest of all.  The number of links never
    grows, and the links end as stars.
    """
    links = stored(links.filter("a <> b").select("a", "b"), "links")
    tasks = -(-links.count() // TASK_LINKS)
    if tasks <= 1:
        return stored(links.coalesce(1).mapInArrow(_gathered, "a long, b long"), "links").toDF("node", "root")
    links = stored(links.mapInArrow(_gathered, "a long, b long").filter("a <> b").distinct(), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = stored(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.union(least).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
