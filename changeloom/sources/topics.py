"""Reading topic record dumps: the columns of Spark's Kafka source, stored as files.

Scans that remove repeated records measure their text first; topic filters reach the Parquet scan as
pushed filters, so a topic subset reads only the row groups that can hold it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.session import table_path

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
RECORD_ID = ["topic", "partition", "offset"]
PART_BYTES = 128 << 20


def read_records(spark: SparkSession, base: str, name: str = "change_records") -> DataFrame:
    """Read a record dump (``topic, partition, offset, timestamp, key, value``)."""
    return spark.read.parquet(table_path(base, name)).select(*RECORD_COLUMNS)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): dumps may hold a chunk twice."""
    return records.dropDuplicates(RECORD_ID)


def text_parts(records: DataFrame) -> int:
    """Into how many parts to deal the records, so that a task can sort the texts of one in little memory.

    The text is measured, which takes one pass: file sizes say little about it, as values repeat their schema.
    """
    size = records.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    return max(records.sparkSession.sparkContext.defaultParallelism, size // PART_BYTES + 1)


def _distinct_texts(records: DataFrame) -> DataFrame:
    """``distinct_records`` for whole values: dealt out first, as sorting each input file would take as much memory as its texts."""
    return distinct_records(records.repartition(text_parts(records), *RECORD_ID))


def topic_scan(records: DataFrame, topics: Iterable[str], start_offsets: Mapping[tuple[str, int], int] | None = None) -> DataFrame:
    """Records of the named topics from saved per-partition offsets onward.

    ``start_offsets`` maps (topic, partition) to the first offset to read;
    partitions without an entry start at the earliest offset.  The offsets are
    a small per-partition table, so they are applied as a column predicate
    rather than a join.
    """
    topics = list(topics)
    cond = F.col("topic").isin(*topics)
    for (topic, partition), start in (start_offsets or {}).items():
        cond = cond & ~(
            (F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") < F.lit(start))
        )
    return _distinct_texts(records.where(cond))


def topic_pattern_scan(records: DataFrame, regex: str) -> DataFrame:
    """Records of every topic whose whole name matches ``regex`` (case-sensitive)."""
    anchored = f"^(?:{regex})$"
    return _distinct_texts(records.where(F.col("topic").rlike(anchored)))
