"""Per-key sequence operators that stay parallel on hot keys.

``previous_in_log_order`` gives each row the row before it in log order within
its key.  A plain ``lag`` over ``partitionBy(key)`` puts all rows of a key in
one task; a product whose price ticks make a tenth of the log would then be
sorted by a single task.  Here the window runs per (key, seq range), and the
first row of each range is seeded with the last row of the previous non-empty
range, taken from a small per-(key, range) summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeloom.operators.asof import seq_bucket_width

_ORDER = ["seq", "offset", "partition"]


def previous_in_log_order(df: DataFrame, key: str, value: str, buckets: int | None = None, width: int | None = None) -> DataFrame:
    """Add ``prev_<value>``: the ``value`` column of the previous row of the same key.

    Log order is (seq, offset, partition).  The first row of a key gets null
    and ``has_prev`` false.
    """
    spark = df.sparkSession
    if width is None:
        if buckets is None:
            buckets = max(64, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
        width = seq_bucket_width(df, buckets)
    cols = df.columns
    b = F.floor(F.col("seq") / F.lit(width))
    rows = df.select(F.col(key).alias("_k"), b.alias("_b"), *_ORDER, F.lit(False).alias("_seed"), F.struct(*[F.col(c) for c in cols]).alias("_row"))
    last = rows.groupBy("_k", "_b").agg(F.max_by(F.struct(*_ORDER, "_row"), F.struct(*_ORDER)).alias("_last"))
    prev_last = F.lag("_last").over(Window.partitionBy("_k").orderBy("_b"))
    seeds = (
        last.select("_k", "_b", prev_last.alias("_p"))
        .where(F.col("_p").isNotNull())
        .select("_k", "_b", *[F.col(f"_p.{c}").alias(c) for c in _ORDER], F.lit(True).alias("_seed"), F.col("_p._row").alias("_row"))
    )
    w = Window.partitionBy("_k", "_b").orderBy(*_ORDER)
    out = rows.unionByName(seeds).select(
        "_seed",
        "_row",
        F.lag(F.col("_row").getField(value)).over(w).alias("_prev"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("has_prev"),
    )
    return out.where(~F.col("_seed")).select("_row.*", F.col("_prev").alias(f"prev_{value}"), "has_prev")


def number_in_log_order(df: DataFrame, key: str, buckets: int | None = None, width: int | None = None) -> DataFrame:
    """Add ``version`` (1, 2, ... per key in log order) and ``next_seq`` (seq of the next row, or null).

    The window runs per (key, seq range).  Each row's version adds the number
    of rows in earlier ranges of its key, and the last row of a range takes
    ``next_seq`` from the first row of the next non-empty range; both come
    from a per-key list with one entry per range.
    """
    spark = df.sparkSession
    if width is None:
        if buckets is None:
            buckets = max(64, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
        width = seq_bucket_width(df, buckets)
    cols = df.columns
    b = F.floor(F.col("seq") / F.lit(width))
    rows = df.select(F.col(key).alias("_k"), b.alias("_b"), *_ORDER, F.struct(*[F.col(c) for c in cols]).alias("_row"))
    w = Window.partitionBy("_k", "_b").orderBy(*_ORDER)
    in_range = rows.select(
        "_k",
        "_b",
        "_row",
        F.row_number().over(w).alias("_n"),
        F.lead("seq").over(w).alias("_next"),
    )
    per_range = rows.groupBy("_k", "_b").agg(
        F.count(F.lit(1)).alias("_count"), F.min(F.struct(*_ORDER)).getField("seq").alias("_first_seq")
    )
    lists = per_range.groupBy("_k").agg(F.array_sort(F.collect_list(F.struct("_b", "_count", "_first_seq"))).alias("_ranges"))
    before = F.aggregate(F.filter("_ranges", lambda r: r["_b"] < F.col("_b")), F.lit(0).cast("bigint"), lambda acc, r: acc + r["_count"])
    after = F.try_element_at(F.filter("_ranges", lambda r: r["_b"] > F.col("_b")), F.lit(1))
    return in_range.join(lists, "_k", "left").select(
        "_row.*",
        (F.col("_n") + before).cast("int").alias("version"),
        F.coalesce(F.col("_next"), after["_first_seq"]).alias("next_seq"),
    )
