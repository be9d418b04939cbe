"""Lookup joins: each fact meets the lookup row in force when the fact happened.

``lookup_join_asof`` joins facts to the latest lookup version (by log order) at
or before each fact.  A plain ``dim.seq <= fact.seq`` join would pair every fact
with every earlier version, and a window over the lookup key alone would send
all facts of a hot key (a department with a third of all employees, a product
with a tenth of all orders) to one task.  Instead the log is cut into ranges of
``seq``: facts and versions are shuffled once by (key, range) and a window
finds each fact's version inside its range.  Facts with none there take the
last version of an earlier range from a per-key list built from the lookup
side alone (one entry per range, so its length is bounded by the number of
ranges).  That join is on the lookup key: the planner broadcasts the lists
when they are small, and adaptive execution splits a hot key's facts
otherwise.

``lookup_join_static`` is the case of a lookup table that does not change; the
planner (with adaptive execution) broadcasts it only when its measured size is
under the broadcast threshold and otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ORDER = ["seq", "_side", "offset", "partition"]



def seq_bucket_width(rows: DataFrame, buckets: int) -> int:
    """Width of a seq range so that the seq span of ``rows`` splits into about ``buckets`` ranges.

    One small aggregate (two numbers reach the driver).  Ranges only balance
    the work: a row's range is a monotone function of its seq, so rows outside
    the measured span fall into the first or last ranges and results do not
    depend on the width.
    """
    row = rows.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if row is None or row["lo"] is None:
        return 1
    return max(1, (int(row["hi"]) - int(row["lo"])) // max(1, buckets) + 1)


def lookup_join_asof(
    facts: DataFrame,
    dims: DataFrame,
    fact_key: str | Column,
    dim_key: str = "ID",
    dim_col: str = "dim",
    how: str = "inner",
    buckets: int | None = None,
    width: int | None = None,
) -> DataFrame:
    """Join each fact to the lookup version latest in log order with seq <= its own.

    ``facts`` needs ``seq, offset, partition`` and the join key; ``dims`` needs
    ``dim_key, seq, offset, partition`` and a struct column ``dim_col``.  On
    equal seq the lookup version counts as earlier than the fact.  With
    ``how='inner'`` unmatched facts are dropped; with ``how='left'`` they are
    kept with a null ``dim_col``.  Facts with a null key never match.
    """
    spark = facts.sparkSession
    if width is None:
        if buckets is None:
            buckets = max(64, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
        # Measured on the lookup side, which is far smaller than the facts
        # and spans the same log.
        width = seq_bucket_width(dims, buckets)
    fact_cols = facts.columns
    key = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    keyed = facts.withColumn("_k", key)
    null_keyed = keyed.where(F.col("_k").isNull()).drop("_k")
    keyed = keyed.where(F.col("_k").isNotNull())

    bucket = F.floor(F.col("seq") / F.lit(width))
    f = keyed.select(
        F.col("_k"),
        bucket.alias("_b"),
        "seq",
        F.lit(1).alias("_side"),
        "offset",
        "partition",
        F.struct(*[F.col(c) for c in fact_cols]).alias("_fact"),
        F.lit(None).cast(dims.schema[dim_col].dataType).alias("_dim"),
    )
    d = dims.where(F.col(dim_key).isNotNull()).select(
        F.col(dim_key).alias("_k"),
        bucket.alias("_b"),
        "seq",
        F.lit(0).alias("_side"),
        "offset",
        "partition",
        F.lit(None).cast(f.schema["_fact"].dataType).alias("_fact"),
        F.col(dim_col).alias("_dim"),
    )
    # Facts and versions meet in one shuffle by (key, range); the window
    # finds each fact's version inside its own range.
    w = Window.partitionBy("_k", "_b").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_range = f.unionByName(d).withColumn("_in_range", F.last("_dim", ignorenulls=True).over(w)).where(F.col("_side") == 1)

    # Facts with no version inside their range take the last version of an
    # earlier range.  Built from the lookup side only: per key, the last
    # version of each range holding versions, at most one entry per range.
    per_range = d.groupBy("_k", "_b").agg(F.max_by(F.struct("_b", "_dim"), F.struct("seq", "offset", "partition")).alias("_v"))
    ranges = per_range.groupBy("_k").agg(F.array_sort(F.collect_list("_v")).alias("_ranges"))
    earlier = F.filter(F.col("_ranges"), lambda r: r["_b"] < F.col("_b"))
    joined = in_range.join(ranges, "_k", "left").select(
        "_fact.*", F.coalesce(F.col("_in_range"), F.try_element_at(earlier, F.lit(-1))["_dim"]).alias(dim_col)
    )
    if how == "inner":
        return joined.where(F.col(dim_col).isNotNull())
    if how == "left":
        return joined.unionByName(null_keyed.withColumn(dim_col, F.lit(None).cast(dims.schema[dim_col].dataType)))
    raise ValueError(f"unsupported join type {how!r}")


def lookup_join_static(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner") -> DataFrame:
    """Equi-join facts to a lookup table that does not change.

    No broadcast hint: the planner broadcasts the lookup side only when its
    size is known to be under ``spark.sql.autoBroadcastJoinThreshold``, and
    adaptive execution re-checks that with measured sizes at run time.
    """
    return facts.join(dim, facts[fact_key] == dim[dim_key], how)
