"""Direct sync: replay a table's changes into a mirror of its current rows.

Per key the change last in log order decides: ``r``, ``c`` and ``u`` give the
after image, ``d`` removes the row, tombstones do nothing.  Redelivered copies
and late arrivals cannot change the result because the winner is chosen by
(seq, offset), not by arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.envelope import (
    CUSTOMERS,
    DEPARTMENTS,
    EMPLOYEES,
    ORDERS,
    PRODUCTS,
    TableSpec,
    epoch_ms_to_ts,
    parsed_table_changes,
    table_changes,
    utc_date,
)
from changeloom.operators.latest import apply_changes, latest_by_key
from changeloom.operators.sequence import number_in_log_order
from changeloom.plans.intake import parsed_once
from changeloom.session import run_folder
from changeloom.sinks.collections import read_collection, upsert, write_table
from changeloom.sources.topics import read_records

MIRROR_ORDER = ["seq", "offset", "partition"]


def image_columns(spec: TableSpec, img: str = "after") -> list[F.Column]:
    """The image fields as output columns; ORDER_TS (epoch ms) becomes a timestamp."""
    cols = []
    for name in spec.field_names:
        c = F.col(f"{img}.{name}")
        cols.append((epoch_ms_to_ts(c) if name == "ORDER_TS" else c).alias(name))
    return cols


def mirror_rows(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Current rows from typed changes of one table."""
    live = apply_changes(changes.select("id", "op", "after", *MIRROR_ORDER), ["id"], MIRROR_ORDER)
    return live.select(*image_columns(spec))


def direct_sync(records: DataFrame, spec: TableSpec, max_seq: int | None = None) -> DataFrame:
    changes = table_changes(records, spec)
    if max_seq is not None:
        changes = changes.where(F.col("seq") <= max_seq)
    return mirror_rows(changes, spec)


def net_changes_between(records: DataFrame, lo: int, hi: int, spec: TableSpec = EMPLOYEES) -> DataFrame:
    """Net changes between two log positions: mirror at ``lo`` against mirror at ``hi``."""
    changes = table_changes(records, spec).where(F.col("seq") <= hi)
    at_hi = apply_changes(changes.select("id", "op", "after", *MIRROR_ORDER), ["id"], MIRROR_ORDER).select("id", F.col("after").alias("b"))
    at_lo = apply_changes(
        changes.where(F.col("seq") <= lo).select("id", "op", "after", *MIRROR_ORDER), ["id"], MIRROR_ORDER
    ).select("id", F.col("after").alias("a"))
    both = at_lo.join(at_hi, "id", "full_outer")
    op = (
        F.when(F.col("a").isNull(), F.lit("c"))
        .when(F.col("b").isNull(), F.lit("d"))
        .when(~F.col("a").eqNullSafe(F.col("b")), F.lit("u"))
    )
    return both.select(F.col("id").alias("ID"), op.alias("op"), F.col("b").alias("after")).where(F.col("op").isNotNull())


def employee_history(records: DataFrame) -> DataFrame:
    """Every version of every employee row with the log interval it was valid for."""
    ch = table_changes(records, EMPLOYEES)
    # Events with equal (key, seq) are one event: keep the highest offset.
    ev = latest_by_key(ch.select("id", "seq", "op", "after", "source_ts_ms", "offset", "partition"), ["id", "seq"], ["offset", "partition"])
    # Numbered per (id, seq range), so a row with a very long history is not one task.
    numbered = number_in_log_order(ev, "id")
    hist = numbered.select(
        "id",
        "version",
        "op",
        "after",
        F.col("seq").alias("valid_from_seq"),
        F.col("next_seq").alias("valid_to_seq"),
        epoch_ms_to_ts(F.col("source_ts_ms")).alias("valid_from"),
    )
    return hist.where(F.col("after").isNotNull()).select(
        F.col("id").alias("ID"),
        "version",
        "op",
        F.col("after.NAME").alias("NAME"),
        F.col("after.DEPT_ID").alias("DEPT_ID"),
        F.col("after.SALARY").alias("SALARY"),
        F.col("after.EMAIL").alias("EMAIL"),
        "valid_from_seq",
        "valid_to_seq",
        "valid_from",
        F.col("valid_to_seq").isNull().alias("current"),
    )


def daily_batches(changes: DataFrame, first_day: dt.date) -> DataFrame:
    """Tag changes with their UTC day of delivery; earlier records join the first day."""
    day = utc_date(F.col("ts_ms"))
    return changes.withColumn("day", F.greatest(day, F.lit(first_day)))


def mirror_daily_merges(spark: SparkSession, records: DataFrame, first_day: dt.date, last_day: dt.date, folder: str) -> DataFrame:
    """Merge each day's changes into the mirror in turn and keep every day's version.

    The mirror keeps delete markers and the log order of each row, so a late
    record with a lower seq never overwrites a newer image.  Each day's
    version is written under ``{folder}/day=...`` and the next day merges into
    that written table, which keeps each step's plan short.
    """
    tagged = daily_batches(table_changes(records, EMPLOYEES), first_day).select("day", "id", "op", "after", *MIRROR_ORDER)
    # Decode once into a table partitioned by day; each merge then reads one partition.
    tagged.write.mode("overwrite").partitionBy("day").parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    state: DataFrame | None = None
    day = first_day
    while day <= last_day:
        todays = changes.where(F.col("day") == F.lit(day)).drop("day").select("id", "op", "after", *MIRROR_ORDER)
        merged = todays if state is None else state.unionByName(todays)
        version = latest_by_key(merged, ["id"], MIRROR_ORDER)
        path = f"{folder}/state/day={day.isoformat()}"
        version.write.mode("overwrite").parquet(path)
        state = spark.read.parquet(path)
        day += dt.timedelta(days=1)
    allv = spark.read.parquet(f"{folder}/state")
    return allv.where(F.col("op") != "d").select(F.col("day").cast("date").alias("day"), *image_columns(EMPLOYEES))


# Jobs


def run_direct_sync(spark: SparkSession, base: str, spec: TableSpec) -> DataFrame:
    """Skip tombstones, decode, quarantine rejects, apply changes by key, write the mirror."""
    records = read_records(spark, base)
    out = run_folder(spark, f"direct_sync_{spec.table.lower()}")
    changes = parsed_table_changes(parsed_once(records, [spec], out), spec)
    docs = changes.select(F.col("id").alias("_key"), *image_columns(spec, "after"), "op", *MIRROR_ORDER)
    path = f"{out}/{spec.table.lower()}"
    upsert(docs, path, ["_key"], MIRROR_ORDER, deleted=F.col("op") == "d")
    return read_collection(spark, path, ["_key"]).select(*spec.field_names)


def run_mirror_as_of_seq(spark: SparkSession, base: str, seq: int) -> DataFrame:
    return direct_sync(read_records(spark, base), EMPLOYEES, max_seq=seq)


def run_net_changes_between(spark: SparkSession, base: str, lo: int, hi: int) -> DataFrame:
    return net_changes_between(read_records(spark, base), lo, hi)


def run_employee_history(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "employee_history")
    return write_table(employee_history(read_records(spark, base)), f"{out}/history")


def run_mirror_daily_merges(spark: SparkSession, base: str, first_day: str, last_day: str) -> DataFrame:
    out = run_folder(spark, "mirror_daily_merges")
    return mirror_daily_merges(spark, read_records(spark, base), dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day), out)

