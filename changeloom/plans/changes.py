"""The decoded change table and the audits that run over it.

All jobs here start from the record dump, decode the five table topics once
and then aggregate.  Aggregations group by (table, key) or (topic, partition)
with map-side partial aggregation, so a hot row costs one partial row per
task in the shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.envelope import (
    EMPLOYEES,
    parse_changes,
    TABLE_TOPICS,
    decoded,
    epoch_ms_to_ts,
    rejected,
    table_changes,
    utc_hour,
)
from changeloom.operators.latest import latest_by_key
from changeloom.session import run_folder
from changeloom.sinks.collections import write_table
from changeloom.sources.topics import RECORD_ID, read_records

SCHEMA_PREFIX = "APPUSER."


def table_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("topic").isin(*TABLE_TOPICS))


def distinct_changes(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """Decodable records of the five table topics, one per (topic, partition, offset)."""
    return decoded(table_records(records), keep_value).dropDuplicates(RECORD_ID)


def source_table(col: str = "tbl") -> F.Column:
    return F.concat(F.lit(SCHEMA_PREFIX), F.col(col))


def decode_all_changes(records: DataFrame) -> DataFrame:
    """One typed change row per decodable record of all five tables.

    Images stay JSON objects (``before``/``after``) so tables with different
    columns share one change table; fields absent from an image stay absent.
    """
    return _change_table(distinct_changes(records))


def _change_table(ch: DataFrame) -> DataFrame:
    return ch.select(
        "topic",
        "partition",
        "offset",
        "tbl",
        "id",
        "op",
        "seq",
        epoch_ms_to_ts(F.col("ts_ms")).alias("ts"),
        epoch_ms_to_ts(F.col("source_ts_ms")).alias("source_ts"),
        (F.col("op") == "r").alias("snapshot"),
        F.col("before_json").alias("before"),
        F.col("after_json").alias("after"),
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Every distinct non-null record of the table topics that cannot be decoded."""
    return rejected(table_records(records)).dropDuplicates(RECORD_ID)


def decode_employee_changes(records: DataFrame) -> DataFrame:
    emp = table_changes(records, EMPLOYEES).dropDuplicates(["partition", "offset"])
    return emp.select("partition", "offset", "id", "op", "seq", epoch_ms_to_ts(F.col("ts_ms")).alias("ts"), "before", "after")


def _record_key_id(key: F.Column) -> F.Column:
    """The numeric ``payload.ID`` of a record key, as bigint (null if not a number)."""
    parsed = F.from_json(
        key,
        T.StructType([T.StructField("payload", T.StructType([T.StructField("ID", T.DoubleType())])), T.StructField("_corrupt", T.StringType())]),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"},
    )
    return F.when(parsed["_corrupt"].isNull(), parsed["payload"]["ID"].try_cast("bigint"))


def tombstone_audit(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Per table topic: deletes, tombstones, and those without their partner."""
    recs = table_records(records)
    # Repeated records go once their texts are read, so that no text is sorted.
    keys = recs.where(F.col("value").isNull()).select(*RECORD_ID, _record_key_id(F.col("key")).alias("tid"))
    tomb = keys.where(F.col("tid").isNotNull()).dropDuplicates(RECORD_ID).withColumnRenamed("offset", "t_offset")
    dels = decoded(recs).where(F.col("op") == "d").select(*RECORD_ID, "id").dropDuplicates(RECORD_ID)
    # A delete is orphaned when no tombstone of its key follows it: its offset
    # is above the key's last tombstone.  A tombstone is orphaned when no
    # delete of its key precedes it: its offset is below the key's first
    # delete.  Per-key extremes keep this linear however many changes a key has.
    key = ["topic", "partition", "id"]
    last_tomb = tomb.groupBy("topic", "partition", F.col("tid").alias("id")).agg(F.max("t_offset").alias("_last_tomb"))
    first_del = dels.groupBy(*key).agg(F.min("offset").alias("_first_del"))
    orphan_d = dels.join(last_tomb, key, "left").where(
        F.col("_last_tomb").isNull() | (F.col("_last_tomb") < F.col("offset"))
    )
    orphan_t = tomb.withColumnRenamed("tid", "id").join(first_del, key, "left").where(
        F.col("_first_del").isNull() | (F.col("_first_del") > F.col("t_offset"))
    )
    topics = spark.createDataFrame([(t,) for t in TABLE_TOPICS], "topic string")

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("topic").agg(F.count(F.lit(1)).alias(name))

    out = topics
    for df, name in ((dels, "deletes"), (tomb, "tombstones"), (orphan_d, "orphan_deletes"), (orphan_t, "orphan_tombstones")):
        out = out.join(count(df, name), "topic", "left")
    return out.select("topic", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("deletes", "tombstones", "orphan_deletes", "orphan_tombstones")])


def late_commits(records: DataFrame, max_lag_seconds: int = 60) -> DataFrame:
    ch = distinct_changes(records).where(F.col("op").isin("c", "u", "d"))
    lag = F.col("ts_ms") - F.col("source_ts_ms")
    return ch.where(lag > F.lit(max_lag_seconds * 1000)).select(
        "topic",
        "partition",
        "offset",
        "id",
        "op",
        epoch_ms_to_ts(F.col("source_ts_ms")).alias("source_ts"),
        epoch_ms_to_ts(F.col("ts_ms")).alias("delivered_ts"),
        lag.alias("lag_ms"),
    )


def change_counts_by_hour(records: DataFrame, qualified: bool = True) -> DataFrame:
    ch = distinct_changes(records)
    table = source_table() if qualified else F.col("tbl")
    return ch.groupBy(table.alias("source_table"), "op", utc_hour(F.col("source_ts_ms")).alias("hour")).agg(
        F.count(F.lit(1)).alias("changes")
    )


def approx_changed_keys(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    ch = distinct_changes(records)
    return ch.groupBy(source_table().alias("source_table")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("id", rsd).alias("keys")
    )


def hot_keys_top(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` source rows with the most change records (a top-k report)."""
    ch = distinct_changes(records)
    counts = ch.groupBy(source_table().alias("source_table"), "id").agg(F.count(F.lit(1)).alias("records"))
    top = counts.orderBy(F.col("records").desc(), "source_table", "id").limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), "source_table", "id"))
    return top.select(rank.cast("int").alias("rank"), "source_table", "id", "records")


def capture_lag_percentiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    ch = distinct_changes(records).where(F.col("op").isin("c", "u", "d"))
    lag = (F.unix_millis(F.col("timestamp")) - F.col("source_ts_ms")).cast("double")
    pct = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    agg = ch.groupBy("topic").agg(F.count(F.lit(1)).alias("events"), pct.alias("_p"), F.max(lag).alias("max_ms"))
    return agg.select(
        "topic", "events", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"), F.col("_p")[2].alias("p99_ms"), "max_ms"
    )


def latest_change_per_row(records: DataFrame) -> DataFrame:
    ch = decoded(table_records(records)).select(source_table().alias("source_table"), "id", "op", "seq", "offset", "partition")
    return latest_by_key(ch, ["source_table", "id"]).select("source_table", "id", "op", "seq")


def _snapshot_cutoffs(ch: DataFrame) -> DataFrame:
    snap = ch.where(F.col("op") == "r")
    return snap.groupBy("tbl").agg(F.count_distinct("id").alias("snapshot_rows"), F.max("scn").alias("snapshot_seq"))


def snapshot_positions(records: DataFrame) -> DataFrame:
    ch = distinct_changes(records)
    cut = _snapshot_cutoffs(ch)
    log = ch.where(F.col("op").isin("c", "u", "d")).select("tbl", "seq")
    counted = log.join(cut.select("tbl", "snapshot_seq"), "tbl").groupBy("tbl").agg(
        F.sum((F.col("seq") > F.col("snapshot_seq")).cast("bigint")).alias("log_changes"),
        F.sum((F.col("seq") <= F.col("snapshot_seq")).cast("bigint")).alias("early_changes"),
    )
    out = cut.join(counted, "tbl", "left")
    return out.select(
        source_table().alias("source_table"),
        "snapshot_rows",
        "snapshot_seq",
        F.coalesce("log_changes", F.lit(0)).cast("bigint").alias("log_changes"),
        F.coalesce("early_changes", F.lit(0)).cast("bigint").alias("early_changes"),
    )


def snapshot_then_log(records: DataFrame) -> DataFrame:
    """Per table: its snapshot reads, then only log changes after the snapshot position."""
    ch = distinct_changes(records)
    cut = _snapshot_cutoffs(ch).select("tbl", "snapshot_seq")
    joined = ch.join(cut, "tbl", "left")
    keep = (F.col("op") == "r") | (F.col("op").isin("c", "u", "d") & (F.col("seq") > F.col("snapshot_seq")))
    return joined.where(keep).select("topic", "partition", "offset", source_table().alias("source_table"), "id", "op", "seq")


def include_tables(records: DataFrame, include_list: str = "APPUSER.EMPLOYEES, APPUSER.DEPARTMENTS") -> DataFrame:
    names = [n.strip() for n in include_list.split(",") if n.strip()]
    ch = distinct_changes(records)
    qualified = F.concat(F.col("schema_name"), F.lit("."), F.col("tbl"))
    return ch.where(qualified.isin(*names)).select("topic", "partition", "offset", qualified.alias("source_table"))


def route_to_topics(records: DataFrame, prefix: str = "oracle") -> DataFrame:
    ch = distinct_changes(records)
    routed = F.concat_ws(".", F.lit(prefix), F.col("schema_name"), F.col("tbl"))
    return ch.select("topic", "partition", "offset", routed.alias("routed_topic"))


_SCHEMA_FIELDS = T.StructType(
    [
        T.StructField(
            "schema",
            T.StructType(
                [
                    T.StructField(
                        "fields",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("field", T.StringType()),
                                    T.StructField(
                                        "fields",
                                        T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("type", T.StringType())])),
                                    ),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)


def schema_history(records: DataFrame) -> DataFrame:
    """Row schema versions per topic, read from the schema embedded in each record."""
    ch = distinct_changes(records, keep_value=True)
    emb = F.from_json(F.col("value"), _SCHEMA_FIELDS)["schema"]["fields"]
    after = F.get(F.filter(emb, lambda f: f["field"] == "after"), F.lit(0))["fields"]
    entries = F.array_sort(F.transform(after, lambda f: F.concat(f["field"], F.lit(":"), f["type"])))
    versions = ch.select("topic", "seq", entries.alias("fields")).where(F.col("fields").isNotNull())
    agg = versions.groupBy("topic", "fields").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("records")
    )
    w = Window.partitionBy("topic").orderBy("first_seq", "fields")
    prev = F.lag("fields").over(w)
    empty = F.array().cast("array<string>")
    return agg.select(
        "topic",
        F.row_number().over(w).cast("int").alias("version"),
        "fields",
        "first_seq",
        "last_seq",
        "records",
        F.when(prev.isNull(), empty).otherwise(F.array_sort(F.array_except("fields", prev))).alias("added"),
        F.when(prev.isNull(), empty).otherwise(F.array_sort(F.array_except(prev, "fields"))).alias("dropped"),
    )


# Jobs


def run_decode_all_changes(spark: SparkSession, base: str) -> DataFrame:
    """Decode all table topics once; write the quarantine and the change table by table.

    The parsed records are kept (memory, spilling to disk) only while the two
    tables are written, with the raw text kept for rejects alone.
    """
    records = read_records(spark, base)
    out = run_folder(spark, "decode_all_changes")
    parsed = parse_changes(table_records(records)).withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = parsed.where(F.col("reason") != "tombstone").select("topic", "partition", "offset", "value", "reason")
        write_table(rejects.dropDuplicates(RECORD_ID), f"{out}/quarantine")
        good = parsed.where(F.col("reason").isNull()).dropDuplicates(RECORD_ID)
        changes = write_table(_change_table(good), f"{out}/changes", partition_by=["tbl"])
    finally:
        parsed.unpersist()
    return changes


def run_quarantine_malformed(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "quarantine_malformed")
    return write_table(quarantine(read_records(spark, base)), f"{out}/quarantine")


def run_route_to_topics(spark: SparkSession, base: str, prefix: str = "oracle") -> DataFrame:
    out = run_folder(spark, "route_to_topics")
    return write_table(route_to_topics(read_records(spark, base), prefix), f"{out}/records", partition_by=["routed_topic"])


def heavy_keys(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Source rows holding at least ``share`` of their topic's records.

    Counts are exact: a per-(topic, id) count with map-side partial
    aggregation costs one shuffle row per key per task, and the per-topic
    totals are a five-row table.  Tombstones count (their key names the row);
    undecodable values do not.
    """
    parsed = parse_changes(table_records(records))
    kept = (
        parsed.where(F.col("reason").isNull() | (F.col("reason") == "tombstone"))
        .select("topic", "partition", "offset", _record_key_id(F.col("key")).alias("id"))
        .dropDuplicates(RECORD_ID)
    )
    per_key = kept.groupBy("topic", "id").agg(F.count(F.lit(1)).alias("records"))
    totals = kept.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    joined = per_key.join(totals, "topic")
    return joined.where(F.col("id").isNotNull() & (F.col("records") >= F.lit(share) * F.col("_total"))).select("topic", "id", "records")
