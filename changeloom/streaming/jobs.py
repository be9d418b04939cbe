"""Structured Streaming versions of the sync and enrichment jobs.

Every job reads a stream of topic records (the file source here; Spark's
Kafka source yields the same columns once key and value are cast to text),
keeps its progress in a checkpoint, and writes with ``foreachBatch`` into a
collection folder where batch ``N`` overwrites only ``batch=N``.  A batch that
is replayed after a failure therefore replaces its own output, and because
every row carries its log order and delete marker, replays and duplicates
cannot change what readers see.

Lookup state for the enrichment streams (the latest department, customer or
product version per id) is itself a collection written per batch, with a
compacted latest-per-key snapshot every few batches.  Batch ``N`` joins its
facts against the versions stored by batches before ``N`` (the last snapshot
and the batches after it) plus the versions in the batch, with the same
seq-range as-of join as the batch jobs, so the state survives restarts, schema
changes (it is stored by column name) and hot keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeloom.functions.envelope import (
    CUSTOMERS,
    DEPARTMENTS,
    EMPLOYEES,
    ORDERS,
    PRODUCTS,
    TABLE_TOPICS,
    TableSpec,
    decoded,
    epoch_ms_to_ts,
    parse_changes,
    parsed_table_changes,
    rejected,
    rejects,
    utc_hour,
    without_read_values,
)
from changeloom.operators.asof import lookup_join_asof
from changeloom.operators.latest import latest_by_key
from changeloom.plans.mirrors import image_columns
from changeloom.plans.orders import ORDER_DOC_COLUMNS
from changeloom.plans.profiles import PROFILE_COLUMNS, department_versions, employee_facts, profile_rows
from changeloom.plans.shipments import SHIPMENT_COLUMNS, shipment_versions
from changeloom.plans.topics import require_known_topic
from changeloom.sinks.collections import read_collection, upsert, write_batch, written
from changeloom.sources.topics import RECORD_ID

RECORD_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
LOG = ["seq", "offset", "partition"]


def record_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of topic records landing as Parquet files under ``path``."""
    return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def kafka_record_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str], starting_offsets: str = "earliest") -> DataFrame:
    """The same record columns from a Kafka cluster (needs the Kafka source package)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select("topic", "partition", "offset", "timestamp", F.col("key").cast("string"), F.col("value").cast("string"))


def run_batches(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a ``foreachBatch`` query; with ``available_now`` wait until the input is consumed."""
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def _persisted(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Cache the micro-batch while ``fn`` reads it several times."""

    def wrapped(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return wrapped


def _parsed_once(fn: Callable[[DataFrame, int], None], topics: list[str]) -> Callable[[DataFrame, int], None]:
    """Parse the micro-batch's records of ``topics`` once and cache them while ``fn`` reads them.

    ``fn`` receives the ``parse_changes`` result and cuts its rejects and its
    tables from it, so each record value is decoded once per batch however
    many outputs the batch writes.
    """

    def wrapped(batch: DataFrame, batch_id: int) -> None:
        parsed = without_read_values(parse_changes(batch.where(F.col("topic").isin(*topics)))).persist()
        try:
            fn(parsed, batch_id)
        finally:
            parsed.unpersist()

    return wrapped


def stored_before(spark: SparkSession, path: str, batch_id: int, only_previous: bool = False) -> DataFrame | None:
    """Rows of a per-batch collection written by batches before ``batch_id``.

    With ``only_previous`` just the rows of batch ``batch_id - 1``.
    """
    rows = written(spark, path, before=batch_id)
    if rows is None:
        return None
    return rows.where(F.col("batch") == batch_id - 1).drop("batch") if only_previous else rows.drop("batch")


# Mirrors and business-key upserts


def mirror_batches(spec: TableSpec, folder: str) -> Callable[[DataFrame, int], None]:
    """Apply one batch of a table's changes to its mirror; quarantine the rejects."""

    def fn(parsed: DataFrame, batch_id: int) -> None:
        write_batch(rejects(parsed), f"{folder}/quarantine", batch_id)
        ch = parsed_table_changes(parsed, spec)
        docs = ch.select(F.col("id").alias("_key"), *image_columns(spec), "op", *LOG)
        upsert(docs, f"{folder}/{spec.table.lower()}", ["_key"], LOG, deleted=F.col("op") == "d", batch_id=batch_id)

    return _parsed_once(fn, [spec.topic])


def read_mirror(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return read_collection(spark, f"{folder}/{spec.table.lower()}", ["_key"]).select(*spec.field_names)


def routes_batches(routes: list[dict], folder: str) -> Callable[[DataFrame, int], None]:
    """Apply one batch to every mirror route's collection (one folder per db and collection)."""
    mirror_routes = [r for r in routes if r["write_mode"] == "mirror"]
    for route in mirror_routes:
        require_known_topic(route)

    def fn(parsed: DataFrame, batch_id: int) -> None:
        write_batch(rejects(parsed), f"{folder}/quarantine", batch_id)
        for route in mirror_routes:
            ch = parsed.where((F.col("topic") == route["topic"]) & F.col("reason").isNull())
            docs = ch.select("id", F.col("after_json").alias("doc"), "op", *LOG)
            path = f"{folder}/{route['target_db']}/{route['collection']}"
            upsert(docs, path, ["id"], LOG, deleted=F.col("op") == "d", batch_id=batch_id)

    return _parsed_once(fn, TABLE_TOPICS)


def read_routes_collections(spark: SparkSession, routes: list[dict], folder: str) -> DataFrame:
    parts = []
    for r in routes:
        if r["write_mode"] != "mirror":
            continue
        docs = read_collection(spark, f"{folder}/{r['target_db']}/{r['collection']}", ["id"])
        if docs is not None:
            parts.append(docs.select(F.lit(r["target_db"]).alias("target_db"), F.lit(r["collection"]).alias("collection"), "id", "doc"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shipments_batches(folder: str) -> Callable[[DataFrame, int], None]:
    def fn(batch: DataFrame, batch_id: int) -> None:
        v = shipment_versions(batch).select(*SHIPMENT_COLUMNS, "partition", "offset")
        upsert(v, f"{folder}/shipments", ["shipmentId"], ["partition", "offset"], batch_id=batch_id)

    return _persisted(fn)


def read_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection(spark, f"{folder}/shipments", ["shipmentId"]).select(*SHIPMENT_COLUMNS)


# Quarantine and counts


def start_quarantine(stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Append rejects to the quarantine table (the file sink commits each batch exactly once)."""
    bad = rejected(stream.where(F.col("topic").isin(*TABLE_TOPICS)))
    writer = bad.writeStream.format("parquet").option("path", f"{folder}/quarantine").option(
        "checkpointLocation", f"{folder}/_checkpoint"
    ).outputMode("append")
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records, one per (topic, partition, offset) even if input chunks repeat."""
    return spark.read.parquet(f"{folder}/quarantine").dropDuplicates(RECORD_ID)


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Running counts per (table, op, hour of source time), with no watermark.

    Without a watermark no record is ever too late: a record hours behind
    updates its own hour's count.  The de-duplication state on (topic,
    partition, offset) grows with the input, so run it on the RocksDB state
    store provider at scale.
    """
    ch = decoded(stream.where(F.col("topic").isin(*TABLE_TOPICS)), images=False).select(*RECORD_ID, "tbl", "op", "source_ts_ms").dropDuplicates(RECORD_ID)
    return ch.groupBy(F.col("tbl").alias("source_table"), "op", utc_hour(F.col("source_ts_ms")).alias("hour")).agg(
        F.count(F.lit(1)).alias("changes")
    )


def counts_batches(folder: str) -> Callable[[DataFrame, int], None]:
    """Write the counts updated in a batch; the latest batch's count per hour wins."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        upsert(rows, f"{folder}/counts", ["source_table", "op", "hour"], ["_batch"], batch_id=batch_id)

    return fn


def stream_hourly_counts(stream: DataFrame, folder: str) -> None:
    q = (
        hourly_counts(stream)
        .writeStream.outputMode("update")
        .foreachBatch(counts_batches(folder))
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection(spark, f"{folder}/counts", ["source_table", "op", "hour"]).select("source_table", "op", "hour", "changes")


# Enrichment with lookup state


COMPACT_EVERY = 8


def _snapshot_path(path: str) -> str:
    return f"{path.rstrip('/')}_latest"


def _lookup_state(spark: SparkSession, path: str, batch_id: int, key: str, dim_col: str, every_version: bool) -> DataFrame | None:
    """Lookup versions stored by batches before ``batch_id``.

    In latest-only mode some batches also write a snapshot of the latest version
    per key, so a batch reads the newest snapshot and the few batch folders after
    it, not the whole history.
    """
    if every_version:
        prior = stored_before(spark, path, batch_id)
        return None if prior is None else prior.select(key, *LOG, dim_col)
    if batch_id == 0:
        return None
    parts, snap = [], -1
    snapshots = written(spark, _snapshot_path(path), before=batch_id)
    if snapshots is not None:
        found = snapshots.agg(F.max("batch")).first()[0]
        if found is not None:
            snap = found
            parts.append(snapshots.where(F.col("batch") == snap).select(key, *LOG, dim_col))
    recent = written(spark, path, before=batch_id)
    if recent is not None:
        parts.append(recent.where(F.col("batch") > snap).select(key, *LOG, dim_col))
    if not parts:
        return None
    prior = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_by_key(prior, [key], LOG).select(key, *LOG, dim_col)


def with_state(
    spark: SparkSession,
    versions: DataFrame,
    path: str,
    batch_id: int,
    key: str,
    dim_col: str,
    every_version: bool = False,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Versions of this batch plus the stored versions from earlier batches.

    In log-order delivery only the latest stored version per key can apply.
    When records arrive out of log order, a later fact may need an older
    version, so ``every_version`` keeps them all.
    """
    prior = _lookup_state(spark, path, batch_id, key, dim_col, every_version)
    return versions if prior is None else versions.unionByName(prior)


def store_versions(
    versions: DataFrame,
    path: str,
    batch_id: int,
    key: str,
    every_version: bool = False,
    state: DataFrame | None = None,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Store the batch's lookup versions; on snapshot batches also the latest state.

    ``state`` is this batch's versions together with the earlier state (what
    ``with_state`` returned); its latest row per key is the snapshot.
    """
    if every_version:
        write_batch(versions, path, batch_id)
        return
    write_batch(latest_by_key(versions, [key], LOG), path, batch_id)
    if batch_id % compact_every == 0:
        write_batch(latest_by_key(versions if state is None else state, [key], LOG), _snapshot_path(path), batch_id)


def profile_batches(
    spark: SparkSession, folder: str, retry_unmatched: bool = False, compact_every: int = COMPACT_EVERY
) -> Callable[[DataFrame, int], None]:
    """Enrich one batch of employee changes with the department state, upsert profiles.

    With ``retry_unmatched`` (records arriving out of log order), every
    department version is kept.  Employee changes that found no department wait
    in a pending table and are joined again in later batches.  So is the change
    behind a profile when a version of its department arrives late, which may
    lie between the version it had met and the change.
    """
    dept_path, profile_path = f"{folder}/state/departments", f"{folder}/employeeProfiles"
    pending_path, matched_path = f"{folder}/state/pending", f"{folder}/state/matched"

    def fn(parsed: DataFrame, batch_id: int) -> None:
        write_batch(rejects(parsed), f"{folder}/quarantine", batch_id)
        versions = department_versions(parsed, parsed=True)
        dims = with_state(spark, versions, dept_path, batch_id, "ID", "dept", retry_unmatched, compact_every)
        emp = employee_facts(parsed, parsed=True).where(F.col("after.DEPT_ID").isNotNull())
        if retry_unmatched:
            # The previous batch's pending table carries every change still unmatched.
            pending = stored_before(spark, pending_path, batch_id, only_previous=True)
            matched = stored_before(spark, matched_path, batch_id)
            if pending is not None:
                emp = emp.unionByName(pending.select(*emp.columns))
            if matched is not None:
                latest = latest_by_key(matched.select(*emp.columns), ["id"], LOG)
                emp = emp.unionByName(latest.join(versions.select("ID").distinct(), F.col("after.DEPT_ID") == versions["ID"], "left_semi"))
            joined = lookup_join_asof(emp, dims, F.col("after.DEPT_ID"), dim_key="ID", dim_col="dept", how="left").persist()
            try:
                write_batch(joined.where(F.col("dept").isNull()).drop("dept"), pending_path, batch_id)
                found = joined.where(F.col("dept").isNotNull())
                upsert(found.drop("dept"), matched_path, ["id"], LOG, batch_id=batch_id)
                # A later join of the same change knew more versions, so it wins.
                upsert(profile_rows(found).withColumn("_joined", F.lit(batch_id)), profile_path, ["employeeId"], [*LOG, "_joined"], batch_id=batch_id)
            finally:
                joined.unpersist()
        else:
            joined = lookup_join_asof(emp, dims, F.col("after.DEPT_ID"), dim_key="ID", dim_col="dept")
            upsert(profile_rows(joined), profile_path, ["employeeId"], LOG, batch_id=batch_id)
        store_versions(versions, dept_path, batch_id, "ID", retry_unmatched, dims, compact_every)

    return _parsed_once(fn, [EMPLOYEES.topic, DEPARTMENTS.topic])


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection(spark, f"{folder}/employeeProfiles", ["employeeId"]).select(*PROFILE_COLUMNS)


def _versions(parsed: DataFrame, spec: TableSpec, fields: list[str], name: str) -> DataFrame:
    ch = parsed_table_changes(parsed, spec).where(F.col("after").isNotNull())
    return ch.select(F.col("id").alias("ID"), *LOG, F.struct(*[F.col(f"after.{f}").alias(f) for f in fields]).alias(name))


def order_batches(spark: SparkSession, folder: str, compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """Enrich one batch of order changes with customer and product state, upsert documents."""
    cust_path = f"{folder}/state/customers"
    prod_path = f"{folder}/state/products"

    def fn(parsed: DataFrame, batch_id: int) -> None:
        write_batch(rejects(parsed), f"{folder}/quarantine", batch_id)
        cust = _versions(parsed, CUSTOMERS, ["ID", "NAME", "SEGMENT"], "cust")
        prod = _versions(parsed, PRODUCTS, ["ID", "NAME", "PRICE"], "prod")
        orders = parsed_table_changes(parsed, ORDERS).where(F.col("after").isNotNull()).select("id", *LOG, "op", "after")
        cust_state = with_state(spark, cust, cust_path, batch_id, "ID", "cust", compact_every=compact_every)
        prod_state = with_state(spark, prod, prod_path, batch_id, "ID", "prod", compact_every=compact_every)
        with_cust = lookup_join_asof(orders, cust_state, F.col("after.CUSTOMER_ID"), dim_col="cust")
        both = lookup_join_asof(with_cust, prod_state, F.col("after.PRODUCT_ID"), dim_col="prod")
        docs = both.select(
            F.col("after.ID").alias("orderId"),
            F.col("after.STATUS").alias("status"),
            F.col("after.QUANTITY").alias("quantity"),
            F.col("after.AMOUNT").alias("amount"),
            epoch_ms_to_ts(F.col("after.ORDER_TS")).alias("orderTs"),
            F.col("cust.ID").alias("customerId"),
            F.col("cust.NAME").alias("customerName"),
            F.col("cust.SEGMENT").alias("segment"),
            F.col("prod.ID").alias("productId"),
            F.col("prod.NAME").alias("product"),
            F.col("prod.PRICE").alias("price"),
            F.col("op").alias("_op"),
            *LOG,
        )
        upsert(docs, f"{folder}/orders", ["orderId"], LOG, batch_id=batch_id)
        store_versions(cust, cust_path, batch_id, "ID", state=cust_state, compact_every=compact_every)
        store_versions(prod, prod_path, batch_id, "ID", state=prod_state, compact_every=compact_every)

    return _parsed_once(fn, [ORDERS.topic, CUSTOMERS.topic, PRODUCTS.topic])


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_collection(spark, f"{folder}/orders", ["orderId"]).select(*ORDER_DOC_COLUMNS)
