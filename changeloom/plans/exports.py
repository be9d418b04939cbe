"""Changes derived from full table exports, and replica reconciliation.

A full export is a table version.  Two versions give the net changes between
them with one full outer join on the key (``snapshot_diff``); the same join
against a replica collection reports what the replica misses or got wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.encode import encode_key, encode_value, with_tombstones
from changeloom.functions.envelope import EMPLOYEES
from changeloom.operators.latest import latest_by_key
from changeloom.operators.asof import lookup_join_static
from changeloom.session import read_table, run_folder
from changeloom.sinks.collections import sync_collection, write_table

EXPORT_FIELDS = ["name", "dept_id", "salary", "email"]
SOURCE_TABLE = "APPUSER.EMPLOYEES"


def export_version(exports: DataFrame, export_id: int) -> DataFrame:
    """One export: exact duplicate rows counted once."""
    return exports.where(F.col("export_id") == export_id).dropDuplicates()


def _image(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in EXPORT_FIELDS])


def snapshot_load(table: DataFrame, keys: list[str], seq: int = 0, source_table: str = SOURCE_TABLE) -> DataFrame:
    """Each existing row as a snapshot-read change (op 'r', no before image)."""
    return table.select(
        F.lit(source_table).alias("source_table"),
        *keys,
        F.lit("r").alias("op"),
        F.lit(seq).cast("bigint").alias("seq"),
        _image().alias("after"),
    )


def snapshot_diff(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Insert, update and delete changes with full images between two versions.

    Unchanged rows emit nothing; values compare null-safe and text exactly.
    Applying the result to ``old`` gives ``new``.
    """
    o = old.select(*keys, _image().alias("before"))
    n = new.select(*keys, _image().alias("after"))
    both = o.join(n, keys, "full_outer")
    op = (
        F.when(F.col("before").isNull(), F.lit("c"))
        .when(F.col("after").isNull(), F.lit("d"))
        .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("u"))
    )
    return both.select(*keys, op.alias("op"), "before", "after").where(F.col("op").isNotNull())


def reconcile(source: DataFrame, replica: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Keys missing from, extra in, or different in the replica, with the differing columns."""
    s = source.select(*keys, F.struct(*fields).alias("s"))
    r = replica.select(*keys, F.struct(*fields).alias("r"))
    both = s.join(r, keys, "full_outer")
    diffs = F.array_compact(F.array(*[F.when(~F.col(f"s.{f}").eqNullSafe(F.col(f"r.{f}")), F.lit(f)) for f in sorted(fields)]))
    status = (
        F.when(F.col("r").isNull(), F.lit("missing"))
        .when(F.col("s").isNull(), F.lit("extra"))
        .when(F.size(diffs) > 0, F.lit("different"))
    )
    empty = F.array().cast("array<string>")
    return both.select(*keys, status.alias("status"), F.when(status == "different", diffs).otherwise(empty).alias("diff_columns")).where(
        F.col("status").isNotNull()
    )


def apply_to_collection(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Mirror-sink semantics on a collection: c/u replace or insert, d removes.

    Target rows count as earlier than every change, so any change wins.
    """
    base = target.select(*keys, F.lit(0).alias("_pos"), F.lit("r").alias("op"), _image().alias("after"))
    ch = changes.select(*keys, F.lit(1).alias("_pos"), "op", "after")
    last = latest_by_key(base.unionByName(ch), keys, ["_pos"])
    return last.where(F.col("op") != "d").select(*keys, *[F.col(f"after.{c}").alias(c) for c in EXPORT_FIELDS])


def exports_to_changes(exports: DataFrame) -> DataFrame:
    """Snapshot of export 1 at seq 1, then the net changes to export 2 at seq 2."""
    first = export_version(exports, 1)
    snap = snapshot_load(first, ["emp_id"], 1).select("emp_id", "seq", "op", F.lit(None).cast(_image_type(first)).alias("before"), "after")
    diff = snapshot_diff(first, export_version(exports, 2), ["emp_id"]).select("emp_id", F.lit(2).cast("bigint").alias("seq"), "op", "before", "after")
    return snap.unionByName(diff)


def _image_type(df: DataFrame):
    return df.select(_image().alias("i")).schema["i"].dataType


def _upper_image(c: str) -> F.Column:
    img = F.col(c)
    return F.when(
        img.isNotNull(),
        F.struct(
            F.col("emp_id").cast("double").alias("ID"),
            img["name"].alias("NAME"),
            img["dept_id"].cast("double").alias("DEPT_ID"),
            img["salary"].alias("SALARY"),
            img["email"].alias("EMAIL"),
        ),
    )


def capture_exports_to_topic(exports: DataFrame) -> DataFrame:
    """Publish the exports as one change topic with a tombstone after each delete."""
    ch = exports_to_changes(exports)
    rec = ch.select(
        "emp_id",
        "seq",
        "op",
        F.lit(EMPLOYEES.topic).alias("topic"),
        encode_key(EMPLOYEES, F.col("emp_id")).alias("key"),
        encode_value(EMPLOYEES, F.col("op"), _upper_image("before"), _upper_image("after"), F.col("seq")).alias("value"),
    )
    return with_tombstones(rec).select("emp_id", "seq", "op", "tombstone", "topic", "key", "value")


def export_profiles(exports: DataFrame, departments: DataFrame) -> DataFrame:
    latest = export_version(exports, 2)
    joined = lookup_join_static(latest.where(F.col("dept_id").isNotNull()), departments.withColumnRenamed("dept_id", "_did").withColumnRenamed("name", "_dname"), "dept_id", "_did")
    return joined.select(
        F.col("emp_id").alias("employeeId"),
        "name",
        "salary",
        F.col("_dname").alias("department"),
        F.col("location"),
    )


# Jobs


def run_snapshot_load_export(spark: SparkSession, base: str, seq: int = 0) -> DataFrame:
    return snapshot_load(export_version(read_table(spark, base, "emp_exports"), 1), ["emp_id"], seq)


def run_snapshot_diff_exports(spark: SparkSession, base: str) -> DataFrame:
    ex = read_table(spark, base, "emp_exports")
    return snapshot_diff(export_version(ex, 1), export_version(ex, 2), ["emp_id"])


def run_capture_exports_to_topic(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "capture_exports_to_topic")
    return write_table(capture_exports_to_topic(read_table(spark, base, "emp_exports")), f"{out}/records", partition_by=["topic"])


def run_reconcile_replica(spark: SparkSession, base: str) -> DataFrame:
    source = export_version(read_table(spark, base, "emp_exports"), 2)
    return reconcile(source, read_table(spark, base, "emp_replica"), ["emp_id"], EXPORT_FIELDS)


def run_apply_export_changes_to_replica(spark: SparkSession, base: str) -> DataFrame:
    ex = read_table(spark, base, "emp_exports")
    changes = snapshot_diff(export_version(ex, 1), export_version(ex, 2), ["emp_id"])
    merged = apply_to_collection(read_table(spark, base, "emp_replica"), changes, ["emp_id"])
    doc_id = F.concat(F.lit('{"ID": '), F.col("emp_id").cast("string"), F.lit("}"))
    out = run_folder(spark, "apply_export_changes_to_replica")
    return write_table(merged.select(doc_id.alias("doc_id"), "emp_id", *EXPORT_FIELDS), f"{out}/replica")


def run_export_profiles(spark: SparkSession, base: str) -> DataFrame:
    docs = export_profiles(read_table(spark, base, "emp_exports"), read_table(spark, base, "departments"))
    out = run_folder(spark, "export_profiles")
    return sync_collection(spark, docs.withColumn("_pos", F.lit(0)), f"{out}/employeeProfiles", ["employeeId"], ["_pos"]).select(
        "employeeId", "name", "salary", "department", "location"
    )


def run_replica_scan(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "emp_replica").drop("doc_id")
