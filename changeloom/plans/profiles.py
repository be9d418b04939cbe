"""Employee profile enrichment: employee changes joined to the department in force.

Each employee change with an after image and a department id meets the
department version latest in log order at or before it (department deletes
never remove a version, and a department change does not re-emit employees).
The profile collection keeps, per employee, the last joined change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.envelope import DEPARTMENTS, EMPLOYEES, parsed_table_changes, table_changes
from changeloom.operators.asof import lookup_join_asof, lookup_join_static
from changeloom.operators.latest import latest_by_key
from changeloom.plans.intake import parsed_once
from changeloom.session import read_table, run_folder
from changeloom.sinks.collections import read_collection, sync_collection, upsert, write_table
from changeloom.sources.topics import read_records

PROFILE_COLUMNS = ["employeeId", "name", "salary", "department", "location", "_op"]
PROFILE_TOPIC = "enriched.employee-profiles"


def employee_facts(records: DataFrame, parsed: bool = False) -> DataFrame:
    """Employee changes with an after image: ``id, seq, offset, partition, op, after``.

    With ``parsed`` the input is already a ``parse_changes`` result.
    """
    emp = parsed_table_changes(records, EMPLOYEES) if parsed else table_changes(records, EMPLOYEES)
    return emp.where(F.col("after").isNotNull()).select("id", "seq", "offset", "partition", "op", "ts_ms", "after")


def department_versions(records: DataFrame, parsed: bool = False) -> DataFrame:
    """Every department version (after images only; deletes are not versions).

    With ``parsed`` the input is already a ``parse_changes`` result.
    """
    dept = parsed_table_changes(records, DEPARTMENTS) if parsed else table_changes(records, DEPARTMENTS)
    return dept.where(F.col("after").isNotNull()).select(
        F.col("id").alias("ID"),
        "seq",
        "offset",
        "partition",
        F.struct(F.col("after.ID").alias("ID"), F.col("after.NAME").alias("NAME"), F.col("after.LOCATION").alias("LOCATION")).alias("dept"),
    )


def join_departments(emp: DataFrame, depts: DataFrame, how: str = "inner") -> DataFrame:
    """As-of join of employee changes to departments on ``after.DEPT_ID``."""
    return lookup_join_asof(emp, depts, F.col("after.DEPT_ID"), dim_key="ID", dim_col="dept", how=how)


def profile_rows(joined: DataFrame) -> DataFrame:
    """Project joined changes onto profile documents, keeping log-order columns."""
    return joined.select(
        F.col("after.ID").alias("employeeId"),
        F.col("after.NAME").alias("name"),
        F.col("after.SALARY").alias("salary"),
        F.col("dept.NAME").alias("department"),
        F.col("dept.LOCATION").alias("location"),
        F.col("op").alias("_op"),
        "seq",
        "offset",
        "partition",
    )


def employee_profiles(records: DataFrame, max_seq: int | None = None, parsed: bool = False) -> DataFrame:
    """Latest profile per employee with the department as of that change.

    With ``parsed`` the input is already a ``parse_changes`` result.
    """
    emp = employee_facts(records, parsed)
    depts = department_versions(records, parsed)
    if max_seq is not None:
        emp = emp.where(F.col("seq") <= max_seq)
        depts = depts.where(F.col("seq") <= max_seq)
    joined = profile_rows(join_departments(emp, depts))
    return latest_by_key(joined, ["employeeId"])


def profile_events_with_deletes(records: DataFrame) -> DataFrame:
    """Joined employee changes plus every employee delete (a row with ``_op`` 'd')."""
    emp = table_changes(records, EMPLOYEES)
    joined = profile_rows(join_departments(employee_facts(records), department_versions(records)))
    deletes = emp.where(F.col("op") == "d").select(
        F.col("id").alias("employeeId"),
        *[F.lit(None).cast(joined.schema[c].dataType).alias(c) for c in ["name", "salary", "department", "location"]],
        F.lit("d").alias("_op"),
        "seq",
        "offset",
        "partition",
    )
    return joined.unionByName(deletes)


def employee_profiles_with_deletes(records: DataFrame) -> DataFrame:
    """Profiles where the employee's last event (joined change or delete) decides."""
    last = latest_by_key(profile_events_with_deletes(records), ["employeeId"])
    return last.where(F.col("_op") != "d")


def employee_profiles_static(records: DataFrame, departments: DataFrame) -> DataFrame:
    """Latest profile per employee joined to a fixed department table."""
    emp = employee_facts(records).where(F.col("after.DEPT_ID").isNotNull()).withColumn("_dept_id", F.col("after.DEPT_ID"))
    joined = lookup_join_static(emp, departments, "_dept_id", "dept_id")
    rows = joined.select(
        F.col("after.ID").alias("employeeId"),
        F.col("after.NAME").alias("name"),
        F.col("after.SALARY").alias("salary"),
        F.col("name").alias("department"),
        F.col("location"),
        F.col("op").alias("_op"),
        "seq",
        "offset",
        "partition",
    )
    return latest_by_key(rows, ["employeeId"])


def unmatched_employee_changes(records: DataFrame) -> DataFrame:
    """Employee changes with an after image that no department version applies to."""
    emp = employee_facts(records).dropDuplicates(["partition", "offset"])
    left = join_departments(emp, department_versions(records), how="left")
    return left.where(F.col("dept").isNull()).select(
        "partition",
        "offset",
        F.col("after.ID").alias("ID"),
        F.col("after.DEPT_ID").alias("DEPT_ID"),
        "seq",
        F.when(F.col("after.DEPT_ID").isNull(), F.lit("null_dept")).otherwise(F.lit("no_department")).alias("reason"),
    )


def department_store(records: DataFrame) -> DataFrame:
    """Latest department version per id; deletes never remove a department."""
    last = latest_by_key(department_versions(records), ["ID"])
    return last.select("ID", F.col("dept.NAME").alias("NAME"), F.col("dept.LOCATION").alias("LOCATION"), "seq")


def stale_profiles(records: DataFrame) -> DataFrame:
    """Profiles whose department name or location has changed since they were made."""
    emp = employee_facts(records)
    joined = join_departments(emp, department_versions(records)).select(
        F.col("after.ID").alias("employeeId"),
        F.col("after.DEPT_ID").alias("dept_id"),
        F.col("dept.NAME").alias("department"),
        F.col("dept.LOCATION").alias("location"),
        "seq",
        "offset",
        "partition",
    )
    prof = latest_by_key(joined, ["employeeId"]).drop("seq", "offset", "partition")
    cur = department_store(records).select(
        F.col("ID").alias("_cid"), F.col("NAME").alias("current_department"), F.col("LOCATION").alias("current_location")
    )
    both = prof.join(cur, prof["dept_id"] == cur["_cid"], "inner")
    changed = ~F.col("department").eqNullSafe(F.col("current_department")) | ~F.col("location").eqNullSafe(F.col("current_location"))
    return both.where(changed).select("employeeId", "dept_id", "department", "location", "current_department", "current_location")


def employee_join_input(records: DataFrame) -> DataFrame:
    """Employee after-images with a department id, tagged with the operation."""
    emp = employee_facts(records).where(F.col("after.DEPT_ID").isNotNull()).dropDuplicates(["partition", "offset"])
    return emp.select(
        "partition",
        "offset",
        "seq",
        F.col("after.DEPT_ID").alias("join_key"),
        F.col("after.ID").alias("ID"),
        F.col("after.NAME").alias("NAME"),
        F.col("after.SALARY").alias("SALARY"),
        F.col("op").alias("_op"),
    )


def profile_versions(records: DataFrame) -> DataFrame:
    """Every joined employee change as a keyed record for the profile topic."""
    emp = employee_facts(records).dropDuplicates(["partition", "offset"])
    rows = profile_rows(join_departments(emp, department_versions(records)))
    doc = F.to_json(F.struct(*[F.col(c) for c in PROFILE_COLUMNS]), {"ignoreNullFields": "false"})
    return rows.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.lit(PROFILE_TOPIC).alias("topic"),
        F.col("employeeId").cast("string").alias("key"),
        doc.alias("value"),
    )


# Jobs: read the record dump under ``base``, write results below the shared folder.


def run_employee_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Decode both topics, quarantine rejects, upsert profiles by employeeId."""
    records = read_records(spark, base)
    out = run_folder(spark, "employee_profiles")
    docs = employee_profiles(parsed_once(records, [EMPLOYEES, DEPARTMENTS], out), parsed=True)
    return sync_collection(spark, docs, f"{out}/employeeProfiles", ["employeeId"], ["seq", "offset", "partition"]).select(*PROFILE_COLUMNS)


def run_employee_profiles_static(spark: SparkSession, base: str) -> DataFrame:
    records = read_records(spark, base)
    docs = employee_profiles_static(records, read_table(spark, base, "departments"))
    out = run_folder(spark, "employee_profiles_static")
    return sync_collection(spark, docs, f"{out}/employeeProfiles", ["employeeId"], ["seq", "offset", "partition"]).select(*PROFILE_COLUMNS)


def run_employee_profiles_with_deletes(spark: SparkSession, base: str) -> DataFrame:
    """Profiles with deletes applied: a deleted employee's document is removed."""
    events = profile_events_with_deletes(read_records(spark, base))
    out = run_folder(spark, "employee_profiles_with_deletes")
    path = f"{out}/employeeProfiles"
    upsert(events, path, ["employeeId"], ["seq", "offset", "partition"], deleted=F.col("_op") == "d")
    return read_collection(spark, path, ["employeeId"]).select(*PROFILE_COLUMNS)


def run_employee_profiles_as_of(spark: SparkSession, base: str, cut: int) -> DataFrame:
    return employee_profiles(read_records(spark, base), max_seq=cut).select(*PROFILE_COLUMNS)


def run_unmatched_employee_changes(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "unmatched_employee_changes")
    return write_table(unmatched_employee_changes(read_records(spark, base)), f"{out}/dead_letters")


def run_stale_profiles(spark: SparkSession, base: str) -> DataFrame:
    return stale_profiles(read_records(spark, base))


def run_department_store(spark: SparkSession, base: str) -> DataFrame:
    return department_store(read_records(spark, base))


def run_employee_join_input(spark: SparkSession, base: str) -> DataFrame:
    return employee_join_input(read_records(spark, base))


def run_profile_versions_topic(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "profile_versions_topic")
    return write_table(profile_versions(read_records(spark, base)), f"{out}/records", partition_by=["topic"])
