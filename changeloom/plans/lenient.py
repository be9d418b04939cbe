"""Employee jobs with lenient value coercion switched on.

Images are read as variants from their JSON text so JSON null and missing
fields stay apart; see ``changeloom.functions.coerce`` for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.coerce import clamp_int32, coerce_int, coerce_int_key, coerce_long, coerce_text, image_variant
from changeloom.functions.envelope import DEPARTMENTS, EMPLOYEES, decoded, parse_changes
from changeloom.operators.asof import lookup_join_asof
from changeloom.operators.latest import latest_by_key
from changeloom.plans.profiles import PROFILE_COLUMNS
from changeloom.sources.topics import read_records


def lenient_employee_fields(records: DataFrame) -> DataFrame:
    """Lenient coercions of every employee after image that is a JSON object.

    Unlike the typed decoder this keeps records whose images have wrong field
    types: coercion, not rejection, is what is being reported.
    """
    p = parse_changes(records.where(F.col("topic") == EMPLOYEES.topic), tables=[EMPLOYEES])
    coercible = ["bad_op", "image_not_an_object", "bad_before_image", "bad_after_image", "no_row_id", "no_log_position"]
    p = p.where(F.col("reason").isNull() | F.col("reason").isin(*coercible))
    p = p.where(F.ltrim(F.col("after_json")).startswith("{"))
    v = image_variant(F.col("after_json"))

    def written(name: str) -> F.Column:
        """How a number is written in the record itself, since variants hold numbers by value."""
        found = F.regexp_extract("value", rf'"after"\s*:\s*\{{(?:[^{{}}]*,)?\s*"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
        return F.when(found != "", found)

    # Coerce first, then de-duplicate the slim rows.
    return p.select(
        "partition",
        "offset",
        "op",
        coerce_int_key(v, "$.ID").alias("id_key"),
        coerce_int_key(v, "$.DEPT_ID").alias("dept_key"),
        coerce_text(v, "$.NAME", written("NAME")).alias("name_text"),
        coerce_text(v, "$.EMAIL", written("EMAIL")).alias("email_text"),
        coerce_long(v, "$.SALARY").alias("salary_long"),
    ).dropDuplicates(["partition", "offset"])


def lenient_key_collisions(records: DataFrame) -> DataFrame:
    """Distinct 64-bit employee ids that collapse onto one 32-bit lenient key."""
    ids = decoded(records.where(F.col("topic") == EMPLOYEES.topic)).select("id").distinct()
    keyed = ids.select(clamp_int32(F.col("id")).cast("string").alias("id_key"), "id")
    g = keyed.groupBy("id_key").agg(F.count(F.lit(1)).alias("ids"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
    return g.where(F.col("ids") >= 2)


def employee_profiles_lenient(records: DataFrame) -> DataFrame:
    """Profiles with 32-bit ids, null department ids as 0, and lenient text and salary."""
    both = decoded(records.where(F.col("topic").isin(EMPLOYEES.topic, DEPARTMENTS.topic)))
    v = image_variant(F.col("after_json"))
    emp = both.where((F.col("topic") == EMPLOYEES.topic) & F.col("after_json").isNotNull()).select(
        "seq",
        "offset",
        "partition",
        "op",
        coerce_int(v, "$.ID").cast("bigint").alias("employeeId"),
        coerce_int(v, "$.DEPT_ID").cast("bigint").alias("dept_key"),
        coerce_text(v, "$.NAME").alias("name"),
        coerce_long(v, "$.SALARY").alias("salary"),
    )
    dept = both.where((F.col("topic") == DEPARTMENTS.topic) & F.col("after_json").isNotNull()).select(
        coerce_int(v, "$.ID").cast("bigint").alias("ID"),
        "seq",
        "offset",
        "partition",
        F.struct(coerce_text(v, "$.NAME").alias("NAME"), coerce_text(v, "$.LOCATION").alias("LOCATION")).alias("dept"),
    )
    joined = lookup_join_asof(emp, dept, F.col("dept_key"), dim_key="ID", dim_col="dept")
    rows = joined.select(
        "employeeId",
        "name",
        "salary",
        F.col("dept.NAME").alias("department"),
        F.col("dept.LOCATION").alias("location"),
        F.col("op").alias("_op"),
        "seq",
        "offset",
        "partition",
    )
    return latest_by_key(rows, ["employeeId"]).select(*PROFILE_COLUMNS)


def run_lenient_employee_fields(spark: SparkSession, base: str) -> DataFrame:
    return lenient_employee_fields(read_records(spark, base))


def run_lenient_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    return lenient_key_collisions(read_records(spark, base))


def run_employee_profiles_lenient(spark: SparkSession, base: str) -> DataFrame:
    return employee_profiles_lenient(read_records(spark, base))
