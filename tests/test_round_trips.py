"""Encoders checked by decoding their output again."""

from pyspark.sql import functions as F

from changeloom.functions.envelope import EMPLOYEES, parse_changes, table_changes
from changeloom.plans.changes import decode_employee_changes
from changeloom.plans.exports import capture_exports_to_topic, export_version, snapshot_diff
from changeloom.session import read_table


def test_exports_published_as_a_topic_replay_to_the_second_export(spark, data_dir):
    exports = read_table(spark, data_dir, "emp_exports")
    recs = capture_exports_to_topic(exports)
    as_records = recs.select("topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                             F.lit(None).cast("timestamp").alias("timestamp"), "key", "value")
    assert parse_changes(as_records).where("reason IS NOT NULL AND reason <> 'tombstone'").count() == 0
    ch = table_changes(as_records, EMPLOYEES)
    live = ch.groupBy("id").agg(F.max_by(F.struct("op", "after"), F.col("seq")).alias("last")).where("last.op <> 'd'")
    replayed = live.select(
        F.col("id").alias("emp_id"),
        F.col("last.after.NAME").alias("name"),
        F.col("last.after.DEPT_ID").alias("dept_id"),
        F.col("last.after.SALARY").alias("salary"),
        F.col("last.after.EMAIL").alias("email"),
    )
    second = export_version(exports, 2).select("emp_id", "name", "dept_id", "salary", "email")
    assert sorted(replayed.collect()) == sorted(second.collect())
    # The diff part holds exactly the changed ids.
    diff_ids = {r["emp_id"] for r in snapshot_diff(export_version(exports, 1), export_version(exports, 2), ["emp_id"]).collect()}
    assert diff_ids == {r["emp_id"] for r in recs.where("seq = 2 AND NOT tombstone").collect()}
