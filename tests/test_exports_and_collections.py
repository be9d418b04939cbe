"""Diffs of table versions, replica reconciliation and idempotent collection writes."""

import random

from pyspark.sql import functions as F

from changeloom.plans.exports import apply_to_collection, reconcile, snapshot_diff
from changeloom.sinks.collections import read_collection, upsert

SCHEMA = "emp_id long, name string, dept_id long, salary long, email string"


def _version(rnd, ids):
    return [(i, rnd.choice(["Ana", "ana", "Ana ", None]), rnd.choice([1, 2, None]), rnd.choice([10, None]), rnd.choice(["e", None])) for i in ids]


def test_applying_the_diff_to_old_gives_new(spark):
    for seed in range(3):
        rnd = random.Random(seed)
        old = _version(rnd, rnd.sample(range(60), 40))
        new = _version(rnd, rnd.sample(range(60), 40))
        o = spark.createDataFrame(old, SCHEMA)
        n = spark.createDataFrame(new, SCHEMA)
        diff = snapshot_diff(o, n, ["emp_id"])
        applied = apply_to_collection(o, diff, ["emp_id"])
        assert sorted(applied.collect()) == sorted(n.collect())
        assert reconcile(n, applied, ["emp_id"], ["name", "dept_id", "salary", "email"]).count() == 0


def test_unchanged_rows_emit_nothing_and_case_counts(spark):
    o = spark.createDataFrame([(1, "Ana", 1, 10, None), (2, "Bo", 1, 10, None)], SCHEMA)
    n = spark.createDataFrame([(1, "Ana", 1, 10, None), (2, "bo", 1, 10, None), (3, "C", None, None, None)], SCHEMA)
    got = {r["emp_id"]: r["op"] for r in snapshot_diff(o, n, ["emp_id"]).collect()}
    assert got == {2: "u", 3: "c"}
    rec = {r["emp_id"]: (r["status"], list(r["diff_columns"])) for r in reconcile(o, n, ["emp_id"], ["name", "dept_id", "salary", "email"]).collect()}
    assert rec == {2: ("different", ["name"]), 3: ("extra", [])}


def test_batches_are_idempotent_and_deletes_win(spark, tmp_path):
    path = str(tmp_path / "coll")
    b0 = spark.createDataFrame([(1, "a", 10, 1), (2, "x", 10, 2)], "k long, v string, seq long, offset long")
    b1 = spark.createDataFrame([(1, None, 30, 3), (1, "old", 20, 4)], "k long, v string, seq long, offset long")
    upsert(b0, path, ["k"], ["seq", "offset"], batch_id=0)
    upsert(b1.withColumn("_d", F.col("v").isNull()), path, ["k"], ["seq", "offset"], deleted=F.col("_d"), batch_id=1)
    # A retried batch overwrites itself.
    upsert(b1.withColumn("_d", F.col("v").isNull()), path, ["k"], ["seq", "offset"], deleted=F.col("_d"), batch_id=1)
    got = {r["k"]: r["v"] for r in read_collection(spark, path, ["k"]).collect()}
    assert got == {2: "x"}
