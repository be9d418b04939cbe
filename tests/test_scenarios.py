"""End-to-end scenarios on small made-up change feeds, and order/duplicate invariance."""

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeloom.functions.encode import encode_key, encode_value
from changeloom.functions.envelope import DEPARTMENTS, EMPLOYEES
from changeloom.operators.latest import apply_changes
from changeloom.plans.mirrors import direct_sync
from changeloom.plans.profiles import employee_profiles, employee_profiles_with_deletes
from changeloom.sinks.collections import read_collection, upsert

IMG = "struct<ID:double,NAME:string,DEPT_ID:double,SALARY:bigint,LOCATION:string>"


def feed(spark, changes):
    """Encode (table, op, before, after, seq) tuples as topic records, one offset each."""
    rows = []
    for off, (spec, op, before, after, seq) in enumerate(changes):
        rows.append((spec.table, op, before, after, seq, off))
    df = spark.createDataFrame(rows, f"tbl string, op string, before {IMG}, after {IMG}, seq long, offset long")
    out = []
    for spec in (EMPLOYEES, DEPARTMENTS):
        fields = [n for n in spec.field_names if n != "EMAIL"]

        def img(c):
            return F.when(F.col(c).isNotNull(), F.struct(*[F.col(f"{c}.{n}").alias(n) for n in fields]))

        part = df.where(F.col("tbl") == spec.table).select(
            F.lit(spec.topic).alias("topic"),
            F.lit(0).alias("partition"),
            "offset",
            F.lit(None).cast("timestamp").alias("timestamp"),
            encode_key(spec, F.coalesce(F.col("after.ID"), F.col("before.ID"))).alias("key"),
            encode_value(spec, F.col("op"), img("before"), img("after"), F.col("seq"), F.lit(0).cast("bigint"), F.lit(0).cast("bigint")).alias("value"),
        )
        out.append(part)
    return out[0].unionByName(out[1])


def emp(i, name, dept, salary):
    return (float(i), name, float(dept) if dept is not None else None, salary, None)


def dept(i, name, loc):
    return (float(i), name, None, None, loc)


def test_seed_insert_update_delete_mirror(spark):
    changes = [
        (DEPARTMENTS, "r", None, dept(1, "Engineering", "Pune"), 10),
        (DEPARTMENTS, "r", None, dept(2, "Sales", "Mumbai"), 10),
        (DEPARTMENTS, "r", None, dept(3, "Finance", "Delhi"), 10),
        (EMPLOYEES, "r", None, emp(1, "Alice", 1, 100), 10),
        (EMPLOYEES, "r", None, emp(2, "Bob", 2, 90), 10),
        (EMPLOYEES, "r", None, emp(3, "Carol", 3, 80), 10),
        (EMPLOYEES, "c", None, emp(4, "Dave", 1, 70), 20),
        (EMPLOYEES, "c", None, emp(5, "Eve", 2, 60), 21),
        (EMPLOYEES, "u", emp(1, "Alice", 1, 100), emp(1, "Alice", 1, 120), 22),
        (EMPLOYEES, "d", emp(2, "Bob", 2, 90), None, 23),
    ]
    records = feed(spark, changes)
    mirror = {r["ID"]: (r["NAME"], r["SALARY"]) for r in direct_sync(records, EMPLOYEES).collect()}
    assert mirror == {1: ("Alice", 120), 3: ("Carol", 80), 4: ("Dave", 70), 5: ("Eve", 60)}
    prof = {r["employeeId"]: r.asDict() for r in employee_profiles(records).collect()}
    assert prof[1]["department"] == "Engineering" and prof[1]["location"] == "Pune" and prof[1]["salary"] == 120 and prof[1]["_op"] == "u"
    # A deleted employee keeps the profile unless deletes are propagated.
    assert 2 in prof
    assert 2 not in {r["employeeId"] for r in employee_profiles_with_deletes(records).collect()}


def test_department_change_does_not_reemit_and_unknown_department_drops(spark):
    changes = [
        (DEPARTMENTS, "r", None, dept(1, "Engineering", "Pune"), 10),
        (EMPLOYEES, "r", None, emp(1, "Alice", 1, 100), 10),
        (DEPARTMENTS, "u", dept(1, "Engineering", "Pune"), dept(1, "Engineering", "Bengaluru"), 20),
        (EMPLOYEES, "u", emp(1, "Alice", 1, 100), emp(1, "Alice", 99, 110), 30),  # department 99 never exists
        (EMPLOYEES, "c", None, emp(2, "Hari", None, 50), 31),  # no department id
        (DEPARTMENTS, "d", dept(1, "Engineering", "Bengaluru"), None, 40),
        (EMPLOYEES, "c", None, emp(3, "Gita", 1, 70), 50),  # deleted departments still match
    ]
    prof = {r["employeeId"]: r.asDict() for r in employee_profiles(feed(spark, changes)).collect()}
    assert prof[1]["location"] == "Pune" and prof[1]["salary"] == 100
    assert 2 not in prof
    assert prof[3]["location"] == "Bengaluru"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.sampled_from("rcud"), st.integers(0, 30), st.integers(0, 9)), min_size=1, max_size=25), st.randoms())
def test_mirror_ignores_duplicates_order_and_batches(spark, log, rnd):
    rows = [(k, op, seq, off, 0, None if op == "d" else f"v{val}") for off, (k, op, seq, val) in enumerate(log)]
    base = spark.createDataFrame(rows, "id long, op string, seq long, offset long, partition int, after string")
    want = sorted(apply_changes(base).select("id", "after").collect())
    shuffled = rows + rnd.sample(rows, len(rows) // 2)
    rnd.shuffle(shuffled)
    again = spark.createDataFrame(shuffled, base.schema)
    assert sorted(apply_changes(again).select("id", "after").collect()) == want
    # The same changes written as several batches give the same collection.
    path = tempfile.mkdtemp(prefix="coll-") + "/c"
    cut = rnd.randint(0, len(shuffled))
    for i, part in enumerate((shuffled[:cut], shuffled[cut:])):
        if part:
            upsert(spark.createDataFrame(part, base.schema), path, ["id"], ["seq", "offset", "partition"], deleted=F.col("op") == "d", batch_id=i)
    got = sorted(read_collection(spark, path, ["id"]).select("id", "after").collect())
    assert got == want
