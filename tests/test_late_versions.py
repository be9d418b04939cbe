"""A department version that arrives after the employee changes it applies to."""

import json

from changeloom.functions.envelope import DEPARTMENTS, EMPLOYEES
from changeloom.plans.profiles import PROFILE_COLUMNS, employee_profiles
from changeloom.session import run_folder
from changeloom.streaming import jobs


def record(spec, offset, seq, after):
    payload = {"before": None, "after": after, "source": {"scn": str(seq), "schema": "APPUSER", "table": spec.table}, "op": "u", "ts_ms": seq}
    return (spec.topic, 0, offset, None, None, json.dumps({"payload": payload}))


def employee(offset, seq, number, dept):
    return record(EMPLOYEES, offset, seq, {"ID": number, "NAME": f"worker {number}", "DEPT_ID": dept, "SALARY": seq})


def department(offset, seq, number, name):
    return record(DEPARTMENTS, offset, seq, {"ID": number, "NAME": name, "LOCATION": "here"})


# Made-up records in order of arrival, a list for each batch.
BATCHES = [
    [department(0, 10, 1, "old"), employee(0, 50, 1, 1), employee(1, 20, 2, 1), employee(2, 60, 3, 2), employee(3, 55, 4, 1)],
    [department(1, 40, 1, "between"), employee(4, 70, 4, 3)],
    [department(2, 30, 1, "before between"), department(3, 90, 1, "after all")],
    [department(4, 5, 2, "late"), employee(1, 20, 2, 1)],
]


def test_late_versions_give_the_batch_answer(spark):
    folder = run_folder(spark, "late_versions")
    batch = jobs.profile_batches(spark, folder, retry_unmatched=True)
    for number, rows in enumerate(BATCHES):
        for _ in range(1 + number % 2):  # some batches are retried
            batch(spark.createDataFrame(rows, jobs.RECORD_SCHEMA), number)
    found = jobs.read_profiles(spark, folder)
    everything = spark.createDataFrame([row for rows in BATCHES for row in rows], jobs.RECORD_SCHEMA)
    assert {row.employeeId: row.department for row in found.collect()} == {1: "between", 2: "old", 3: "late", 4: "between"}
    assert sorted(found.collect()) == sorted(employee_profiles(everything).select(*PROFILE_COLUMNS).collect())
