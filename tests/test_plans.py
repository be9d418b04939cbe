"""Physical plans of the batch jobs: JVM-only expressions, no pairwise joins, pruned scans."""

import pytest

from changeloom.plans import  mirrors, profiles
from changeloom.functions.envelope import PRODUCTS
from changeloom.session import read_table
from changeloom.sources.topics import read_records

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_scans_are_filtered_and_pruned(spark, data_dir):
    plan = _plan(mirrors.direct_sync(read_records(spark, data_dir), PRODUCTS))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,oracle.APPUSER.PRODUCTS)]" in plan or "EqualTo(topic,oracle.APPUSER.PRODUCTS)" in plan
    assert "key:string" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_each_value_is_parsed_once(spark, data_dir):
    plan = _plan(mirrors.direct_sync(read_records(spark, data_dir), PRODUCTS))
    # One envelope parse per record (inside a Generate), never copied into filters.
    assert plan.count("from_json(ArrayType") + plan.count("from_json(StructField(payload") == 1


def test_static_lookup_join_is_an_equi_join(spark, data_dir):
    plan = _plan(profiles.employee_profiles_static(read_records(spark, data_dir), read_table(spark, data_dir, "departments")))
    assert "HashJoin" in plan or "SortMergeJoin" in plan
