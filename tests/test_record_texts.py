"""Jobs over whole record values: results with repeated records, and no task that sorts a whole input file."""

import pytest
from pyspark.sql import functions as F

from changeloom.functions.envelope import TABLE_TOPICS, parse_changes, rejects, without_read_values
from changeloom.plans.changes import tombstone_audit
from changeloom.sources import topics

SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"


def envelope(op, row):
    image = f'{{"ID": {row}}}'
    return f'{{"payload": {{"op": "{op}", "before": {image}, "after": {"null" if op == "d" else image}, "source": {{"scn": "5"}}}}}}'


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    def row(offset, key, value):
        return (TABLE_TOPICS[0], 0, offset, None, key if key is None else f'{{"payload": {{"ID": {key}}}}}', value)

    rows = [row(0, 1, envelope("c", 1)), row(1, 2, envelope("c", 2)), row(2, 1, envelope("u", 1)), row(3, 2, envelope("d", 2)), row(4, 2, None), row(5, None, "{"), row(6, 3, envelope("d", 3))]
    path = str(tmp_path_factory.mktemp("records") / "r")
    spark.createDataFrame([*rows, *rows], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def sorts_before_dealing(df):
    """Whether values are sorted as they lie in the input, in the plan's lowest steps."""
    lowest = df._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    return "Sort" in lowest and "value" in lowest


def test_parts_follow_the_text(records, monkeypatch):
    monkeypatch.setattr(topics, "PART_BYTES", 10)
    size = records.agg(F.sum(F.octet_length("value"))).first()[0]
    assert topics.text_parts(records) == size // 10 + 1


def test_tombstones_count_once(spark, records):
    found = {r.topic: tuple(r)[1:] for r in tombstone_audit(spark, records).collect()}
    assert found[TABLE_TOPICS[0]] == (2, 1, 1, 0)


def test_only_rejected_values_are_kept_with_parsed_records(records):
    parsed = without_read_values(parse_changes(records))
    assert {r.offset for r in parsed.where("value is not null").collect()} == {5}
    assert {r.value for r in rejects(parsed).collect()} == {"{"}
