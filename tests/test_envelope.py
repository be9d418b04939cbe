"""Decoding of change envelopes, including values that must be set aside."""

import json
from collections import Counter

from pyspark.sql import functions as F

from comparison import normalize

from changeloom.functions.envelope import EMPLOYEES, TABLES, parse_changes, parsed_table_changes, rejected, rejects, table_changes
from changeloom.sources.topics import read_records

TOPIC = EMPLOYEES.topic


def envelope(op, before=None, after=None, scn="100", commit_scn=None, ts_ms=1000):
    payload = {
        "before": before,
        "after": after,
        "source": {"ts_ms": ts_ms - 10, "schema": "APPUSER", "table": "EMPLOYEES", "scn": scn, "commit_scn": commit_scn},
        "op": op,
        "ts_ms": ts_ms,
    }
    return json.dumps({"schema": {"type": "struct"}, "payload": payload})


def records(spark, values):
    rows = [(TOPIC, 0, i, None, '{"payload":{"ID":1.0}}', v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key string, value string")


def test_reasons_for_odd_values(spark):
    # Deliberately broken values, made up for this test.
    values = [
        envelope("c", after={"ID": 1.0, "NAME": "Ana", "DEPT_ID": 2.0, "SALARY": 10}),
        None,
        "",
        "null",
        "{oops",
        "{}",
        "\x00\x01binary",
        json.dumps({"payload": {"op": "x", "after": {"ID": 1.0}, "source": {"scn": "1"}}}),
        json.dumps({"payload": {"op": "u", "after": {"ID": "x-17", "NAME": 7}}}),
        json.dumps({"payload": {"op": "u", "after": {"ID": 3.0, "NAME": 7}, "source": {"scn": "5"}}}),
        envelope("d", before={"ID": 4.0, "NAME": None}, scn="7", commit_scn="9"),
    ]
    got = {r["offset"]: r["reason"] for r in parse_changes(records(spark, values)).collect()}
    assert got[0] is None
    assert got[1] == "tombstone"
    assert got[2] == "empty"
    assert got[3] == got[4] == got[6] == "not_json_envelope"
    assert got[5] == "no_payload"
    assert got[7] == "bad_op"
    assert got[8] == "bad_after_image"
    assert got[9] == "bad_after_image"
    assert got[10] is None


def test_typed_images_ids_and_positions(spark):
    values = [
        envelope("r", after={"ID": 5.0, "NAME": " Zoë ", "DEPT_ID": 41.0, "SALARY": 7}, scn="48000000"),
        envelope("u", before={"ID": 5.0}, after={"ID": 5.0, "NAME": None, "DEPT_ID": None, "SALARY": None, "EMAIL": "z@x"}, scn="1", commit_scn="2466647296"),
        envelope("d", before={"ID": 5.0, "NAME": "n"}, scn="3", commit_scn="4"),
    ]
    rows = table_changes(records(spark, values), EMPLOYEES).orderBy("offset").collect()
    assert [r["id"] for r in rows] == [5, 5, 5]
    assert [r["seq"] for r in rows] == [48000000, 2466647296, 4]
    assert rows[0]["after"]["NAME"] == " Zoë " and rows[0]["after"]["EMAIL"] is None
    assert rows[1]["after"]["EMAIL"] == "z@x" and rows[1]["after"]["SALARY"] is None
    assert rows[2]["after"] is None and rows[2]["before"]["NAME"] == "n"


def test_decode_keeps_redeliveries_at_other_offsets(spark):
    v = envelope("c", after={"ID": 1.0, "NAME": "a"})
    df = records(spark, [v, v])
    assert table_changes(df, EMPLOYEES).where(F.col("id") == 1).count() == 2


def test_one_parse_gives_the_same_tables_and_rejects(spark, odd_dir):
    recs = read_records(spark, odd_dir)
    parsed = parse_changes(recs)

    def rows(df):
        return Counter(normalize(r) for r in df.collect())

    assert rows(rejects(parsed)) == rows(rejected(recs))
    for spec in TABLES.values():
        assert rows(parsed_table_changes(parsed, spec)) == rows(table_changes(recs, spec))


def test_records_read_without_images_are_judged_alike(spark):
    # Partly broken values, made up for this test.
    values = [
        envelope("c", after={"ID": 1.0, "NAME": "Ana", "DEPT_ID": 2.0, "SALARY": 10}),
        envelope("u", before={"ID": 2.0, "NAME": 7}, after={"ID": 2.0}),
        envelope("u", before={"ID": 2.0}, after={"ID": 2.0, "PRICE": "dear"}),
        envelope("d", before={"ID": 4.0, "NAME": None}, scn="7", commit_scn="9"),
        envelope("d", before={"NAME": "no id"}),
        envelope("c", after=[1]),
        envelope("c", after={"ID": 1.0}) + "x",
        envelope("c", after={"ID": 1.0}, scn=None),
        "{oops",
        "",
        None,
    ]
    rows = records(spark, values)
    found, whole = parse_changes(rows, images=False), parse_changes(rows)
    assert set(whole.columns) - set(found.columns) == {"before_json", "after_json", "before_img", "after_img"}
    assert sorted(found.collect(), key=lambda r: r.offset) == sorted(whole.select(*found.columns).collect(), key=lambda r: r.offset)
