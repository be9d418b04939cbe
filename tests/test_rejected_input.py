"""Made-up records, documents and routes that must be refused or kept whole."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.coerce import coerce_int_key, coerce_long, image_variant
from changeloom.functions.envelope import EMPLOYEES, decode_documents, parse_changes
from changeloom.plans.changes import schema_history
from changeloom.plans.lenient import lenient_employee_fields
from changeloom.sinks.collections import sync_collection

RECORDS = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
GOOD = {"before": None, "after": {"ID": 1.0, "NAME": "Ann"}, "source": {"ts_ms": 1, "table": "EMPLOYEES", "scn": "5"}, "op": "r", "ts_ms": 2}


def records(spark, *values):
    return spark.createDataFrame([(EMPLOYEES.topic, 0, k, None, None, v) for k, v in enumerate(values)], RECORDS)


def envelope(**changed):
    return json.dumps({"schema": {"fields": []}, "payload": GOOD | changed})


def test_values_that_are_no_clean_envelope_are_rejected(spark):
    trailing = [envelope() + end for end in (" xyz", "] xyz", "}", ', "x": 1', "," + envelope())]
    values = [envelope(), *trailing, envelope(before=""), envelope(after=json.dumps(GOOD["after"]))]
    reasons = [r.reason for r in parse_changes(records(spark, *values)).orderBy("offset").collect()]
    assert reasons == [None, *["not_json_envelope"] * len(trailing), "image_not_an_object", "image_not_an_object"]


def test_other_fields_may_be_called_like_an_image(spark):
    source = GOOD["source"] | {"before": "x", "after": 5}
    value = json.dumps({"before": "text", "schema": {"after": 1}, "payload": GOOD | {"source": source}})
    assert [r.reason for r in parse_changes(records(spark, value)).collect()] == [None]


def test_lenient_fields_keep_how_numbers_are_written(spark):
    values = [envelope(after={"ID": 1.0}).replace('{"ID": 1.0}', '{"ID": 1.0, "NAME": %s, "EMAIL": %s}' % pair) for pair in (("7.0", "1e3"), ("null", "[1]"), ('"7.0"', "true"))]
    values.append(envelope(before=""))
    found = lenient_employee_fields(records(spark, *values)).orderBy("offset").collect()
    assert [(r.name_text, r.email_text) for r in found] == [("7.0", "1e3"), ("null", ""), ("7.0", "true"), ("Ann", "")]


def test_documents_followed_by_text_are_skipped(spark):
    schema = T.StructType([T.StructField("shipmentId", T.LongType())])
    found = decode_documents(records(spark, '{"shipmentId": 3}', '{"shipmentId": 4} xyz', '{"shipmentId": 5}] xyz'), schema, "shipmentId")
    assert [r.shipmentId for r in found.collect()] == [3]


def test_schema_history_passes_over_a_schema_without_row_fields(spark):
    assert schema_history(records(spark, envelope())).collect() == []


def test_lenient_numbers(spark):
    image = '{"flag": true, "text": "17", "large": 9007199254740993, "part": 7.9}'
    v = image_variant(F.lit(image))
    names = ("flag", "text", "part")
    row = spark.range(1).select(*[coerce_int_key(v, f"$.{n}").alias(n) for n in names], coerce_long(v, "$.large").alias("large")).first()
    assert tuple(row) == ("0", "0", "7", 9007199254740993)


def test_a_second_sync_keeps_the_first_one_and_new_columns(spark, tmp_path):
    path = str(tmp_path / "people")
    sync_collection(spark, spark.createDataFrame([(1, "Ann", 1)], "id long, name string, at long"), path, ["id"], ["at"])
    second = spark.createDataFrame([(2, "Bo", 2, "b@mail.example")], "id long, name string, at long, email string")
    found = sync_collection(spark, second, path, ["id"], ["at"])
    assert sorted((r.id, r.name, r.email) for r in found.collect()) == [(1, "Ann", None), (2, "Bo", "b@mail.example")]
