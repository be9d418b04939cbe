"""Encoding change tables back into keyed topic records with an embedded schema.

The value is ``{"schema": ..., "payload": {before, after, op, source, ts_ms}}``
and the key ``{"schema": ..., "payload": {"ID": id}}``.  Each delete is
followed by a tombstone: the same key with a null value.  Row images are
embedded as JSON objects (not quoted text) by passing them as variants.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.envelope import TableSpec

_WIRE_TYPES = {T.LongType: "double", T.DoubleType: "double", T.StringType: "string"}


def _connect_type(name: str, dtype: T.DataType) -> str:
    if name == "SALARY" or name == "STOCK" or name == "ORDER_TS":
        return "int64"
    return _WIRE_TYPES[type(dtype)]


def key_schema(spec: TableSpec) -> dict:
    return {
        "type": "struct",
        "fields": [{"type": "double", "optional": False, "field": key} for key in spec.keys],
        "optional": False,
        "name": f"{spec.topic}.Key",
    }


def value_schema(spec: TableSpec) -> dict:
    row = {
        "type": "struct",
        "fields": [
            {"type": _connect_type(n, t), "optional": n not in spec.keys, "field": n} for n, t in spec.fields
        ],
        "optional": True,
        "name": f"{spec.topic}.Value",
    }
    source = {
        "type": "struct",
        "fields": [
            {"type": "int64", "optional": False, "field": "ts_ms"},
            {"type": "string", "optional": True, "field": "snapshot"},
            {"type": "string", "optional": False, "field": "schema"},
            {"type": "string", "optional": False, "field": "table"},
            {"type": "string", "optional": True, "field": "scn"},
            {"type": "string", "optional": True, "field": "commit_scn"},
        ],
        "optional": False,
        "name": "source",
        "field": "source",
    }
    return {
        "type": "struct",
        "fields": [
            dict(row, field="before"),
            dict(row, field="after"),
            source,
            {"type": "string", "optional": False, "field": "op"},
            {"type": "int64", "optional": True, "field": "ts_ms"},
        ],
        "optional": False,
        "name": f"{spec.topic}.Envelope",
    }


def _schema_lit(schema: dict) -> Column:
    return F.parse_json(F.lit(json.dumps(schema, separators=(",", ":"))))


def encode_key(spec: TableSpec, id_col: Column) -> Column:
    fields = {key: id_col if len(spec.keys) == 1 else id_col[key] for key in spec.keys}
    payload = F.struct(*[value.cast("double").alias(key) for key, value in fields.items()])
    return F.to_json(F.struct(_schema_lit(key_schema(spec)).alias("schema"), payload.alias("payload")))


def encode_value(
    spec: TableSpec,
    op: Column,
    before: Column,
    after: Column,
    seq: Column,
    source_ts_ms: Column | None = None,
    ts_ms: Column | None = None,
    schema_name: str = "APPUSER",
) -> Column:
    """Envelope JSON.  ``before``/``after`` are variants (or structs) of row images."""
    snapshot = F.when(op == "r", F.lit("true")).otherwise(F.lit("false"))
    seq_text = seq.cast("string")
    source = F.struct(
        (source_ts_ms if source_ts_ms is not None else F.lit(None).cast("bigint")).alias("ts_ms"),
        snapshot.alias("snapshot"),
        F.lit(schema_name).alias("schema"),
        F.lit(spec.table).alias("table"),
        seq_text.alias("scn"),
        F.when(op != "r", seq_text).alias("commit_scn"),
    )
    payload = F.struct(
        before.alias("before"),
        after.alias("after"),
        source.alias("source"),
        op.alias("op"),
        (ts_ms if ts_ms is not None else F.lit(None).cast("bigint")).alias("ts_ms"),
    )
    return F.to_json(F.struct(_schema_lit(value_schema(spec)).alias("schema"), payload.alias("payload")), {"ignoreNullFields": "false"})


def with_tombstones(records: DataFrame, op_col: str = "op") -> DataFrame:
    """Add a tombstone row (``tombstone`` true, null value) after each delete."""
    flags = F.when(F.col(op_col) == "d", F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    out = records.withColumn("tombstone", F.explode(flags))
    return out.withColumn("value", F.when(~F.col("tombstone"), F.col("value")))


def captured_columns(table: DataFrame) -> DataFrame:
    """A source table's columns as the capture writes them.

    Decimals without a fraction of at most 18 digits become integers and all others the
    nearest double, even where that loses digits; times become epoch milliseconds.
    """
    def column(field: T.StructField) -> Column:
        value, kind = F.col(f"`{field.name}`"), field.dataType
        if isinstance(kind, T.DecimalType):
            value = value.cast("bigint" if kind.scale == 0 and kind.precision <= 18 else "double")
        elif isinstance(kind, T.TimestampType):
            value = F.unix_millis(value)
        return value.alias(field.name)

    return table.select(*[column(field) for field in table.schema])


_CONNECT_TYPES = {T.LongType: "int64", T.IntegerType: "int32", T.ShortType: "int16", T.DoubleType: "double", T.FloatType: "float", T.BooleanType: "boolean"}


def _row_schema(schema: T.StructType, names: list[str], name: str, optional: bool) -> dict:
    fields = [{"type": _CONNECT_TYPES.get(type(schema[n].dataType), "string"), "optional": optional, "field": n.upper()} for n in names]
    return {"type": "struct", "fields": fields, "optional": optional, "name": name}


def snapshot_records(table: DataFrame, topic: str, keys: list[str]) -> DataFrame:
    """One snapshot record per row of any table: its captured columns, then ``key`` and ``value`` as JSON.

    The topic's name ends in the schema and the table, and the embedded schema follows from the columns' types.
    """
    rows = captured_columns(table)
    _, schema_name, name = topic.rsplit(".", 2)
    key_fields = _row_schema(rows.schema, keys, f"{topic}.Key", False)
    image = _row_schema(rows.schema, rows.columns, f"{topic}.Value", True)
    whole = {"type": "struct", "fields": [image | {"field": "before"}, image | {"field": "after"}, {"type": "string", "optional": False, "field": "op"}], "optional": False, "name": f"{topic}.Envelope"}
    after = F.struct(*[F.col(f"`{n}`").alias(n.upper()) for n in rows.columns])
    source = F.struct(F.lit("true").alias("snapshot"), F.lit(schema_name).alias("schema"), F.lit(name).alias("table"))
    payload = F.struct(F.lit(None).cast("string").alias("before"), after.alias("after"), source.alias("source"), F.lit("r").alias("op"))

    def text(schema: dict, payload: Column) -> Column:
        return F.to_json(F.struct(_schema_lit(schema).alias("schema"), payload.alias("payload")), {"ignoreNullFields": "false"})

    key = text(key_fields, F.struct(*[F.col(f"`{k}`").alias(k.upper()) for k in keys]))
    return rows.select(F.lit(topic).alias("topic"), "*", key.alias("key"), text(whole, payload).alias("value"))
