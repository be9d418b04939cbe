"""Decoding of change-event envelopes carried as JSON record values.

A raw topic record holds ``{"schema": ..., "payload": envelope}`` where the
envelope has ``before`` and ``after`` row images, a ``source`` block with the
commit position, an operation code and a delivery time.  Each value is parsed
once, by one ``from_json``; the row images come out of it as variants, and a
table's fields are taken from them by its ``TableSpec``.  Records that do not
decode are kept apart with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPS = ("r", "c", "u", "d")
TABLE_TOPIC_PREFIX = "oracle.APPUSER."


@dataclass(frozen=True)
class TableSpec:
    """A captured table: its topic, and its row fields with their output types.

    Numbers travel as JSON doubles on the wire, so every numeric field is read
    as a double and then cast to its declared output type; a timestamp travels
    as epoch milliseconds.  ``keys`` are the fields that identify a row.
    """

    table: str
    topic: str
    fields: tuple[tuple[str, T.DataType], ...]
    keys: tuple[str, ...] = ("ID",)

    @property
    def image_type(self) -> T.StructType:
        return T.StructType([T.StructField(n, t) for n, t in self.fields])

    @property
    def field_names(self) -> list[str]:
        return [n for n, _ in self.fields]


_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()

EMPLOYEES = TableSpec(
    "EMPLOYEES",
    TABLE_TOPIC_PREFIX + "EMPLOYEES",
    (("ID", _L), ("NAME", _S), ("DEPT_ID", _L), ("SALARY", _L), ("EMAIL", _S)),
)
DEPARTMENTS = TableSpec(
    "DEPARTMENTS", TABLE_TOPIC_PREFIX + "DEPARTMENTS", (("ID", _L), ("NAME", _S), ("LOCATION", _S))
)
CUSTOMERS = TableSpec(
    "CUSTOMERS",
    TABLE_TOPIC_PREFIX + "CUSTOMERS",
    (("ID", _L), ("NAME", _S), ("EMAIL", _S), ("SEGMENT", _S), ("CITY", _S)),
)
PRODUCTS = TableSpec(
    "PRODUCTS",
    TABLE_TOPIC_PREFIX + "PRODUCTS",
    (("ID", _L), ("NAME", _S), ("CATEGORY", _S), ("PRICE", _D), ("STOCK", _L), ("DESCRIPTION", _S)),
)
ORDERS = TableSpec(
    "ORDERS",
    TABLE_TOPIC_PREFIX + "ORDERS",
    (
        ("ID", _L),
        ("CUSTOMER_ID", _L),
        ("PRODUCT_ID", _L),
        ("QUANTITY", _D),
        ("AMOUNT", _D),
        ("STATUS", _S),
        ("ORDER_TS", _L),
    ),
)

TABLES: dict[str, TableSpec] = {s.table: s for s in (EMPLOYEES, DEPARTMENTS, CUSTOMERS, PRODUCTS, ORDERS)}
TABLE_TOPICS = [s.topic for s in TABLES.values()]


# Each value is parsed as the first element of an array whose second one repeats the
# value's hash.  Whatever follows the first JSON value in a text then breaks the array,
# adds an element, or cuts the hash off; the parser alone would pass over it.
_ENVELOPE = (
    "array<struct<payload: struct<before: variant, after: variant, "
    "source: struct<ts_ms: bigint, snapshot: string, schema: string, table: string, txId: string, scn: string, commit_scn: string>, "
    "op: string, ts_ms: bigint>, whole: bigint>>"
)


def _marked(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(',{"whole":'), F.xxhash64(text).cast("string"), F.lit("}]"))


def _is_whole(elements: Column, text: Column) -> Column:
    """Whether the text was one JSON value, so that the array has it and the text's hash."""
    return F.coalesce((F.size(elements) == 2) & (F.get(elements, F.lit(1))["whole"] == F.xxhash64(text)), F.lit(False))


def _union_fields(tables: Sequence[TableSpec]) -> dict[str, T.DataType]:
    """Every field of the tables with its type, which must be the same in all of them."""
    out: dict[str, T.DataType] = {}
    for spec in tables:
        for name, dtype in spec.fields:
            if out.setdefault(name, dtype) != dtype:
                raise ValueError(f"{name} of {spec.topic} has another type in a table parsed with it; parse them apart")
    return out


def _field(image: Column, name: str, kind: str) -> Column:
    return F.try_variant_get(image, f"$['{name}']", kind)


def _typed_field(image: Column, name: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return _field(image, name, "string")
    number = _field(image, name, "double")
    return F.timestamp_millis(number.try_cast("bigint")) if isinstance(dtype, T.TimestampType) else number.try_cast(dtype)


def _misfit(image: Column, name: str, dtype: T.DataType) -> Column:
    """Whether a field holds neither null nor a value of its kind."""
    kind = F.schema_of_variant(_field(image, name, "variant"))
    fits = kind == "STRING" if isinstance(dtype, T.StringType) else kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return ~F.coalesce(fits | (kind == "VOID"), F.lit(True))


def _image(image: Column, fields: dict[str, T.DataType], only: Sequence[str] | None = None) -> Column:
    """An image's state (null if absent, else 'object', 'misfit' or 'other'), its JSON text and its typed fields.

    With ``only``, the state still tells of all fields, but just these are read and there is no JSON text.
    """
    is_object = F.schema_of_variant(image).startswith("OBJECT")
    misfit = reduce(Column.__or__, [_misfit(image, n, t) for n, t in fields.items()])
    state = F.when(image.isNull() | F.is_variant_null(image), None).when(~is_object, "other").when(misfit, "misfit").otherwise("object")
    typed = F.struct(*[_typed_field(image, n, t).alias(n) for n, t in fields.items() if only is None or n in only])
    json = [F.when(is_object, F.to_json(image)).alias("json")] if only is None else []
    return F.struct(state.alias("state"), *json, F.when(is_object, typed).alias("row"))


def _once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    A one-element ``explode`` is a Generate node: filters on columns derived
    from it cannot be pushed below it, so the optimizer never copies an
    expensive parse into a pushed-down predicate.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def open_envelopes(records: DataFrame) -> DataFrame:
    """The records with their envelope's ``op``, ``seq``, ``before`` and ``after`` as variants, whatever the table.

    ``reason`` says why a value is no envelope with a known operation.
    """
    value = F.col("value")
    parsed = _once(records, F.from_json(_marked(value), _ENVELOPE), "_parsed")
    first = F.get(F.col("_parsed"), F.lit(0))
    p = first["payload"]
    seq = F.coalesce(p["source"]["commit_scn"].try_cast("bigint"), p["source"]["scn"].try_cast("bigint"))
    reason = F.when(~_is_whole(F.col("_parsed"), value) | p.isNull(), F.lit("not_json_envelope")).when(~F.coalesce(p["op"].isin(*OPS), F.lit(False)), F.lit("bad_op"))
    return parsed.select(*records.columns, p["op"].alias("op"), seq.alias("seq"), p["before"].alias("before"), p["after"].alias("after"), reason.alias("reason"))


def parse_changes(records: DataFrame, keep_value: bool = True, tables: Sequence[TableSpec] = tuple(TABLES.values()), images: bool = True) -> DataFrame:
    """Parse record values into envelope columns and flag what cannot decode.

    Returns every input record with ``reason`` (null when the record decodes,
    ``'tombstone'`` for a null value) and, for decodable records, the change
    columns: ``tbl, schema_name, id, op, seq, scn, ts_ms, source_ts_ms,
    before_json, after_json, before_img, after_img``.  Images are structs over
    the fields of ``tables``; ``typed_changes`` narrows them.  ``id`` is the row's
    key, a struct where several fields make it.  The tables must agree on their
    keys and on the types of fields that they share.  Without ``images`` the last
    four columns are left out, which saves about half of the work; the other
    columns are the same.
    """
    keys = {spec.keys for spec in tables}
    if len(keys) != 1:
        raise ValueError(f"tables with different keys need a parse each: {sorted(keys)}")
    fields, value = _union_fields(tables), F.col("value")
    parsed = _once(records, F.from_json(_marked(value), _ENVELOPE), "_parsed")
    first = F.get(F.col("_parsed"), F.lit(0))
    p = first["payload"]
    only = None if images else next(iter(keys))
    parsed = _once(parsed, F.struct(_image(p["before"], fields, only).alias("b"), _image(p["after"], fields, only).alias("a")), "_img")
    before, after, op, src = F.col("_img.b"), F.col("_img.a"), p["op"], p["source"]
    named = [F.when(op == "d", before["row"][k]).otherwise(after["row"][k]).try_cast(dict(tables[0].fields)[k]).alias(k) for k in next(iter(keys))]
    no_key = reduce(Column.__or__, [k.isNull() for k in named])
    scn = src["scn"].try_cast("bigint")
    seq = F.coalesce(src["commit_scn"].try_cast("bigint"), scn)
    reason = (
        F.when(value.isNull(), F.lit("tombstone"))
        .when(F.trim(value) == "", F.lit("empty"))
        .when(~_is_whole(F.col("_parsed"), value) | first.isNull(), F.lit("not_json_envelope"))
        .when(p.isNull(), F.lit("no_payload"))
        .when(op.isNull() | ~op.isin(*OPS), F.lit("bad_op"))
        .when((before["state"] == "other") | (after["state"] == "other"), F.lit("image_not_an_object"))
        .when(before["state"] == "misfit", F.lit("bad_before_image"))
        .when(after["state"] == "misfit", F.lit("bad_after_image"))
        .when(no_key, F.lit("no_row_id"))
        .when(seq.isNull(), F.lit("no_log_position"))
    )
    kept = [c for c in records.columns if keep_value or c not in ("value", "key")]
    read = [(before["json"], "before_json"), (after["json"], "after_json"), (before["row"], "before_img"), (after["row"], "after_img")]
    return parsed.select(
        *kept,
        reason.alias("reason"),
        src["table"].alias("tbl"),
        src["schema"].alias("schema_name"),
        (named[0] if len(named) == 1 else F.struct(*named)).alias("id"),
        op.alias("op"),
        seq.alias("seq"),
        scn.alias("scn"),
        p["ts_ms"].alias("ts_ms"),
        src["ts_ms"].alias("source_ts_ms"),
        *[column.alias(name) for column, name in read if images],
    )


def decoded(records: DataFrame, keep_value: bool = False, tables: Sequence[TableSpec] = tuple(TABLES.values()), images: bool = True) -> DataFrame:
    """Decodable change records (tombstones and rejects removed).

    The raw key and value text is dropped unless ``keep_value``: decoded rows
    are a fraction of the raw record size, which is what later shuffles carry.
    """
    return parse_changes(records, keep_value, tables, images).where(F.col("reason").isNull()).drop("reason")


def rejected(records: DataFrame, tables: Sequence[TableSpec] = tuple(TABLES.values())) -> DataFrame:
    """Non-null records that cannot be decoded, with their reason."""
    return rejects(parse_changes(records, tables=tables, images=False))


def rejects(parsed: DataFrame) -> DataFrame:
    """The rejected records of a ``parse_changes`` result (tombstones are not rejects)."""
    return parsed.where(F.col("reason").isNotNull() & (F.col("reason") != "tombstone")).select(
        "topic", "partition", "offset", "value", "reason"
    )


def without_read_values(parsed: DataFrame) -> DataFrame:
    """A parsed result that keeps a value's text only where it was rejected, for storing it.

    The text, mostly its schema block, is several times as large as what was read from it.
    """
    return parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def typed_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Narrow decoded changes of one table to its declared row type.

    Output columns: ``topic, partition, offset, timestamp, id, op, seq, ts_ms,
    source_ts_ms, before, after`` where the images are structs of the table's
    fields (absent fields are null).
    """
    def narrow(img: str) -> Column:
        c = F.col(img)
        return F.when(c.isNotNull(), F.struct(*[c[n].alias(n) for n in spec.field_names]))

    return changes.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "id",
        "op",
        "seq",
        "ts_ms",
        "source_ts_ms",
        narrow("before_img").alias("before"),
        narrow("after_img").alias("after"),
    )


def table_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode one table's topic into typed changes; any table will do, as its ``spec`` says how to read it."""
    return typed_changes(decoded(records.where(F.col("topic") == spec.topic), tables=[spec]), spec)


def parsed_table_changes(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed changes of one table taken from a ``parse_changes`` result.

    Lets a job parse its records once and cut several tables and its rejects
    from the same parsed rows.
    """
    ok = parsed.where((F.col("topic") == spec.topic) & F.col("reason").isNull()).drop("reason")
    return typed_changes(ok, spec)


def epoch_ms_to_ts(col: Column) -> Column:
    return F.timestamp_millis(col)


def utc_date(epoch_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of session time zone."""
    return F.date_from_unix_date(F.floor(epoch_ms / F.lit(86_400_000)).cast("int"))


def utc_hour(epoch_ms: Column) -> Column:
    """Epoch-millisecond value truncated to its UTC hour, as a timestamp."""
    return F.timestamp_millis(F.floor(epoch_ms / F.lit(3_600_000)) * F.lit(3_600_000))


def decode_documents(records: DataFrame, schema: T.StructType, id_field: str) -> DataFrame:
    """Typed rows of a topic whose values are plain JSON documents (no envelope).

    A record applies when its value is a JSON object whose ``id_field`` parses
    as the declared type; other fields that do not parse are null.  Output:
    ``topic, partition, offset, timestamp`` and the schema's fields.
    """
    wire = T.StructType([*schema.fields, T.StructField("whole", T.LongType())])
    elements = _once(records.where(F.col("value").isNotNull()), F.from_json(_marked(F.col("value")), T.ArrayType(wire)), "_parsed")
    is_object = F.ltrim(F.col("value")).startswith("{") & _is_whole(F.col("_parsed"), F.col("value"))
    parsed = elements.withColumn("_doc", F.when(is_object, F.get(F.col("_parsed"), F.lit(0))))
    return parsed.where(F.col(f"_doc.{id_field}").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", *[F.col(f"_doc.{f.name}").alias(f.name) for f in schema.fields]
    )
