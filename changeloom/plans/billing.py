"""Tables captured after the first ones: invoices with their lines, shipments with their addresses, and payments.

Each is described by a ``TableSpec`` alone.  The jobs here are the general ones of
``nightly_sync``, ``mirror_collection``, ``enriched_events`` and ``snapshot_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.encode import snapshot_records
from changeloom.functions.envelope import TABLE_TOPIC_PREFIX, TableSpec, parsed_table_changes, utc_date
from changeloom.operators.latest import apply_changes
from changeloom.plans.enrich import Lookup, enriched_events
from changeloom.plans.intake import parsed_once
from changeloom.plans.mirrors import MIRROR_ORDER
from changeloom.session import read_table, run_folder
from changeloom.sinks.collections import read_collection, sync_collection, upsert, write_table
from changeloom.sources.topics import read_records

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()

INVOICES = TableSpec(
    "INVOICES",
    TABLE_TOPIC_PREFIX + "INVOICES",
    (("ID", _L), ("ORDER_ID", _L), ("STATUS", _L), ("NET", _D), ("TAX_RATE", _D), ("DUE_AT", T.TimestampType()), ("PAID_BY", _S)),
)
INVOICE_LINES = TableSpec(
    "INVOICE_LINES",
    TABLE_TOPIC_PREFIX + "INVOICE_LINES",
    (("INVOICE_ID", _L), ("LINE_NO", _L), ("ITEM", _S), ("QUANTITY", _L), ("AMOUNT", _D)),
    keys=("INVOICE_ID", "LINE_NO"),
)
ADDRESSES = TableSpec("ADDRESSES", TABLE_TOPIC_PREFIX + "ADDRESSES", (("ID", _L), ("STREET", _S), ("CITY", _S), ("POSTCODE", _S)))
SHIPMENTS = TableSpec(
    "SHIPMENTS", TABLE_TOPIC_PREFIX + "SHIPMENTS", (("ID", _L), ("ORDER_ID", _L), ("ADDRESS_ID", _L), ("CARRIER", _S), ("STATUS", _S), ("WEIGHT_KG", _D))
)
SHIPMENT_TOPIC = "enriched.shipments"
SHIPMENT_FIELDS = {"ID": "shipmentId", "ORDER_ID": "orderId", "CARRIER": "carrier", "STATUS": "status", "WEIGHT_KG": "weightKg"}
ADDRESS_LOOKUP = Lookup(ADDRESSES, "ADDRESS_ID", {"STREET": "street", "CITY": "city", "POSTCODE": "postcode"})


def _documents(changes: DataFrame) -> DataFrame:
    """Changes as documents: the key, the fields of the new row, and what decides between versions."""
    return changes.select(F.col("id").alias("_id"), "after.*", "op", *MIRROR_ORDER)


def mirror_collection(changes: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """Apply a table's changes to the collection at ``path``; documents that they do not touch stay."""
    upsert(_documents(changes), path, ["_id"], MIRROR_ORDER, deleted=F.col("op") == "d")
    return read_collection(changes.sparkSession, path, ["_id"]).select("_id", *spec.field_names)


def nightly_sync(records: DataFrame, spec: TableSpec, folder: str) -> DataFrame:
    """One run per UTC day of delivery, each into the same collection; returns its documents after the last run.

    An older change delivered in a later run never replaces a newer one.
    """
    spark, path = records.sparkSession, f"{folder}/{spec.table.lower()}"
    changes = parsed_table_changes(parsed_once(records, [spec], folder), spec).withColumn("day", utc_date(F.col("ts_ms")))
    days = [row.day for row in changes.select("day").distinct().orderBy("day").collect()]
    for day in days:
        upsert(_documents(changes.where(F.col("day").eqNullSafe(F.lit(day)))), path, ["_id"], MIRROR_ORDER, deleted=F.col("op") == "d")
    if not days:
        upsert(_documents(changes), path, ["_id"], MIRROR_ORDER, deleted=F.col("op") == "d")
    return read_collection(spark, path, ["_id"]).select(*spec.field_names)


def invoice_documents(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """One document per current invoice with its current lines inside, from the changes of both tables.

    An invoice without lines has an empty list; lines of no current invoice appear nowhere.
    """
    kept = [*("id", "op", "after"), *MIRROR_ORDER]
    heads = apply_changes(invoices.select(*kept)).select("after.*")
    line = F.struct(*[F.col(f"after.{name}").alias(out) for name, out in (("LINE_NO", "lineNo"), ("ITEM", "item"), ("QUANTITY", "quantity"), ("AMOUNT", "amount"))])
    gathered = apply_changes(lines.select(*kept)).groupBy(F.col("id.INVOICE_ID").alias("ID")).agg(F.array_sort(F.collect_list(line)).alias("lines"))
    none = F.array().cast(gathered.schema["lines"].dataType)
    return heads.join(gathered, "ID", "left").select(
        F.col("ID").alias("invoiceId"), F.col("ORDER_ID").alias("orderId"), F.col("STATUS").alias("status"), F.col("NET").alias("net"), F.coalesce("lines", none).alias("lines")
    )


# Jobs


def run_sync_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Nightly runs keep the collection ``invoices`` current."""
    return nightly_sync(read_records(spark, base, "added_records"), INVOICES, run_folder(spark, "billing"))


def run_sync_invoice_lines(spark: SparkSession, base: str) -> DataFrame:
    """Mirror invoice lines, which two fields identify, into the collection ``invoiceLines``."""
    folder = run_folder(spark, "billing")
    parsed = parsed_once(read_records(spark, base, "added_records"), [INVOICE_LINES], folder)
    return mirror_collection(parsed_table_changes(parsed, INVOICE_LINES), INVOICE_LINES, f"{folder}/invoiceLines")


def run_invoice_documents(spark: SparkSession, base: str) -> DataFrame:
    records, folder = read_records(spark, base, "added_records"), run_folder(spark, "invoice_documents")
    invoices, lines = (parsed_table_changes(parsed_once(records, [spec], folder), spec) for spec in (INVOICES, INVOICE_LINES))
    return write_table(invoice_documents(invoices, lines), f"{folder}/invoiceDocuments")


def run_shipments_with_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Publish each shipment change with the address in force, and keep the latest one per shipment."""
    folder = run_folder(spark, "shipments_with_addresses")
    parsed = parsed_once(read_records(spark, base, "added_records"), [SHIPMENTS, ADDRESSES], folder)
    events = enriched_events(parsed, SHIPMENTS, SHIPMENT_FIELDS, [ADDRESS_LOOKUP], parsed=True).dropDuplicates(["partition", "offset"])
    names = [*SHIPMENT_FIELDS.values(), *ADDRESS_LOOKUP.fields.values(), "_op"]
    value = F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    published = events.select(F.lit(SHIPMENT_TOPIC).alias("topic"), F.col("shipmentId").cast("string").alias("key"), value.alias("value"), *names, *MIRROR_ORDER)
    published = write_table(published, f"{folder}/published")
    return sync_collection(spark, published.select(*names, *MIRROR_ORDER), f"{folder}/shipments", ["shipmentId"], MIRROR_ORDER).select(*names)


def run_capture_payments(spark: SparkSession, base: str) -> DataFrame:
    """Take the payments table into the capture: its rows as snapshot records on a topic of their own."""
    payments = read_table(spark, base, "payments").dropDuplicates(["payment_id"])
    records = snapshot_records(payments, TABLE_TOPIC_PREFIX + "PAYMENTS", ["payment_id"])
    return write_table(records, f"{run_folder(spark, 'capture_payments')}/records")
