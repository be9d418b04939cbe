"""Shipment documents from the enriched shipments topic (flat JSON, no envelope)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.envelope import ORDERS, decode_documents, epoch_ms_to_ts, table_changes
from changeloom.operators.asof import lookup_join_asof
from changeloom.operators.latest import latest_by_key
from changeloom.session import run_folder
from changeloom.sinks.collections import sync_collection, write_table
from changeloom.sources.topics import read_records

SHIPMENT_TOPIC = "enriched.shipments"
SHIPMENT_COLUMNS = ["shipmentId", "orderId", "status", "carrier", "city", "postcode", "weightKg", "updatedAt", "note"]

SHIPMENT_TYPE = T.StructType(
    [
        T.StructField("shipmentId", T.LongType()),
        T.StructField("orderId", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("weightKg", T.DoubleType()),
        T.StructField("updatedAt", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)


def shipment_versions(doc_records: DataFrame) -> DataFrame:
    """Every applying shipment record: a JSON object with an integer shipmentId.

    Fields map by name; a field of the wrong type is null, but a record whose
    shipmentId is not a JSON integer (a string, say) does not apply.
    """
    docs = decode_documents(doc_records.where(F.col("topic") == SHIPMENT_TOPIC), SHIPMENT_TYPE, "shipmentId")
    # Decode first, then de-duplicate the typed rows (not the raw text).
    return docs.select(
        "partition",
        "offset",
        "timestamp",
        *[c for c in SHIPMENT_COLUMNS if c != "updatedAt"],
        epoch_ms_to_ts(F.col("updatedAt")).alias("updatedAt"),
    ).dropDuplicates(["partition", "offset"])


def decode_shipment_documents(doc_records: DataFrame) -> DataFrame:
    v = shipment_versions(doc_records)
    return v.select("partition", "offset", *SHIPMENT_COLUMNS)


def shipments_sync(doc_records: DataFrame) -> DataFrame:
    """One current document per shipment: the applying record with the highest (partition, offset)."""
    v = shipment_versions(doc_records).select(*SHIPMENT_COLUMNS, "partition", "offset")
    return latest_by_key(v, ["shipmentId"], ["partition", "offset"]).select(*SHIPMENT_COLUMNS)


def shipments_with_orders(doc_records: DataFrame, records: DataFrame) -> DataFrame:
    """Latest shipment version per shipment, joined to the order row in force at its arrival.

    Arrival is the broker timestamp of each record; the order version taken is
    the latest by (timestamp, offset) at or before the shipment record's.
    """
    ship = shipment_versions(doc_records).select(
        F.unix_micros("timestamp").alias("seq"), "offset", "partition", *SHIPMENT_COLUMNS
    )
    orders = table_changes(records, ORDERS).where(F.col("after").isNotNull()).select(
        F.col("id").alias("ID"),
        F.unix_micros("timestamp").alias("seq"),
        "offset",
        "partition",
        F.struct(
            F.col("after.STATUS").alias("STATUS"),
            F.col("after.CUSTOMER_ID").alias("CUSTOMER_ID"),
            F.col("after.PRODUCT_ID").alias("PRODUCT_ID"),
            F.col("after.AMOUNT").alias("AMOUNT"),
        ).alias("ord"),
    )
    joined = lookup_join_asof(ship, orders, F.col("orderId"), dim_key="ID", dim_col="ord")
    rows = joined.select(
        "shipmentId",
        "orderId",
        "status",
        "carrier",
        "city",
        "updatedAt",
        F.col("ord.STATUS").alias("orderStatus"),
        F.col("ord.CUSTOMER_ID").alias("customerId"),
        F.col("ord.PRODUCT_ID").alias("productId"),
        F.col("ord.AMOUNT").alias("amount"),
        "offset",
        "partition",
    )
    return rows


WITH_ORDERS_COLUMNS = ["shipmentId", "orderId", "status", "carrier", "city", "updatedAt", "orderStatus", "customerId", "productId", "amount"]


def quarantined_shipments(doc_records: DataFrame) -> DataFrame:
    """Non-null shipment records that do not apply, with a reason."""
    recs = doc_records.where((F.col("topic") == SHIPMENT_TOPIC) & F.col("value").isNotNull()).dropDuplicates(["partition", "offset"])
    wire = T.StructType(list(SHIPMENT_TYPE.fields) + [T.StructField("_corrupt", T.StringType())])
    doc = F.from_json(F.col("value"), wire, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    p = recs.select("topic", "partition", "offset", "value", doc.alias("d"))
    reason = (
        F.when(~F.ltrim(F.col("value")).startswith("{") | F.col("d").isNull(), F.lit("not_json_object"))
        .when(F.col("d.shipmentId").isNull(), F.lit("no_integer_shipment_id"))
    )
    return p.select("topic", "partition", "offset", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


# Jobs


def run_shipments_sync(spark: SparkSession, base: str) -> DataFrame:
    docs = read_records(spark, base, "doc_records")
    out = run_folder(spark, "shipments_sync")
    write_table(quarantined_shipments(docs), f"{out}/quarantine")
    v = shipment_versions(docs).select(*SHIPMENT_COLUMNS, "partition", "offset")
    return sync_collection(spark, v, f"{out}/shipments", ["shipmentId"], ["partition", "offset"]).select(*SHIPMENT_COLUMNS)


def run_shipments_with_orders(spark: SparkSession, base: str) -> DataFrame:
    docs = read_records(spark, base, "doc_records")
    records = read_records(spark, base)
    out = run_folder(spark, "shipments_with_orders")
    write_table(quarantined_shipments(docs), f"{out}/quarantine")
    rows = shipments_with_orders(docs, records)
    return sync_collection(spark, rows, f"{out}/shipments", ["shipmentId"], ["updatedAt", "offset", "partition"]).select(*WITH_ORDERS_COLUMNS)
