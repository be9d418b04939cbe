"""Jobs over all captured tables together: whole order documents, and references that lead nowhere."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.envelope import CUSTOMERS, DEPARTMENTS, EMPLOYEES, ORDERS, PRODUCTS, TableSpec, epoch_ms_to_ts, parsed_table_changes
from changeloom.operators.latest import LOG_ORDER, apply_changes, latest_by_key
from changeloom.plans.billing import ADDRESSES, INVOICE_LINES, INVOICES, SHIPMENTS
from changeloom.plans.intake import parsed_once
from changeloom.session import read_table, run_folder
from changeloom.sinks.collections import sync_collection, write_table
from changeloom.sources.topics import read_records

# Tables that one parse can serve: they agree on their keys and on the types of shared fields.
PARSED_TOGETHER = (
    ("change_records", (EMPLOYEES, DEPARTMENTS, CUSTOMERS, PRODUCTS, ORDERS)),
    ("added_records", (INVOICES, ADDRESSES)),
    ("added_records", (SHIPMENTS,)),
    ("added_records", (INVOICE_LINES,)),
)
# The referring table and field, and the table whose ID it holds.
REFERENCES = (
    (EMPLOYEES, "DEPT_ID", DEPARTMENTS),
    (ORDERS, "CUSTOMER_ID", CUSTOMERS),
    (ORDERS, "PRODUCT_ID", PRODUCTS),
    (INVOICES, "ORDER_ID", ORDERS),
    (SHIPMENTS, "ORDER_ID", ORDERS),
    (INVOICE_LINES, "INVOICE_ID", INVOICES),
    (SHIPMENTS, "ADDRESS_ID", ADDRESSES),
)
ORDER_FIELDS = ["orderId", "status", "quantity", "amount", "orderTs", "customerId", "customerName", "segment", "productId", "product", "price"]


def table_histories(spark: SparkSession, base: str, folder: str, wanted: Sequence[TableSpec]) -> dict[str, DataFrame]:
    """The changes of each wanted table by its name, every record parsed once; rejected records are set aside."""
    found = {}
    for name, together in PARSED_TOGETHER:
        if own := [spec for spec in together if spec in wanted]:
            parsed = parsed_once(read_records(spark, base, name), own, folder)
            found |= {spec.table: parsed_table_changes(parsed, spec).select("id", "op", "after", *LOG_ORDER) for spec in own}
    return found


def _lists(rows: DataFrame, key: str, entry: Column, name: str) -> DataFrame:
    """Per key its rows' entries as a list, ascending by their first field."""
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.array_sort(F.collect_list(entry)).alias(name))


def _with_lists(rows: DataFrame, lists: DataFrame, key: str) -> DataFrame:
    """The rows with their key's list, an empty one where there is none."""
    name = lists.columns[-1]
    none = F.array().cast(lists.schema[name].dataType)
    return rows.join(lists, rows[key] == lists["_key"], "left").withColumn(name, F.coalesce(name, none)).drop("_key")


def complete_order_documents(histories: dict[str, DataFrame], payments: DataFrame) -> DataFrame:
    """One document per current order: its customer and product, its invoices with lines and payments, its shipments.

    Everything is as it stands now.  Customer, product and address fields are null
    where there is no such row, and lists without entries are empty.
    """
    now = {table: apply_changes(changes).select("after.*", *LOG_ORDER) for table, changes in histories.items()}

    line = F.struct(F.col("LINE_NO").alias("lineNo"), F.col("ITEM").alias("item"), F.col("QUANTITY").alias("quantity"), F.col("AMOUNT").alias("amount"))
    payment = F.struct(F.col("payment_id").alias("paymentId"), F.col("amount").cast("double").alias("amount"))
    invoices = _with_lists(now["INVOICES"], _lists(now["INVOICE_LINES"], "INVOICE_ID", line, "lines"), "ID")
    invoices = _with_lists(invoices, _lists(payments.dropDuplicates(["payment_id"]), "invoice_id", payment, "payments"), "ID")
    invoice = F.struct(F.col("ID").alias("invoiceId"), F.col("STATUS").alias("status"), F.col("NET").alias("net"), "lines", "payments")

    places = now["ADDRESSES"].select(F.col("ID").alias("_place"), F.col("STREET").alias("street"), F.col("CITY").alias("city"), F.col("POSTCODE").alias("postcode"))
    shipments = now["SHIPMENTS"].join(places, F.col("ADDRESS_ID") == F.col("_place"), "left")
    shipment = F.struct(F.col("ID").alias("shipmentId"), F.col("CARRIER").alias("carrier"), F.col("STATUS").alias("status"), "street", "city", "postcode")

    customers = now["CUSTOMERS"].select(F.col("ID").alias("customerId"), F.col("NAME").alias("customerName"), F.col("SEGMENT").alias("segment"))
    products = now["PRODUCTS"].select(F.col("ID").alias("productId"), F.col("NAME").alias("product"), F.col("PRICE").alias("price"))
    orders = now["ORDERS"].join(customers, F.col("CUSTOMER_ID") == F.col("customerId"), "left").join(products, F.col("PRODUCT_ID") == F.col("productId"), "left")
    orders = orders.select(
        F.col("ID").alias("orderId"),
        F.col("STATUS").alias("status"),
        F.col("QUANTITY").alias("quantity"),
        F.col("AMOUNT").alias("amount"),
        epoch_ms_to_ts(F.col("ORDER_TS")).alias("orderTs"),
        *ORDER_FIELDS[5:],
        *LOG_ORDER,
    )
    orders = _with_lists(orders, _lists(invoices, "ORDER_ID", invoice, "invoices"), "orderId")
    return _with_lists(orders, _lists(shipments, "ORDER_ID", shipment, "shipments"), "orderId")


def last_states(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """The last change of each row: ``source_table``, ``doc_key``, its number ``id`` if one field makes the key, ``gone``, and what it refers to."""
    own = [(field, target.table) for source, field, target in REFERENCES if source == spec]
    references = F.array(*[F.struct(F.lit(field).alias("field"), F.lit(table).alias("target_table"), F.col(f"after.{field}").alias("missing_id")) for field, table in own])
    kind = "array<struct<field: string, target_table: string, missing_id: bigint>>"
    single = len(spec.keys) == 1
    return latest_by_key(changes, ["id"]).select(
        F.lit(spec.table).alias("source_table"),
        (F.col("id").cast("string") if single else F.concat_ws(",", *[F.col(f"id.{key}") for key in spec.keys])).alias("doc_key"),
        (F.col("id") if single else F.lit(None).cast("bigint")).alias("id"),
        (F.col("op") == "d").alias("gone"),
        F.when(F.col("op") != "d", references.cast(kind)).alias("references"),
    )


def dangling_references(states: DataFrame) -> DataFrame:
    """References of current rows that lead to no current row; ``target_deleted`` tells a deleted target from one never seen.

    Each referred id is looked up once, however many rows hold it.
    """
    held = states.select("source_table", "doc_key", F.explode("references").alias("r")).select("source_table", "doc_key", "r.*").where(F.col("missing_id").isNotNull())
    targets = states.select(F.col("source_table").alias("target_table"), F.col("id").alias("missing_id"), "gone")
    asked = held.select("target_table", "missing_id").distinct().join(targets, ["target_table", "missing_id"], "left")
    missing = asked.where(F.coalesce("gone", F.lit(True))).select("target_table", "missing_id", F.col("gone").isNotNull().alias("target_deleted"))
    return held.join(missing, ["target_table", "missing_id"]).select("source_table", "doc_key", "field", "target_table", "missing_id", "target_deleted")


# Jobs


def run_complete_order_documents(spark: SparkSession, base: str) -> DataFrame:
    """Keep the collection ``completeOrders`` with everything captured about each current order."""
    folder = run_folder(spark, "complete_orders")
    wanted = [ORDERS, CUSTOMERS, PRODUCTS, INVOICES, INVOICE_LINES, SHIPMENTS, ADDRESSES]
    documents = complete_order_documents(table_histories(spark, base, folder, wanted), read_table(spark, base, "payments"))
    return sync_collection(spark, documents, f"{folder}/completeOrders", ["orderId"], LOG_ORDER).select(*ORDER_FIELDS, "invoices", "shipments")


def run_dangling_references(spark: SparkSession, base: str) -> DataFrame:
    """References between all captured tables that lead to no current row."""
    folder, tables = run_folder(spark, "references"), [spec for _, together in PARSED_TOGETHER for spec in together]
    histories = table_histories(spark, base, folder, tables)
    states = reduce(DataFrame.unionByName, [last_states(histories[spec.table], spec) for spec in tables])
    return dangling_references(write_table(states, f"{folder}/states", partition_by=["source_table"]))
