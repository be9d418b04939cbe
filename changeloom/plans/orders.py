"""Order documents: orders enriched with the customer and product in force.

Two lookup joins in log order (customers on CUSTOMER_ID, products on
PRODUCT_ID), then one document per order.  Product 1 takes a tenth of all
changes; the seq-range as-of join and partial aggregation keep it spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.envelope import CUSTOMERS, ORDERS, PRODUCTS, TableSpec, epoch_ms_to_ts, parsed_table_changes, table_changes, utc_date
from changeloom.operators.asof import lookup_join_asof
from changeloom.operators.latest import latest_by_key
from changeloom.operators.sequence import previous_in_log_order
from changeloom.plans.intake import parsed_once
from changeloom.plans.mirrors import direct_sync
from changeloom.session import run_folder
from changeloom.sinks.collections import read_collection, sync_collection, upsert
from changeloom.sources.topics import read_records

ORDER_DOC_COLUMNS = [
    "orderId",
    "status",
    "quantity",
    "amount",
    "orderTs",
    "customerId",
    "customerName",
    "segment",
    "productId",
    "product",
    "price",
    "_op",
]
ORDER_STATUSES = ["NEW", "PAID", "PACKED", "SHIPPED", "DELIVERED", "CANCELLED"]
_LOG = ["seq", "offset", "partition"]


def _versions(parsed: DataFrame, spec: TableSpec, fields: list[str], name: str) -> DataFrame:
    ch = parsed_table_changes(parsed, spec).where(F.col("after").isNotNull())
    return ch.select(F.col("id").alias("ID"), *_LOG, F.struct(*[F.col(f"after.{f}").alias(f) for f in fields]).alias(name))


def enriched_order_events(parsed: DataFrame) -> DataFrame:
    """Every order change joined to the customer and product versions in force, from a ``parse_changes`` result."""
    orders = parsed_table_changes(parsed, ORDERS).where(F.col("after").isNotNull()).select("id", *_LOG, "op", "after")
    cust = _versions(parsed, CUSTOMERS, ["ID", "NAME", "SEGMENT"], "cust")
    prod = _versions(parsed, PRODUCTS, ["ID", "NAME", "PRICE"], "prod")
    with_cust = lookup_join_asof(orders, cust, F.col("after.CUSTOMER_ID"), dim_key="ID", dim_col="cust")
    both = lookup_join_asof(with_cust, prod, F.col("after.PRODUCT_ID"), dim_key="ID", dim_col="prod")
    return both.select(
        F.col("after.ID").alias("orderId"),
        F.col("after.STATUS").alias("status"),
        F.col("after.QUANTITY").alias("quantity"),
        F.col("after.AMOUNT").alias("amount"),
        epoch_ms_to_ts(F.col("after.ORDER_TS")).alias("orderTs"),
        F.col("cust.ID").alias("customerId"),
        F.col("cust.NAME").alias("customerName"),
        F.col("cust.SEGMENT").alias("segment"),
        F.col("prod.ID").alias("productId"),
        F.col("prod.NAME").alias("product"),
        F.col("prod.PRICE").alias("price"),
        F.col("op").alias("_op"),
        *_LOG,
    )


def enriched_orders_asof(parsed: DataFrame) -> DataFrame:
    """The latest joined change of every order."""
    return latest_by_key(enriched_order_events(parsed), ["orderId"])


def deleted_orders(parsed: DataFrame) -> DataFrame:
    """Orders whose last decodable change in log order is a delete."""
    last = latest_by_key(parsed_table_changes(parsed, ORDERS).select("id", "op", *_LOG), ["id"])
    return last.where(F.col("op") == "d").select(F.col("id").alias("orderId"))


def order_documents_current(records: DataFrame) -> DataFrame:
    """Live orders left-joined to live customers and products (current states)."""
    orders = direct_sync(records, ORDERS)
    cust = direct_sync(records, CUSTOMERS).select(F.col("ID").alias("_cid"), F.col("NAME").alias("customerName"), F.col("SEGMENT").alias("segment"))
    prod = direct_sync(records, PRODUCTS).select(F.col("ID").alias("_pid"), F.col("NAME").alias("product"), F.col("PRICE").alias("price"))
    j = orders.join(cust, orders["CUSTOMER_ID"] == cust["_cid"], "left").join(prod, orders["PRODUCT_ID"] == prod["_pid"], "left")
    return j.select(
        F.col("ID").alias("orderId"),
        F.col("STATUS").alias("status"),
        F.col("QUANTITY").alias("quantity"),
        F.col("AMOUNT").alias("amount"),
        F.col("ORDER_TS").alias("orderTs"),
        F.col("_cid").alias("customerId"),
        "customerName",
        "segment",
        F.col("_pid").alias("productId"),
        "product",
        "price",
    )


def order_status_transitions(records: DataFrame) -> DataFrame:
    ch = table_changes(records, ORDERS)
    u = ch.where((F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull())
    u = u.dropDuplicates(["id", "seq", "op"])
    moved = u.where(~F.col("before.STATUS").eqNullSafe(F.col("after.STATUS")))
    return moved.groupBy(F.col("before.STATUS").alias("from_status"), F.col("after.STATUS").alias("to_status")).agg(
        F.count(F.lit(1)).alias("changes")
    )


def order_status_times(records: DataFrame) -> DataFrame:
    """Per order, the first time (source time) it reached each status, and whether deleted."""
    ch = table_changes(records, ORDERS)
    order = F.struct(*_LOG)
    aggs = [
        F.min(F.when(F.col("after.STATUS") == s, F.struct(*_LOG, "source_ts_ms"))).alias(f"_{s}") for s in ORDER_STATUSES
    ]
    agg = ch.groupBy("id").agg(*aggs, F.max_by("op", order).alias("_last_op"))
    return agg.select(
        F.col("id").alias("ID"),
        *[epoch_ms_to_ts(F.col(f"_{s}.source_ts_ms")).alias(f"{s.lower()}_ts") for s in ORDER_STATUSES],
        (F.col("_last_op") == "d").alias("deleted"),
    )


def approx_daily_ordering_customers(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    ch = table_changes(records, ORDERS).dropDuplicates(["partition", "offset"])
    ev = ch.where(F.col("op").isin("c", "u") & F.col("after.CUSTOMER_ID").isNotNull())
    return ev.groupBy(utc_date(F.col("source_ts_ms")).alias("day")).agg(
        F.approx_count_distinct("after.CUSTOMER_ID", rsd).alias("customers")
    )


def product_price_history(records: DataFrame) -> DataFrame:
    """Each product's price changes in log order (the first price included)."""
    ch = table_changes(records, PRODUCTS)
    # One event per (key, seq): redeliveries collapse, and differing content keeps the higher offset.
    ev = latest_by_key(ch.select("id", "seq", "offset", "partition", "after", "source_ts_ms"), ["id", "seq"], ["offset", "partition"])
    ev = ev.where(F.col("after").isNotNull()).select("id", *_LOG, "source_ts_ms", F.col("after.PRICE").alias("price"))
    with_prev = previous_in_log_order(ev, "id", "price")
    changed = ~F.col("has_prev") | ~F.col("price").eqNullSafe(F.col("prev_price"))
    return with_prev.where(changed).select(
        F.col("id").alias("ID"),
        "seq",
        epoch_ms_to_ts(F.col("source_ts_ms")).alias("ts"),
        "price",
        F.col("prev_price").alias("previous_price"),
    )


# Jobs


def run_enriched_orders_asof(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "enriched_orders")
    docs = enriched_order_events(parsed_once(read_records(spark, base), [ORDERS, CUSTOMERS, PRODUCTS], out))
    return sync_collection(spark, docs, f"{out}/orders", ["orderId"], _LOG).select(*ORDER_DOC_COLUMNS)


def run_order_documents_with_deletes(spark: SparkSession, base: str) -> DataFrame:
    """Enriched documents with the documents of deleted orders removed from the collection."""
    out = run_folder(spark, "order_documents_with_deletes")
    path = f"{out}/orders"
    parsed = parsed_once(read_records(spark, base), [ORDERS, CUSTOMERS, PRODUCTS], out)
    events = enriched_order_events(parsed).join(deleted_orders(parsed).withColumn("_gone", F.lit(True)), "orderId", "left")
    upsert(events, path, ["orderId"], _LOG, deleted=F.col("_gone").isNotNull())
    return read_collection(spark, path, ["orderId"]).select(*ORDER_DOC_COLUMNS)
