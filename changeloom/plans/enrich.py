"""General enrichment: any captured fact table, any lookups, any fields.

Each fact change with an after image is joined, lookup by lookup, to the
version of each lookup row in force at the fact's log position (a missing
lookup drops the fact, as in the employee and order documents).  The result
is projected to the chosen fields and upserted by the business key, keeping
per key the joined change last in log order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.envelope import CUSTOMERS, ORDERS, PRODUCTS, TableSpec, epoch_ms_to_ts, parsed_table_changes, table_changes
from changeloom.operators.asof import lookup_join_asof
from changeloom.plans.intake import parsed_once
from changeloom.session import run_folder
from changeloom.sinks.collections import sync_collection
from changeloom.sources.topics import read_records

_LOG = ["seq", "offset", "partition"]


@dataclass(frozen=True)
class Lookup:
    """A lookup table joined on ``fact_field`` = its key, contributing ``fields`` (source -> output name)."""

    spec: TableSpec
    fact_field: str
    fields: dict[str, str] = field(default_factory=dict)


def _output(col: F.Column, name: str, spec: TableSpec) -> F.Column:
    return (epoch_ms_to_ts(col) if name.endswith("_TS") else col).alias(name)


def enriched_events(records: DataFrame, fact: TableSpec, fact_fields: dict[str, str], lookups: list[Lookup], parsed: bool = False) -> DataFrame:
    """Every fact change joined to all lookups in force, projected to the chosen fields.

    With ``parsed`` the input is already a ``parse_changes`` result.
    """
    changes = parsed_table_changes if parsed else table_changes
    joined = changes(records, fact).where(F.col("after").isNotNull()).select("id", *_LOG, "op", "after")
    for i, lk in enumerate(lookups):
        name = f"_lookup{i}"
        versions = changes(records, lk.spec).where(F.col("after").isNotNull()).select(
            F.col("id").alias("ID"), *_LOG, F.struct(*[F.col(f"after.{f}").alias(f) for f in lk.fields]).alias(name)
        )
        joined = lookup_join_asof(joined, versions, F.col(f"after.{lk.fact_field}"), dim_key="ID", dim_col=name)
    cols = [_output(F.col(f"after.{src}"), src, fact).alias(out) for src, out in fact_fields.items()]
    for i, lk in enumerate(lookups):
        cols += [_output(F.col(f"_lookup{i}.{src}"), src, lk.spec).alias(out) for src, out in lk.fields.items()]
    return joined.select(*cols, F.col("op").alias("_op"), *_LOG)


def run_enriched_sync(
    spark: SparkSession, base: str, fact: TableSpec, fact_fields: dict[str, str], lookups: list[Lookup], business_key: str, collection: str
) -> DataFrame:
    """Enrich ``fact`` with ``lookups`` and upsert documents by ``business_key``."""
    out = run_folder(spark, f"enriched_sync_{collection}")
    parsed = parsed_once(read_records(spark, base), [fact, *[lookup.spec for lookup in lookups]], out)
    docs = enriched_events(parsed, fact, fact_fields, lookups, parsed=True)
    names = [c for c in docs.columns if c not in _LOG]
    return sync_collection(spark, docs, f"{out}/{collection}", [business_key], _LOG).select(*names)


# Orders described by where they ship and what category they fall in.
ORDER_SHIPPING_FACT = {"ID": "orderId", "STATUS": "status", "QUANTITY": "quantity", "ORDER_TS": "orderTs"}
ORDER_SHIPPING_LOOKUPS = [
    Lookup(CUSTOMERS, "CUSTOMER_ID", {"ID": "customerId", "CITY": "city", "SEGMENT": "segment"}),
    Lookup(PRODUCTS, "PRODUCT_ID", {"ID": "productId", "CATEGORY": "category", "STOCK": "stock"}),
]


def run_order_shipping_documents(spark: SparkSession, base: str) -> DataFrame:
    return run_enriched_sync(spark, base, ORDERS, ORDER_SHIPPING_FACT, ORDER_SHIPPING_LOOKUPS, "orderId", "orderShipping")
