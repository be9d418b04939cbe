"""Filling every collection of the route table in one run, from one parse of the change records.

A ``mirror`` route holds the live rows of its topic's table.  A ``business_key`` route
holds one document per key of an enriched topic: employee profiles and order documents,
which are made from the change records, or documents that arrive on the topic itself.
Each route's documents are written below ``{target_db}/{collection}``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.envelope import TABLES, TableSpec
from changeloom.operators.latest import latest_by_key
from changeloom.plans.intake import parsed_once
from changeloom.plans.orders import ORDER_DOC_COLUMNS, enriched_order_events
from changeloom.plans.profiles import PROFILE_COLUMNS, PROFILE_TOPIC, employee_profiles
from changeloom.plans.shipments import SHIPMENT_COLUMNS, SHIPMENT_TOPIC, quarantined_shipments, shipment_versions
from changeloom.plans.topics import read_routes
from changeloom.session import run_folder
from changeloom.sinks.collections import write_table
from changeloom.sources.topics import read_records

ORDER_TOPIC = "enriched.orders"


def as_json(rows: DataFrame, columns: list[str]) -> F.Column:
    """The columns as one JSON object, nulls included and times as epoch milliseconds."""
    timed = [F.unix_millis(c).alias(c) if isinstance(rows.schema[c].dataType, T.TimestampType) else F.col(c) for c in columns]
    return F.to_json(F.struct(*timed), {"ignoreNullFields": "false"})


def mirrored(parsed: DataFrame, topic: str) -> DataFrame:
    """``id`` and ``doc`` of each live row of a topic's table."""
    own = parsed.where((F.col("topic") == topic) & F.col("reason").isNull())
    last = latest_by_key(own.select("id", "op", "after_json", "seq", "offset", "partition"), ["id"])
    return last.where(F.col("op") != "d").select("id", F.col("after_json").alias("doc"))


def routed_documents(parsed: DataFrame, documents: DataFrame, routes: list[dict], tables: list[TableSpec]) -> dict[str, DataFrame]:
    """Per route's topic the current documents as ``id`` and ``doc``; a topic that nothing can fill is refused."""
    enriched: dict[str, Callable[[], tuple[DataFrame, list[str]]]] = {
        PROFILE_TOPIC: lambda: (employee_profiles(parsed, parsed=True), PROFILE_COLUMNS),
        ORDER_TOPIC: lambda: (latest_by_key(enriched_order_events(parsed), ["orderId"]), ORDER_DOC_COLUMNS),
        SHIPMENT_TOPIC: lambda: (latest_by_key(shipment_versions(documents), ["shipmentId"], ["partition", "offset"]), SHIPMENT_COLUMNS),
    }
    known, out = {spec.topic for spec in tables}, {}
    for route in routes:
        topic = route["topic"]
        if route["write_mode"] == "mirror" and topic in known:
            out[topic] = mirrored(parsed, topic)
        elif route["write_mode"] != "mirror" and topic in enriched:
            rows, columns = enriched[topic]()
            out[topic] = rows.select(F.col(route["id_fields"][0]).cast("bigint").alias("id"), as_json(rows, columns).alias("doc"))
        else:
            raise ValueError(f"nothing is known to fill collection {route['collection']} from topic {topic}")
    return out


def run_sync_all_collections(spark: SparkSession, base: str) -> DataFrame:
    """Every route's collection filled in one run; rejected records are set aside."""
    folder, routes = run_folder(spark, "sync_all_collections"), read_routes(spark, base)
    documents, tables = read_records(spark, base, "doc_records"), list(TABLES.values())
    parsed = parsed_once(read_records(spark, base), tables, folder, keep_json=True)
    write_table(quarantined_shipments(documents), f"{folder}/quarantine/documents")
    filled = routed_documents(parsed, documents, routes, tables)
    parts = [
        filled[route["topic"]].select(F.lit(route["target_db"]).alias("target_db"), F.lit(route["collection"]).alias("collection"), "id", "doc")
        for route in routes
    ]
    return write_table(reduce(DataFrame.unionByName, parts), f"{folder}/collections", partition_by=["target_db", "collection"])
