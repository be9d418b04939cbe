"""Each job compared row for row with its plain-SQL restatement (DuckDB)."""

import pytest

from changeloom.functions.envelope import CUSTOMERS, ORDERS, PRODUCTS
from changeloom.plans import  orders
from changeloom.plans import sql_equivalents as S
from changeloom.sources.topics import read_records
from comparison import rows_of, sql_rows


def _records(spark, base):
    return read_records(spark, base)


def test_general_enrichment_reproduces_order_documents(spark, data_dir):
    from changeloom.functions.envelope import CUSTOMERS, ORDERS, PRODUCTS
    from changeloom.plans.enrich import Lookup, run_enriched_sync

    fact = {"ID": "orderId", "STATUS": "status", "QUANTITY": "quantity", "AMOUNT": "amount", "ORDER_TS": "orderTs"}
    lookups = [
        Lookup(CUSTOMERS, "CUSTOMER_ID", {"ID": "customerId", "NAME": "customerName", "SEGMENT": "segment"}),
        Lookup(PRODUCTS, "PRODUCT_ID", {"ID": "productId", "NAME": "product", "PRICE": "price"}),
    ]
    docs = run_enriched_sync(spark, data_dir, ORDERS, fact, lookups, "orderId", "orders")
    assert rows_of(docs) == sql_rows(S.ENRICHED_ORDERS_ASOF, data_dir)
