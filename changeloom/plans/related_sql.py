"""What the jobs of ``related`` return, in SQL over the raw tables (DuckDB), for comparison in tests."""

from __future__ import annotations

from changeloom.plans.billing_sql import events

_TABLES = ", ".join(
    [
        events("employees", "EMPLOYEES", ["ID"], ["ID", "DEPT_ID", "SALARY"], ["NAME", "EMAIL"], "change_records"),
        events("departments_", "DEPARTMENTS", ["ID"], ["ID"], ["NAME", "LOCATION"], "change_records"),
        events("customers", "CUSTOMERS", ["ID"], ["ID"], ["NAME", "EMAIL", "SEGMENT", "CITY"], "change_records"),
        events("products", "PRODUCTS", ["ID"], ["ID", "PRICE", "STOCK"], ["NAME", "CATEGORY", "DESCRIPTION"], "change_records"),
        events("orders", "ORDERS", ["ID"], ["ID", "CUSTOMER_ID", "PRODUCT_ID", "QUANTITY", "AMOUNT", "ORDER_TS"], ["STATUS"], "change_records"),
        events("invoices", "INVOICES", ["ID"], ["ID", "ORDER_ID", "STATUS", "NET", "TAX_RATE", "DUE_AT"], ["PAID_BY"]),
        events("lines", "INVOICE_LINES", ["INVOICE_ID", "LINE_NO"], ["INVOICE_ID", "LINE_NO", "QUANTITY", "AMOUNT"], ["ITEM"]),
        events("shipments", "SHIPMENTS", ["ID"], ["ID", "ORDER_ID", "ADDRESS_ID", "WEIGHT_KG"], ["CARRIER", "STATUS"]),
        events("addresses", "ADDRESSES", ["ID"], ["ID"], ["STREET", "CITY", "POSTCODE"]),
    ]
)

COMPLETE_ORDER_DOCUMENTS = f"""
WITH {_TABLES},
own_lines AS (
  SELECT k0, list(struct_pack(lineNo := k1, item := ITEM, quantity := CAST(QUANTITY AS BIGINT), amount := AMOUNT) ORDER BY k1) AS own FROM lines_now GROUP BY k0
),
own_payments AS (
  SELECT invoice_id, list(struct_pack(paymentId := payment_id, amount := CAST(amount AS DOUBLE)) ORDER BY payment_id) AS own
  FROM (SELECT DISTINCT ON (payment_id) * FROM payments) GROUP BY invoice_id
),
own_invoices AS (
  SELECT CAST(i.ORDER_ID AS BIGINT) AS order_id,
         list(struct_pack(invoiceId := i.k0, status := CAST(i.STATUS AS BIGINT), net := i.NET, lines := coalesce(l.own, []), payments := coalesce(p.own, [])) ORDER BY i.k0) AS own
  FROM invoices_now i LEFT JOIN own_lines l ON l.k0 = i.k0 LEFT JOIN own_payments p ON p.invoice_id = i.k0 GROUP BY 1
),
own_shipments AS (
  SELECT CAST(s.ORDER_ID AS BIGINT) AS order_id,
         list(struct_pack(shipmentId := s.k0, carrier := s.CARRIER, status := s.STATUS, street := a.STREET, city := a.CITY, postcode := a.POSTCODE) ORDER BY s.k0) AS own
  FROM shipments_now s LEFT JOIN addresses_now a ON a.k0 = CAST(s.ADDRESS_ID AS BIGINT) GROUP BY 1
)
SELECT o.k0 AS orderId, o.STATUS AS status, o.QUANTITY AS quantity, o.AMOUNT AS amount, make_timestamp(CAST(o.ORDER_TS AS BIGINT) * 1000) AS orderTs,
       c.k0 AS customerId, c.NAME AS customerName, c.SEGMENT AS segment, p.k0 AS productId, p.NAME AS product, p.PRICE AS price,
       coalesce(i.own, []) AS invoices, coalesce(s.own, []) AS shipments
FROM orders_now o
LEFT JOIN customers_now c ON c.k0 = CAST(o.CUSTOMER_ID AS BIGINT) LEFT JOIN products_now p ON p.k0 = CAST(o.PRODUCT_ID AS BIGINT)
LEFT JOIN own_invoices i ON i.order_id = o.k0 LEFT JOIN own_shipments s ON s.order_id = o.k0
"""


def _dangling(source: str, key: str, rows: str, field: str, target: str, found: str) -> str:
    return f"""
SELECT '{source}' AS source_table, {key} AS doc_key, '{field}' AS field, '{target}' AS target_table, CAST({field} AS BIGINT) AS missing_id,
       CAST({field} AS BIGINT) IN (SELECT k0 FROM {found}) AS target_deleted
FROM {rows}_now WHERE {field} IS NOT NULL AND CAST({field} AS BIGINT) NOT IN (SELECT k0 FROM {found}_now)"""


_ID = "CAST(k0 AS VARCHAR)"

DANGLING_REFERENCES = f"WITH {_TABLES}" + " UNION ALL ".join(
    [
        _dangling("EMPLOYEES", _ID, "employees", "DEPT_ID", "DEPARTMENTS", "departments_"),
        _dangling("ORDERS", _ID, "orders", "CUSTOMER_ID", "CUSTOMERS", "customers"),
        _dangling("ORDERS", _ID, "orders", "PRODUCT_ID", "PRODUCTS", "products"),
        _dangling("INVOICES", _ID, "invoices", "ORDER_ID", "ORDERS", "orders"),
        _dangling("SHIPMENTS", _ID, "shipments", "ORDER_ID", "ORDERS", "orders"),
        _dangling("INVOICE_LINES", "k0 || ',' || k1", "lines", "INVOICE_ID", "INVOICES", "invoices"),
        _dangling("SHIPMENTS", _ID, "shipments", "ADDRESS_ID", "ADDRESSES", "addresses"),
    ]
)
