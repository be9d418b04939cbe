"""What the jobs of ``billing`` return, in SQL over the raw tables (DuckDB), for comparison in tests."""

from __future__ import annotations


def events(name: str, table: str, keys: list[str], numbers: list[str], texts: list[str], source: str = "added_records") -> str:
    """A common table expression with the decodable events of a table, one per record, and their fields."""
    kinds = [(f, "'DOUBLE','BIGINT','UBIGINT','NULL'") for f in numbers] + [(f, "'VARCHAR','NULL'") for f in texts]
    fits = [
        f"(coalesce(json_type(p, '$.{image}'), 'NULL') = 'NULL' OR json_type(p, '$.{image}') = 'OBJECT' AND "
        + " AND ".join(f"coalesce(json_type(p, '$.{image}.{f}'), 'NULL') IN ({kind})" for f, kind in kinds)
        + ")"
        for image in ("before", "after")
    ]
    image = "CASE WHEN op = 'd' THEN p->'$.before' ELSE p->'$.after' END"
    fields = [f"CAST(trunc(CAST(json_extract({image}, '$.{k}') AS DOUBLE)) AS BIGINT) AS k{i}" for i, k in enumerate(keys)]
    fields += [f"CAST(json_extract(p, '$.after.{f}') AS DOUBLE) AS {f}" for f in numbers]
    fields += [f"json_extract_string(p, '$.after.{f}') AS {f}" for f in texts]
    return f"""
{name}_payloads AS (
  SELECT DISTINCT "partition", "offset", CASE WHEN json_valid(value) THEN json_extract(value::JSON, '$.payload') END AS p
  FROM {source} WHERE topic = 'oracle.APPUSER.{table}' AND value IS NOT NULL
),
{name}_fields AS (
  SELECT op, "partition", "offset", seq, coalesce(json_type(p, '$.after'), 'NULL') = 'OBJECT' AS kept, {", ".join(fields)}
  FROM (SELECT *, json_extract_string(p, '$.op') AS op,
               coalesce(TRY_CAST(json_extract_string(p, '$.source.commit_scn') AS BIGINT), TRY_CAST(json_extract_string(p, '$.source.scn') AS BIGINT)) AS seq
        FROM {name}_payloads WHERE json_type(p) = 'OBJECT' AND {" AND ".join(fits)})
  WHERE op IN ('r', 'c', 'u', 'd') AND seq IS NOT NULL
),
{name} AS (SELECT * FROM {name}_fields WHERE {" AND ".join(f"k{i} IS NOT NULL" for i in range(len(keys)))}),
{name}_now AS (
  SELECT * FROM {name} WHERE true
  QUALIFY row_number() OVER (PARTITION BY {", ".join(f"k{i}" for i in range(len(keys)))} ORDER BY seq DESC, "offset" DESC, "partition" DESC) = 1 AND op <> 'd'
)"""


_INVOICES = events("invoices", "INVOICES", ["ID"], ["ID", "ORDER_ID", "STATUS", "NET", "TAX_RATE", "DUE_AT"], ["PAID_BY"])
_LINES = events("lines", "INVOICE_LINES", ["INVOICE_ID", "LINE_NO"], ["INVOICE_ID", "LINE_NO", "QUANTITY", "AMOUNT"], ["ITEM"])

CURRENT_INVOICES = f"""
WITH {_INVOICES}
SELECT k0 AS ID, CAST(ORDER_ID AS BIGINT) AS ORDER_ID, CAST(STATUS AS BIGINT) AS STATUS, NET, TAX_RATE,
       make_timestamp(CAST(DUE_AT AS BIGINT) * 1000) AS DUE_AT, PAID_BY
FROM invoices_now
"""

CURRENT_INVOICE_LINES = f"""
WITH {_LINES}
SELECT struct_pack(INVOICE_ID := k0, LINE_NO := k1) AS _id, k0 AS INVOICE_ID, k1 AS LINE_NO, ITEM, CAST(QUANTITY AS BIGINT) AS QUANTITY, AMOUNT
FROM lines_now
"""

INVOICE_DOCUMENTS = f"""
WITH {_INVOICES}, {_LINES},
gathered AS (
  SELECT k0, list(struct_pack(lineNo := k1, item := ITEM, quantity := CAST(QUANTITY AS BIGINT), amount := AMOUNT) ORDER BY k1) AS own
  FROM lines_now GROUP BY k0
)
SELECT i.k0 AS invoiceId, CAST(i.ORDER_ID AS BIGINT) AS orderId, CAST(i.STATUS AS BIGINT) AS status, i.NET AS net, coalesce(g.own, []) AS lines
FROM invoices_now i LEFT JOIN gathered g USING (k0)
"""

SHIPMENTS_WITH_ADDRESSES = f"""
WITH {events("shipments", "SHIPMENTS", ["ID"], ["ID", "ORDER_ID", "ADDRESS_ID", "WEIGHT_KG"], ["CARRIER", "STATUS"])},
{events("addresses", "ADDRESSES", ["ID"], ["ID"], ["STREET", "CITY", "POSTCODE"])},
joined AS (
  SELECT s.*, a.STREET, a.CITY, a.POSTCODE
  FROM shipments s JOIN addresses a ON a.k0 = CAST(trunc(s.ADDRESS_ID) AS BIGINT) AND a.seq <= s.seq AND a.kept
  WHERE s.kept
  QUALIFY row_number() OVER (PARTITION BY s."partition", s."offset" ORDER BY a.seq DESC, a."offset" DESC, a."partition" DESC) = 1
)
SELECT k0 AS shipmentId, CAST(ORDER_ID AS BIGINT) AS orderId, CARRIER AS carrier, STATUS AS status, WEIGHT_KG AS weightKg,
       STREET AS street, CITY AS city, POSTCODE AS postcode, op AS _op
FROM joined
QUALIFY row_number() OVER (PARTITION BY k0 ORDER BY seq DESC, "offset" DESC, "partition" DESC) = 1
"""

CAPTURED_PAYMENTS = """
SELECT DISTINCT ON (payment_id) 'oracle.APPUSER.PAYMENTS' AS topic, payment_id, invoice_id, CAST(amount AS DOUBLE) AS amount,
       CAST(installments AS BIGINT) AS installments, CAST(fx_rate AS DOUBLE) AS fx_rate, CAST(account_no AS DOUBLE) AS account_no,
       method, epoch_ms(paid_at) AS paid_at
FROM payments
"""
