"""The same results stated in plain SQL over the raw tables (DuckDB dialect).

These statements restate what several jobs compute, decoding the JSON with
SQL functions instead of Spark's reader, so that tests can compare the Spark
jobs with an independent formulation.  Tables are referenced by their names
(``change_records``, ``emp_exports`` ...).
"""

from __future__ import annotations

_NUM = "('DOUBLE','BIGINT','UBIGINT','NULL')"
_TXT = "('VARCHAR','NULL')"

_NUMERIC_FIELDS = ["ID", "DEPT_ID", "SALARY", "PRICE", "STOCK", "CUSTOMER_ID", "PRODUCT_ID", "QUANTITY", "AMOUNT", "ORDER_TS"]
_TEXT_FIELDS = ["NAME", "EMAIL", "LOCATION", "SEGMENT", "CITY", "CATEGORY", "DESCRIPTION", "STATUS"]


def _image_ok(img: str) -> str:
    checks = [f"coalesce(json_type(pl, '$.{img}.{f}'), 'NULL') IN {_NUM}" for f in _NUMERIC_FIELDS]
    checks += [f"coalesce(json_type(pl, '$.{img}.{f}'), 'NULL') IN {_TXT}" for f in _TEXT_FIELDS]
    return f"(coalesce(json_type(pl, '$.{img}'), 'NULL') = 'NULL' OR (json_type(pl, '$.{img}') = 'OBJECT' AND " + " AND ".join(checks) + "))"


def decoded_changes_cte(topic_filter: str = "topic LIKE 'oracle.APPUSER.%'") -> str:
    """CTEs ``_raw``, ``_parsed`` and ``changes``: one row per distinct decodable record."""
    return f"""
_raw AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value
  FROM change_records WHERE {topic_filter} AND value IS NOT NULL
),
_parsed AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN json_extract(value::JSON, '$.payload') END AS pl
  FROM _raw
),
_ok AS (
  SELECT * FROM _parsed
  WHERE pl IS NOT NULL AND json_type(pl) = 'OBJECT'
    AND json_extract_string(pl, '$.op') IN ('r','c','u','d')
    AND {_image_ok('before')} AND {_image_ok('after')}
),
changes AS (
  SELECT topic, "partition", "offset", "timestamp",
    json_extract_string(pl, '$.source.table') AS tbl,
    json_extract_string(pl, '$.op') AS op,
    CAST(trunc(CAST(json_extract(pl, CASE WHEN json_extract_string(pl, '$.op') = 'd' THEN '$.before.ID' ELSE '$.after.ID' END) AS DOUBLE)) AS BIGINT) AS id,
    coalesce(TRY_CAST(json_extract_string(pl, '$.source.commit_scn') AS BIGINT), TRY_CAST(json_extract_string(pl, '$.source.scn') AS BIGINT)) AS seq,
    CAST(json_extract(pl, '$.ts_ms') AS BIGINT) AS ts_ms,
    CAST(json_extract(pl, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
    json_extract(pl, '$.before') AS b, json_extract(pl, '$.after') AS a
  FROM _ok
)"""


def _num(img: str, field: str, kind: str = "BIGINT") -> str:
    if kind == "BIGINT":
        return f"CAST(trunc(CAST(json_extract({img}, '$.{field}') AS DOUBLE)) AS BIGINT)"
    return f"CAST(json_extract({img}, '$.{field}') AS DOUBLE)"


def _txt(img: str, field: str) -> str:
    return f"json_extract_string({img}, '$.{field}')"


def employee_profiles_sql(cut: int | None = None) -> str:
    """Profiles from the as-of join; with ``cut`` only changes at or below that log position."""
    where = "" if cut is None else f"AND seq <= {cut}"
    return f"""
WITH {decoded_changes_cte("topic IN ('oracle.APPUSER.EMPLOYEES','oracle.APPUSER.DEPARTMENTS')")},
emp AS (
  SELECT {_num('a','DEPT_ID')} AS k, seq, 1 AS side, "offset", "partition", op,
         {_num('a','ID')} AS employeeId, {_txt('a','NAME')} AS name, {_num('a','SALARY')} AS salary,
         NULL AS dname, NULL AS dloc
  FROM changes WHERE tbl = 'EMPLOYEES' AND json_type(a) = 'OBJECT' {where}
),
dept AS (
  SELECT id AS k, seq, 0 AS side, "offset", "partition", op,
         NULL AS employeeId, NULL AS name, NULL AS salary,
         {_txt('a','NAME')} AS dname, {_txt('a','LOCATION')} AS dloc
  FROM changes WHERE tbl = 'DEPARTMENTS' AND json_type(a) = 'OBJECT' {where}
),
u AS (SELECT * FROM emp WHERE k IS NOT NULL UNION ALL BY NAME SELECT * FROM dept),
filled AS (
  SELECT *,
    last_value(CASE WHEN side = 0 THEN struct_pack(n := dname, l := dloc) END IGNORE NULLS)
      OVER (PARTITION BY k ORDER BY seq, side, "offset", "partition" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d
  FROM u
),
joined AS (
  SELECT employeeId, name, salary, d.n AS department, d.l AS location, op AS _op, seq, "offset", "partition"
  FROM filled WHERE side = 1 AND d IS NOT NULL
)
SELECT employeeId, name, salary, department, location, _op FROM (
  SELECT *, row_number() OVER (PARTITION BY employeeId ORDER BY seq DESC, "offset" DESC, "partition" DESC) AS rn FROM joined
) WHERE rn = 1
"""


EMPLOYEE_PROFILES = employee_profiles_sql()
EMPLOYEE_PROFILES_AS_OF_SEQ_1257600000 = employee_profiles_sql(1257600000)


def _ts(ms: str) -> str:
    return f"make_timestamp(CAST({ms} AS BIGINT) * 1000)"


_EMP_COLS = {"ID": "BIGINT", "NAME": "TXT", "DEPT_ID": "BIGINT", "SALARY": "BIGINT", "EMAIL": "TXT"}
_TABLE_COLS = {
    "EMPLOYEES": _EMP_COLS,
    "DEPARTMENTS": {"ID": "BIGINT", "NAME": "TXT", "LOCATION": "TXT"},
    "CUSTOMERS": {"ID": "BIGINT", "NAME": "TXT", "EMAIL": "TXT", "SEGMENT": "TXT", "CITY": "TXT"},
    "PRODUCTS": {"ID": "BIGINT", "NAME": "TXT", "CATEGORY": "TXT", "PRICE": "DOUBLE", "STOCK": "BIGINT", "DESCRIPTION": "TXT"},
    "ORDERS": {"ID": "BIGINT", "CUSTOMER_ID": "BIGINT", "PRODUCT_ID": "BIGINT", "QUANTITY": "DOUBLE", "AMOUNT": "DOUBLE", "STATUS": "TXT", "ORDER_TS": "TS"},
}


def _field(img: str, name: str, kind: str) -> str:
    if kind == "TXT":
        return _txt(img, name)
    if kind == "DOUBLE":
        return _num(img, name, "DOUBLE")
    if kind == "TS":
        return _ts(_num(img, name))
    return _num(img, name)


def _image_select(table: str, img: str = "a") -> str:
    return ", ".join(f"{_field(img, n, k)} AS {n}" for n, k in _TABLE_COLS[table].items())


def mirror_sql(table: str, max_seq: int | None = None) -> str:
    """Current rows of one table: last change per key in log order, deletes removed."""
    cut = "" if max_seq is None else f"AND seq <= {max_seq}"
    return f"""
WITH {decoded_changes_cte(f"topic = 'oracle.APPUSER.{table}'")},
last AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, "offset" DESC, "partition" DESC) AS rn
  FROM changes WHERE true {cut}
)
SELECT {_image_select(table)} FROM last WHERE rn = 1 AND op <> 'd'
"""


DIRECT_SYNC_EMPLOYEES = mirror_sql("EMPLOYEES")
DIRECT_SYNC_DEPARTMENTS = mirror_sql("DEPARTMENTS")
DIRECT_SYNC_CUSTOMERS = mirror_sql("CUSTOMERS")
DIRECT_SYNC_PRODUCTS = mirror_sql("PRODUCTS")
DIRECT_SYNC_ORDERS = mirror_sql("ORDERS")
MIRROR_AS_OF_SEQ_1257600000 = mirror_sql("EMPLOYEES", 1257600000)

DECODE_EMPLOYEE_CHANGES_KEYS = f"""
WITH {decoded_changes_cte("topic = 'oracle.APPUSER.EMPLOYEES'")}
SELECT "partition", "offset", id, op, seq, {_ts('ts_ms')} AS ts FROM changes
"""

QUARANTINE_MALFORMED_KEYS = f"""
WITH {decoded_changes_cte()}
SELECT DISTINCT r.topic, r."partition", r."offset", r.value
FROM _raw r ANTI JOIN changes c ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" = c."offset"
WHERE r.topic IN ('oracle.APPUSER.EMPLOYEES','oracle.APPUSER.DEPARTMENTS','oracle.APPUSER.CUSTOMERS','oracle.APPUSER.PRODUCTS','oracle.APPUSER.ORDERS')
"""

LATE_COMMITS = f"""
WITH {decoded_changes_cte()}
SELECT topic, "partition", "offset", id, op, {_ts('source_ts_ms')} AS source_ts, {_ts('ts_ms')} AS delivered_ts,
       ts_ms - source_ts_ms AS lag_ms
FROM changes WHERE op IN ('c','u','d') AND ts_ms - source_ts_ms > 60000
"""

CHANGE_COUNTS_BY_HOUR = f"""
WITH {decoded_changes_cte()}
SELECT 'APPUSER.' || tbl AS source_table, op, make_timestamp((source_ts_ms // 3600000) * 3600000 * 1000) AS hour, count(*) AS changes
FROM changes GROUP BY ALL
"""

HOT_KEYS_TOP = f"""
WITH {decoded_changes_cte()},
c AS (SELECT 'APPUSER.' || tbl AS source_table, id, count(*) AS records FROM changes GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY records DESC, source_table, id) AS INTEGER) AS rank, source_table, id, records
FROM c ORDER BY records DESC, source_table, id LIMIT 10
"""

LATEST_CHANGE_PER_ROW = f"""
WITH {decoded_changes_cte()},
l AS (SELECT *, row_number() OVER (PARTITION BY tbl, id ORDER BY seq DESC, "offset" DESC, "partition" DESC) AS rn FROM changes)
SELECT 'APPUSER.' || tbl AS source_table, id, op, seq FROM l WHERE rn = 1
"""

SNAPSHOT_POSITIONS = f"""
WITH {decoded_changes_cte()},
s AS (SELECT tbl, count(DISTINCT id) AS snapshot_rows,
             max(TRY_CAST(json_extract_string(r.pl, '$.source.scn') AS BIGINT)) AS snapshot_seq
      FROM changes c JOIN _ok r USING (topic, "partition", "offset") WHERE op = 'r' GROUP BY tbl)
SELECT 'APPUSER.' || s.tbl AS source_table, snapshot_rows, snapshot_seq,
  (SELECT count(*) FROM changes c WHERE c.tbl = s.tbl AND op IN ('c','u','d') AND seq > snapshot_seq) AS log_changes,
  (SELECT count(*) FROM changes c WHERE c.tbl = s.tbl AND op IN ('c','u','d') AND seq <= snapshot_seq) AS early_changes
FROM s
"""

INCLUDE_TABLES = f"""
WITH {decoded_changes_cte()}
SELECT c.topic, c."partition", c."offset", json_extract_string(r.pl, '$.source.schema') || '.' || c.tbl AS source_table
FROM changes c JOIN _ok r USING (topic, "partition", "offset")
WHERE json_extract_string(r.pl, '$.source.schema') || '.' || c.tbl IN ('APPUSER.EMPLOYEES', 'APPUSER.DEPARTMENTS')
"""

DEPARTMENT_STORE = f"""
WITH {decoded_changes_cte("topic = 'oracle.APPUSER.DEPARTMENTS'")},
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, "offset" DESC, "partition" DESC) AS rn
      FROM changes WHERE json_type(a) = 'OBJECT')
SELECT id AS ID, {_txt('a', 'NAME')} AS NAME, {_txt('a', 'LOCATION')} AS LOCATION, seq FROM l WHERE rn = 1
"""

EMPLOYEE_JOIN_INPUT = f"""
WITH {decoded_changes_cte("topic = 'oracle.APPUSER.EMPLOYEES'")}
SELECT "partition", "offset", seq, {_num('a', 'DEPT_ID')} AS join_key, {_num('a', 'ID')} AS ID,
       {_txt('a', 'NAME')} AS NAME, {_num('a', 'SALARY')} AS SALARY, op AS _op
FROM changes WHERE json_type(a) = 'OBJECT' AND {_num('a', 'DEPT_ID')} IS NOT NULL
"""

ORDER_STATUS_TRANSITIONS = f"""
WITH {decoded_changes_cte("topic = 'oracle.APPUSER.ORDERS'")},
u AS (SELECT DISTINCT ON (id, seq, op) * FROM changes
      WHERE op = 'u' AND json_type(b) = 'OBJECT' AND json_type(a) = 'OBJECT')
SELECT {_txt('b', 'STATUS')} AS from_status, {_txt('a', 'STATUS')} AS to_status, count(*) AS changes
FROM u WHERE {_txt('b', 'STATUS')} IS DISTINCT FROM {_txt('a', 'STATUS')} GROUP BY ALL
"""

PARTITION_OFFSETS_SUMMARY = """
WITH r AS (SELECT DISTINCT * FROM (SELECT * FROM change_records UNION ALL SELECT * FROM doc_records))
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       min("offset") AS min_offset, max("offset") AS max_offset, max("offset") + 1 AS next_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM r GROUP BY ALL
"""

COMPACT_TOPIC = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
           FROM change_records WHERE key IS NOT NULL)
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM l WHERE rn = 1 AND value IS NOT NULL
"""

DUPLICATE_DELIVERIES = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM change_records WHERE value IS NOT NULL)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM r GROUP BY topic, "partition", key, value HAVING count(*) >= 2
"""

UNROUTED_TOPICS = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM (SELECT * FROM change_records UNION ALL SELECT * FROM doc_records))
SELECT topic, count(*) AS records, count(value) AS with_value FROM r
WHERE topic NOT IN (SELECT topic FROM sink_routes) GROUP BY topic
"""

TOPIC_PATTERN_SCAN = """
SELECT DISTINCT * FROM (SELECT * FROM change_records UNION ALL SELECT * FROM doc_records)
WHERE regexp_full_match(topic, '^oracle\\.APPUSER\\..*$')
"""

_EXPORTS = """
ex AS (SELECT DISTINCT * FROM emp_exports),
o AS (SELECT * FROM ex WHERE export_id = 1),
n AS (SELECT * FROM ex WHERE export_id = 2)"""

SNAPSHOT_DIFF_EXPORTS = f"""
WITH {_EXPORTS}
SELECT coalesce(o.emp_id, n.emp_id) AS emp_id,
  CASE WHEN o.emp_id IS NULL THEN 'c' WHEN n.emp_id IS NULL THEN 'd' ELSE 'u' END AS op,
  CASE WHEN o.emp_id IS NOT NULL THEN struct_pack(name := o.name, dept_id := o.dept_id, salary := o.salary, email := o.email) END AS before,
  CASE WHEN n.emp_id IS NOT NULL THEN struct_pack(name := n.name, dept_id := n.dept_id, salary := n.salary, email := n.email) END AS after
FROM o FULL OUTER JOIN n ON o.emp_id = n.emp_id
WHERE o.emp_id IS NULL OR n.emp_id IS NULL
   OR o.name IS DISTINCT FROM n.name OR o.dept_id IS DISTINCT FROM n.dept_id
   OR o.salary IS DISTINCT FROM n.salary OR o.email IS DISTINCT FROM n.email
"""

RECONCILE_REPLICA = f"""
WITH {_EXPORTS},
j AS (SELECT coalesce(n.emp_id, r.emp_id) AS emp_id, n.emp_id AS s_id, r.emp_id AS r_id,
        list_filter([CASE WHEN n.dept_id IS DISTINCT FROM r.dept_id THEN 'dept_id' END,
                     CASE WHEN n.email IS DISTINCT FROM r.email THEN 'email' END,
                     CASE WHEN n.name IS DISTINCT FROM r.name THEN 'name' END,
                     CASE WHEN n.salary IS DISTINCT FROM r.salary THEN 'salary' END], lambda x: x IS NOT NULL) AS d
      FROM n FULL OUTER JOIN emp_replica r ON n.emp_id = r.emp_id)
SELECT emp_id,
  CASE WHEN r_id IS NULL THEN 'missing' WHEN s_id IS NULL THEN 'extra' ELSE 'different' END AS status,
  CASE WHEN r_id IS NULL OR s_id IS NULL THEN []::VARCHAR[] ELSE d END AS diff_columns
FROM j WHERE r_id IS NULL OR s_id IS NULL OR len(d) > 0
"""

EXPORT_PROFILES = f"""
WITH {_EXPORTS}
SELECT n.emp_id AS employeeId, n.name, n.salary, d.name AS department, d.location
FROM n JOIN departments d ON n.dept_id = d.dept_id
"""

REPLICA_SCAN = "SELECT emp_id, name, dept_id, salary, email FROM emp_replica"

SHIPMENTS_SYNC = """
WITH r AS (SELECT DISTINCT "partition", "offset", value FROM doc_records
           WHERE topic = 'enriched.shipments' AND value IS NOT NULL AND json_valid(value)
             AND json_type(value::JSON) = 'OBJECT' AND json_type(value::JSON, '$.shipmentId') IN ('BIGINT', 'UBIGINT')),
l AS (SELECT *, row_number() OVER (PARTITION BY CAST(json_extract(value::JSON, '$.shipmentId') AS BIGINT)
                                   ORDER BY "partition" DESC, "offset" DESC) AS rn FROM r)
SELECT CAST(json_extract(value::JSON, '$.shipmentId') AS BIGINT) AS shipmentId,
       TRY_CAST(json_extract(value::JSON, '$.orderId') AS BIGINT) AS orderId,
       json_extract_string(value::JSON, '$.status') AS status,
       json_extract_string(value::JSON, '$.carrier') AS carrier,
       json_extract_string(value::JSON, '$.city') AS city,
       json_extract_string(value::JSON, '$.postcode') AS postcode,
       TRY_CAST(json_extract(value::JSON, '$.weightKg') AS DOUBLE) AS weightKg,
       make_timestamp(TRY_CAST(json_extract(value::JSON, '$.updatedAt') AS BIGINT) * 1000) AS updatedAt,
       json_extract_string(value::JSON, '$.note') AS note
FROM l WHERE rn = 1
"""

ENRICHED_ORDERS_ASOF = f"""
WITH {decoded_changes_cte("topic IN ('oracle.APPUSER.ORDERS','oracle.APPUSER.CUSTOMERS','oracle.APPUSER.PRODUCTS')")},
ord AS (SELECT * FROM changes WHERE tbl = 'ORDERS' AND json_type(a) = 'OBJECT'),
cust AS (SELECT id, seq, "offset", "partition", {_txt('a', 'NAME')} AS cname, {_txt('a', 'SEGMENT')} AS segment
         FROM changes WHERE tbl = 'CUSTOMERS' AND json_type(a) = 'OBJECT'),
prod AS (SELECT id, seq, "offset", "partition", {_txt('a', 'NAME')} AS pname, {_num('a', 'PRICE', 'DOUBLE')} AS price
         FROM changes WHERE tbl = 'PRODUCTS' AND json_type(a) = 'OBJECT'),
oc AS (
  SELECT o.*, c.id AS customerId, c.cname, c.segment,
         row_number() OVER (PARTITION BY o.topic, o."partition", o."offset" ORDER BY c.seq DESC, c."offset" DESC, c."partition" DESC) AS rn
  FROM ord o JOIN cust c ON c.id = {_num('o.a', 'CUSTOMER_ID')} AND c.seq <= o.seq
),
ocp AS (
  SELECT oc.*, p.id AS productId, p.pname, p.price,
         row_number() OVER (PARTITION BY oc.topic, oc."partition", oc."offset" ORDER BY p.seq DESC, p."offset" DESC, p."partition" DESC) AS rn2
  FROM (SELECT * FROM oc WHERE rn = 1) oc JOIN prod p ON p.id = {_num('oc.a', 'PRODUCT_ID')} AND p.seq <= oc.seq
),
j AS (SELECT *, row_number() OVER (PARTITION BY {_num('a', 'ID')} ORDER BY seq DESC, "offset" DESC, "partition" DESC) AS rn3
      FROM ocp WHERE rn2 = 1)
SELECT {_num('a', 'ID')} AS orderId, {_txt('a', 'STATUS')} AS status, {_num('a', 'QUANTITY', 'DOUBLE')} AS quantity,
       {_num('a', 'AMOUNT', 'DOUBLE')} AS amount, {_ts(_num('a', 'ORDER_TS'))} AS orderTs,
       customerId, cname AS customerName, segment, productId, pname AS product, price, op AS _op
FROM j WHERE rn3 = 1
"""

ORDER_DOCUMENTS_WITH_DELETES = f"""
WITH e AS ({ENRICHED_ORDERS_ASOF}),
{decoded_changes_cte("topic = 'oracle.APPUSER.ORDERS'")},
l AS (SELECT id, op, row_number() OVER (PARTITION BY id ORDER BY seq DESC, "offset" DESC, "partition" DESC) AS rn FROM changes)
SELECT e.* FROM e WHERE orderId NOT IN (SELECT id FROM l WHERE rn = 1 AND op = 'd')
"""

CHANGE_COUNTS_BY_HOUR_UNQUALIFIED = f"""
WITH {decoded_changes_cte()}
SELECT tbl AS source_table, op, make_timestamp((source_ts_ms // 3600000) * 3600000 * 1000) AS hour, count(*) AS changes
FROM changes GROUP BY ALL
"""

_EMP_DEPT = "topic IN ('oracle.APPUSER.EMPLOYEES','oracle.APPUSER.DEPARTMENTS')"

EMPLOYEE_PROFILES_STATIC = f"""
WITH {decoded_changes_cte("topic = 'oracle.APPUSER.EMPLOYEES'")},
j AS (
  SELECT {_num('a', 'ID')} AS employeeId, {_txt('a', 'NAME')} AS name, {_num('a', 'SALARY')} AS salary,
         d.name AS department, d.location, op AS _op, seq, "offset", "partition"
  FROM changes c JOIN departments d ON d.dept_id = {_num('c.a', 'DEPT_ID')}
  WHERE json_type(a) = 'OBJECT'
)
SELECT employeeId, name, salary, department, location, _op FROM (
  SELECT *, row_number() OVER (PARTITION BY employeeId ORDER BY seq DESC, "offset" DESC, "partition" DESC) AS rn FROM j
) WHERE rn = 1
"""

UNMATCHED_EMPLOYEE_CHANGES = f"""
WITH {decoded_changes_cte(_EMP_DEPT)},
emp AS (SELECT * FROM changes WHERE tbl = 'EMPLOYEES' AND json_type(a) = 'OBJECT'),
dept AS (SELECT id, seq FROM changes WHERE tbl = 'DEPARTMENTS' AND json_type(a) = 'OBJECT')
SELECT "partition", "offset", {_num('a', 'ID')} AS ID, {_num('a', 'DEPT_ID')} AS DEPT_ID, seq,
       CASE WHEN {_num('a', 'DEPT_ID')} IS NULL THEN 'null_dept' ELSE 'no_department' END AS reason
FROM emp e
WHERE {_num('a', 'DEPT_ID')} IS NULL
   OR NOT EXISTS (SELECT 1 FROM dept d WHERE d.id = {_num('e.a', 'DEPT_ID')} AND d.seq <= e.seq)
"""

EMPLOYEE_HISTORY = f"""
WITH {decoded_changes_cte("topic = 'oracle.APPUSER.EMPLOYEES'")},
ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, seq ORDER BY "offset" DESC, "partition" DESC) AS rn FROM changes) WHERE rn = 1),
h AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY seq, "offset", "partition") AS INTEGER) AS version,
         lead(seq) OVER (PARTITION BY id ORDER BY seq, "offset", "partition") AS valid_to_seq
  FROM ev
)
SELECT id AS ID, version, op, {_txt('a', 'NAME')} AS NAME, {_num('a', 'DEPT_ID')} AS DEPT_ID, {_num('a', 'SALARY')} AS SALARY,
       {_txt('a', 'EMAIL')} AS EMAIL, seq AS valid_from_seq, valid_to_seq, {_ts('source_ts_ms')} AS valid_from,
       valid_to_seq IS NULL AS current
FROM h WHERE json_type(a) = 'OBJECT'
"""

ORDER_STATUS_TIMES = f"""
WITH {decoded_changes_cte("topic = 'oracle.APPUSER.ORDERS'")},
firsts AS (
  SELECT id,
    {", ".join(f"arg_min(source_ts_ms, (seq, \"offset\", \"partition\")) FILTER (WHERE {_txt('a', 'STATUS')} = '{st}') AS {st.lower()}_ms" for st in ["NEW", "PAID", "PACKED", "SHIPPED", "DELIVERED", "CANCELLED"])},
    arg_max(op, (seq, "offset", "partition")) AS last_op
  FROM changes GROUP BY id
)
SELECT id AS ID, {", ".join(f"{_ts(st.lower() + '_ms')} AS {st.lower()}_ts" for st in ["NEW", "PAID", "PACKED", "SHIPPED", "DELIVERED", "CANCELLED"])},
       last_op = 'd' AS deleted
FROM firsts
"""

PRODUCT_PRICE_HISTORY = f"""
WITH {decoded_changes_cte("topic = 'oracle.APPUSER.PRODUCTS'")},
ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, seq ORDER BY "offset" DESC, "partition" DESC) AS rn FROM changes) WHERE rn = 1),
p AS (
  SELECT id, seq, source_ts_ms, {_num('a', 'PRICE', 'DOUBLE')} AS price,
         lag({_num('a', 'PRICE', 'DOUBLE')}) OVER (PARTITION BY id ORDER BY seq, "offset", "partition") AS previous_price,
         row_number() OVER (PARTITION BY id ORDER BY seq, "offset", "partition") AS n
  FROM ev WHERE json_type(a) = 'OBJECT'
)
SELECT id AS ID, seq, {_ts('source_ts_ms')} AS ts, price, previous_price FROM p
WHERE n = 1 OR price IS DISTINCT FROM previous_price
"""

ORDER_DOCUMENTS_CURRENT = f"""
WITH o AS ({mirror_sql("ORDERS")}), c AS ({mirror_sql("CUSTOMERS")}), p AS ({mirror_sql("PRODUCTS")})
SELECT o.ID AS orderId, o.STATUS AS status, o.QUANTITY AS quantity, o.AMOUNT AS amount, o.ORDER_TS AS orderTs,
       c.ID AS customerId, c.NAME AS customerName, c.SEGMENT AS segment, p.ID AS productId, p.NAME AS product, p.PRICE AS price
FROM o LEFT JOIN c ON c.ID = o.CUSTOMER_ID LEFT JOIN p ON p.ID = o.PRODUCT_ID
"""

NET_CHANGES_BETWEEN_578000000_1257600000 = f"""
WITH lo AS ({mirror_sql("EMPLOYEES", 578000000)}), hi AS ({mirror_sql("EMPLOYEES", 1257600000)})
SELECT coalesce(lo.ID, hi.ID) AS ID,
  CASE WHEN lo.ID IS NULL THEN 'c' WHEN hi.ID IS NULL THEN 'd' ELSE 'u' END AS op,
  CASE WHEN hi.ID IS NOT NULL THEN struct_pack(ID := hi.ID, NAME := hi.NAME, DEPT_ID := hi.DEPT_ID, SALARY := hi.SALARY, EMAIL := hi.EMAIL) END AS after
FROM lo FULL OUTER JOIN hi ON lo.ID = hi.ID
WHERE lo.ID IS NULL OR hi.ID IS NULL OR lo.NAME IS DISTINCT FROM hi.NAME OR lo.DEPT_ID IS DISTINCT FROM hi.DEPT_ID
   OR lo.SALARY IS DISTINCT FROM hi.SALARY OR lo.EMAIL IS DISTINCT FROM hi.EMAIL
"""

MIRROR_DAILY_MERGES_MARCH_2_TO_8 = f"""
WITH {decoded_changes_cte("topic = 'oracle.APPUSER.EMPLOYEES'")},
tagged AS (SELECT *, greatest(CAST(make_timestamp(ts_ms * 1000) AS DATE), DATE '2026-03-02') AS rec_day FROM changes),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-02', DATE '2026-03-09', INTERVAL 1 DAY) t(d)),
l AS (
  SELECT day, t.*, row_number() OVER (PARTITION BY day, id ORDER BY seq DESC, "offset" DESC, "partition" DESC) AS rn
  FROM days JOIN tagged t ON t.rec_day <= days.day
)
SELECT day, {_image_select("EMPLOYEES")} FROM l WHERE rn = 1 AND op <> 'd'
"""

STALE_PROFILES = f"""
WITH {decoded_changes_cte(_EMP_DEPT)},
emp AS (
  SELECT {_num('a','DEPT_ID')} AS k, seq, 1 AS side, "offset", "partition",
         {_num('a','ID')} AS employeeId, NULL AS dname, NULL AS dloc
  FROM changes WHERE tbl = 'EMPLOYEES' AND json_type(a) = 'OBJECT'
),
dept AS (
  SELECT id AS k, seq, 0 AS side, "offset", "partition", NULL AS employeeId,
         {_txt('a','NAME')} AS dname, {_txt('a','LOCATION')} AS dloc
  FROM changes WHERE tbl = 'DEPARTMENTS' AND json_type(a) = 'OBJECT'
),
filled AS (
  SELECT *, last_value(CASE WHEN side = 0 THEN struct_pack(n := dname, l := dloc) END IGNORE NULLS)
      OVER (PARTITION BY k ORDER BY seq, side, "offset", "partition" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d
  FROM (SELECT * FROM emp WHERE k IS NOT NULL UNION ALL BY NAME SELECT * FROM dept)
),
prof AS (
  SELECT * FROM (
    SELECT employeeId, k AS dept_id, d.n AS department, d.l AS location,
           row_number() OVER (PARTITION BY employeeId ORDER BY seq DESC, "offset" DESC, "partition" DESC) AS rn
    FROM filled WHERE side = 1 AND d IS NOT NULL) WHERE rn = 1
),
cur AS (
  SELECT * FROM (SELECT id, {_txt('a','NAME')} AS cn, {_txt('a','LOCATION')} AS cl,
                        row_number() OVER (PARTITION BY id ORDER BY seq DESC, "offset" DESC, "partition" DESC) AS rn
                 FROM changes WHERE tbl = 'DEPARTMENTS' AND json_type(a) = 'OBJECT') WHERE rn = 1
)
SELECT employeeId, dept_id, department, location, cn AS current_department, cl AS current_location
FROM prof JOIN cur ON cur.id = prof.dept_id
WHERE department IS DISTINCT FROM cn OR location IS DISTINCT FROM cl
"""

TOMBSTONE_AUDIT = f"""
WITH {decoded_changes_cte()},
t AS (
  SELECT DISTINCT topic, "partition", "offset",
         CASE WHEN json_valid(key) AND json_type(key::JSON, '$.payload.ID') IN ('DOUBLE','BIGINT','UBIGINT')
              THEN CAST(trunc(CAST(json_extract(key::JSON, '$.payload.ID') AS DOUBLE)) AS BIGINT) END AS tid
  FROM change_records WHERE value IS NULL AND topic LIKE 'oracle.APPUSER.%'
),
tomb AS (SELECT * FROM t WHERE tid IS NOT NULL),
dels AS (SELECT topic, "partition", "offset", id FROM changes WHERE op = 'd'),
topics AS (SELECT unnest(['oracle.APPUSER.EMPLOYEES','oracle.APPUSER.DEPARTMENTS','oracle.APPUSER.CUSTOMERS','oracle.APPUSER.PRODUCTS','oracle.APPUSER.ORDERS']) AS topic)
SELECT topic,
  (SELECT count(*) FROM dels d WHERE d.topic = topics.topic) AS deletes,
  (SELECT count(*) FROM tomb x WHERE x.topic = topics.topic) AS tombstones,
  (SELECT count(*) FROM dels d WHERE d.topic = topics.topic AND NOT EXISTS (
      SELECT 1 FROM tomb x WHERE x.topic = d.topic AND x."partition" = d."partition" AND x.tid = d.id AND x."offset" > d."offset")) AS orphan_deletes,
  (SELECT count(*) FROM tomb x WHERE x.topic = topics.topic AND NOT EXISTS (
      SELECT 1 FROM dels d WHERE x.topic = d.topic AND x."partition" = d."partition" AND x.tid = d.id AND x."offset" > d."offset")) AS orphan_tombstones
FROM topics
"""

DECODE_SHIPMENT_DOCUMENTS = """
SELECT DISTINCT "partition", "offset",
       CAST(json_extract(value::JSON, '$.shipmentId') AS BIGINT) AS shipmentId,
       TRY_CAST(json_extract(value::JSON, '$.orderId') AS BIGINT) AS orderId,
       json_extract_string(value::JSON, '$.status') AS status,
       json_extract_string(value::JSON, '$.carrier') AS carrier,
       json_extract_string(value::JSON, '$.city') AS city,
       json_extract_string(value::JSON, '$.postcode') AS postcode,
       TRY_CAST(json_extract(value::JSON, '$.weightKg') AS DOUBLE) AS weightKg,
       make_timestamp(TRY_CAST(json_extract(value::JSON, '$.updatedAt') AS BIGINT) * 1000) AS updatedAt,
       json_extract_string(value::JSON, '$.note') AS note
FROM doc_records
WHERE topic = 'enriched.shipments' AND value IS NOT NULL AND json_valid(value)
  AND json_type(value::JSON) = 'OBJECT' AND json_type(value::JSON, '$.shipmentId') IN ('BIGINT', 'UBIGINT')
"""

SNAPSHOT_LOAD_EXPORT = """
SELECT DISTINCT 'APPUSER.EMPLOYEES' AS source_table, emp_id, 'r' AS op, CAST(0 AS BIGINT) AS seq,
       struct_pack(name := name, dept_id := dept_id, salary := salary, email := email) AS after
FROM emp_exports WHERE export_id = 1
"""

SNAPSHOT_THEN_LOG = f"""
WITH {decoded_changes_cte()},
cut AS (SELECT c.tbl, max(TRY_CAST(json_extract_string(r.pl, '$.source.scn') AS BIGINT)) AS snap
        FROM changes c JOIN _ok r USING (topic, "partition", "offset") WHERE op = 'r' GROUP BY c.tbl)
SELECT topic, "partition", "offset", 'APPUSER.' || c.tbl AS source_table, id, op, seq
FROM changes c LEFT JOIN cut USING (tbl)
WHERE op = 'r' OR (op IN ('c','u','d') AND seq > snap)
"""

ROUTE_TO_TOPICS = f"""
WITH {decoded_changes_cte()}
SELECT c.topic, c."partition", c."offset", 'oracle.' || json_extract_string(r.pl, '$.source.schema') || '.' || c.tbl AS routed_topic
FROM changes c JOIN _ok r USING (topic, "partition", "offset")
"""

TOPIC_SCAN_FROM_OFFSETS = """
SELECT DISTINCT * FROM change_records
WHERE topic IN ('oracle.APPUSER.EMPLOYEES', 'oracle.APPUSER.DEPARTMENTS')
  AND NOT (topic = 'oracle.APPUSER.EMPLOYEES' AND "partition" = 0 AND "offset" < 100)
  AND NOT (topic = 'oracle.APPUSER.EMPLOYEES' AND "partition" = 1 AND "offset" < 50)
  AND NOT (topic = 'oracle.APPUSER.DEPARTMENTS' AND "partition" = 0 AND "offset" < 5)
"""

EMPLOYEE_PROFILES_WITH_DELETES = f"""
WITH {decoded_changes_cte(_EMP_DEPT)},
emp AS (
  SELECT {_num('a','DEPT_ID')} AS k, seq, 1 AS side, "offset", "partition", op,
         {_num('a','ID')} AS employeeId, {_txt('a','NAME')} AS name, {_num('a','SALARY')} AS salary,
         NULL AS dname, NULL AS dloc
  FROM changes WHERE tbl = 'EMPLOYEES' AND json_type(a) = 'OBJECT'
),
dept AS (
  SELECT id AS k, seq, 0 AS side, "offset", "partition", op, NULL AS employeeId, NULL AS name, NULL AS salary,
         {_txt('a','NAME')} AS dname, {_txt('a','LOCATION')} AS dloc
  FROM changes WHERE tbl = 'DEPARTMENTS' AND json_type(a) = 'OBJECT'
),
filled AS (
  SELECT *, last_value(CASE WHEN side = 0 THEN struct_pack(n := dname, l := dloc) END IGNORE NULLS)
      OVER (PARTITION BY k ORDER BY seq, side, "offset", "partition" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d
  FROM (SELECT * FROM emp WHERE k IS NOT NULL UNION ALL BY NAME SELECT * FROM dept)
),
events AS (
  SELECT employeeId, name, salary, d.n AS department, d.l AS location, op AS _op, seq, "offset", "partition"
  FROM filled WHERE side = 1 AND d IS NOT NULL
  UNION ALL
  SELECT id, NULL, NULL, NULL, NULL, 'd', seq, "offset", "partition" FROM changes WHERE tbl = 'EMPLOYEES' AND op = 'd'
)
SELECT employeeId, name, salary, department, location, _op FROM (
  SELECT *, row_number() OVER (PARTITION BY employeeId ORDER BY seq DESC, "offset" DESC, "partition" DESC) AS rn FROM events
) WHERE rn = 1 AND _op <> 'd'
"""

SHIPMENTS_WITH_ORDERS = f"""
WITH {decoded_changes_cte("topic = 'oracle.APPUSER.ORDERS'")},
ship AS ({DECODE_SHIPMENT_DOCUMENTS.replace('SELECT DISTINCT "partition", "offset",', 'SELECT DISTINCT "partition", "offset", "timestamp",', 1)}),
ord AS (SELECT id, "timestamp", "offset", "partition", {_txt('a', 'STATUS')} AS orderStatus, {_num('a', 'CUSTOMER_ID')} AS customerId,
               {_num('a', 'PRODUCT_ID')} AS productId, {_num('a', 'AMOUNT', 'DOUBLE')} AS amount
        FROM changes WHERE json_type(a) = 'OBJECT'),
j AS (
  SELECT s.*, o.orderStatus, o.customerId, o.productId, o.amount,
         row_number() OVER (PARTITION BY s."partition", s."offset" ORDER BY o."timestamp" DESC, o."offset" DESC, o."partition" DESC) AS rn
  FROM ship s JOIN ord o ON o.id = s.orderId AND o."timestamp" <= s."timestamp"
),
l AS (SELECT *, row_number() OVER (PARTITION BY shipmentId ORDER BY updatedAt DESC NULLS LAST, "offset" DESC, "partition" DESC) AS rn2
      FROM j WHERE rn = 1)
SELECT shipmentId, orderId, status, carrier, city, updatedAt, orderStatus, customerId, productId, amount FROM l WHERE rn2 = 1
"""

APPLY_EXPORT_CHANGES_TO_REPLICA = f"""
WITH d AS ({SNAPSHOT_DIFF_EXPORTS}),
merged AS (
  SELECT r.emp_id, r.name, r.dept_id, r.salary, r.email FROM emp_replica r WHERE r.emp_id NOT IN (SELECT emp_id FROM d)
  UNION ALL
  SELECT emp_id, after.name, after.dept_id, after.salary, after.email FROM d WHERE op IN ('c', 'u')
)
SELECT '{{"ID": ' || CAST(emp_id AS VARCHAR) || '}}' AS doc_id, emp_id, name, dept_id, salary, email FROM merged
"""

DOCUMENT_IDS = f"""
WITH {decoded_changes_cte("topic IN ('oracle.APPUSER.EMPLOYEES', 'oracle.APPUSER.PRODUCTS')")},
k AS (SELECT DISTINCT c.topic, c."partition", c."offset", r.key FROM changes c JOIN _raw r USING (topic, "partition", "offset")),
mirror AS (
  SELECT s.collection, CAST(trunc(CAST(json_extract(k.key::JSON, '$.payload.' || s.id_fields[1]) AS DOUBLE)) AS BIGINT) AS doc_key, k."offset"
  FROM k JOIN sink_routes s ON s.topic = k.topic AND s.write_mode = 'mirror'
  WHERE json_valid(k.key)
),
docs AS (
  SELECT DISTINCT d.topic, d."partition", d."offset", d.value, s.collection, s.id_fields[1] AS f
  FROM doc_records d JOIN sink_routes s ON s.topic = d.topic AND s.write_mode = 'business_key'
  WHERE d.value IS NOT NULL AND json_valid(d.value) AND json_type(d.value::JSON) = 'OBJECT'
),
bk AS (
  SELECT collection, CAST(json_extract(value::JSON, '$.' || f) AS BIGINT) AS doc_key, "offset" FROM docs
  WHERE json_type(value::JSON, '$.' || f) IN ('BIGINT', 'UBIGINT')
)
SELECT collection, doc_key, count(*) AS records, max("offset") AS last_offset
FROM (SELECT * FROM mirror WHERE doc_key IS NOT NULL UNION ALL SELECT * FROM bk) GROUP BY collection, doc_key
"""
