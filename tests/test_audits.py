"""Audits whose results are approximate or structural, checked against exact counts."""

import json
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from changeloom.functions.envelope import EMPLOYEES
from changeloom.plans import changes, lenient, orders
from changeloom.plans import sql_equivalents as S
from changeloom.sources.topics import read_records


@pytest.fixture(scope="module")
def con(data_dir):
    c = duckdb.connect()
    c.sql(f"CREATE VIEW change_records AS SELECT * FROM '{data_dir}/change_records.parquet'")
    return c


def _changes_sql(body):
    return f"WITH {S.decoded_changes_cte()} {body}"


def test_approx_changed_keys_within_five_percent(spark, data_dir, con):
    exact = dict(con.sql(_changes_sql("SELECT 'APPUSER.' || tbl, count(DISTINCT id) FROM changes GROUP BY 1")).fetchall())
    events = dict(con.sql(_changes_sql("SELECT 'APPUSER.' || tbl, count(*) FROM changes GROUP BY 1")).fetchall())
    got = {r["source_table"]: r for r in changes.approx_changed_keys(read_records(spark, data_dir)).collect()}
    assert set(got) == set(exact)
    for t, n in exact.items():
        assert got[t]["events"] == events[t]
        assert abs(got[t]["keys"] - n) <= 0.05 * n


def test_approx_daily_customers_within_five_percent(spark, data_dir, con):
    exact = dict(
        con.sql(
            _changes_sql(
                "SELECT CAST(make_timestamp(source_ts_ms * 1000) AS DATE), count(DISTINCT CAST(json_extract(a, '$.CUSTOMER_ID') AS DOUBLE)) "
                "FROM changes WHERE tbl = 'ORDERS' AND op IN ('c','u') AND json_extract(a, '$.CUSTOMER_ID') IS NOT NULL "
                "AND json_type(a, '$.CUSTOMER_ID') <> 'NULL' GROUP BY 1"
            )
        ).fetchall()
    )
    got = {r["day"]: r["customers"] for r in orders.approx_daily_ordering_customers(read_records(spark, data_dir)).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_lag_percentiles_are_lags_of_the_right_rank(spark, data_dir, con):
    lags = {}
    for topic, lag in con.sql(
        _changes_sql("SELECT topic, epoch_ms(\"timestamp\") - source_ts_ms FROM changes WHERE op IN ('c','u','d')")
    ).fetchall():
        lags.setdefault(topic, []).append(float(lag))
    for r in changes.capture_lag_percentiles(read_records(spark, data_dir)).collect():
        vals = sorted(lags[r["topic"]])
        n = len(vals)
        assert r["events"] == n and r["max_ms"] == vals[-1]
        for p, got in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"]), (0.99, r["p99_ms"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_heavy_keys_hold_every_key_above_the_share(spark, data_dir, con):
    body = """
    , t AS (SELECT DISTINCT topic, "partition", "offset", key FROM change_records
            WHERE value IS NULL AND topic LIKE 'oracle.APPUSER.%'),
    k AS (SELECT topic, key FROM t UNION ALL SELECT c.topic, r.key FROM changes c JOIN _raw r USING (topic, "partition", "offset")),
    ids AS (SELECT topic, CAST(trunc(CAST(json_extract(key::JSON, '$.payload.ID') AS DOUBLE)) AS BIGINT) AS id FROM k WHERE json_valid(key))
    SELECT topic, id, count(*) AS n, sum(count(*)) OVER (PARTITION BY topic) AS total FROM ids GROUP BY topic, id
    """
    exact = {(t, i): (n, total) for t, i, n, total in con.sql(_changes_sql(body)).fetchall() if i is not None}
    got = {(r["topic"], r["id"]): r["records"] for r in changes.heavy_keys(read_records(spark, data_dir)).collect()}
    for key, (n, total) in exact.items():
        if n >= 0.01 * total:
            assert key in got
        if n < 0.005 * total:
            assert key not in got
    for key, n in got.items():
        assert n <= exact[key][0]


def test_schema_history_sees_the_email_column_arrive(spark, data_dir):
    rows = changes.schema_history(read_records(spark, data_dir)).where(F.col("topic") == EMPLOYEES.topic).orderBy("version").collect()
    assert [r["version"] for r in rows] == [1, 2]
    assert rows[0]["added"] == [] and rows[1]["added"] == ["EMAIL:string"] and rows[1]["dropped"] == []
    assert rows[0]["first_seq"] <= rows[1]["first_seq"]


def test_lenient_coercions_on_made_up_images(spark):
    # Images made up for this test: nulls, missing fields, numbers in text fields, huge ids.
    def env(after):
        return json.dumps({"payload": {"op": "u", "after": after, "source": {"scn": "5"}}})

    values = [
        env({"ID": 3.9, "NAME": None, "DEPT_ID": None, "SALARY": 12.7}),
        env({"ID": -3.9, "NAME": 7, "EMAIL": {"x": 1}, "DEPT_ID": 5e12}),
        env({"ID": "x-17", "NAME": "Zoë", "SALARY": None}),
    ]
    rows = [(EMPLOYEES.topic, 0, i, None, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key string, value string")
    got = {r["offset"]: r for r in lenient.lenient_employee_fields(df).collect()}
    assert (got[0]["id_key"], got[0]["dept_key"], got[0]["name_text"], got[0]["email_text"], got[0]["salary_long"]) == ("3", "0", "null", "", 12)
    assert (got[1]["id_key"], got[1]["dept_key"], got[1]["name_text"], got[1]["email_text"], got[1]["salary_long"]) == ("-3", "2147483647", "7", "", 0)
    assert (got[2]["id_key"], got[2]["name_text"], got[2]["salary_long"]) == ("0", "Zoë", 0)


def test_decode_all_changes_images_match_sql(spark, data_dir, con):
    want = {
        (t, p, o): (i, op, seq, json.loads(b) if b else None, json.loads(a) if a else None)
        for t, p, o, i, op, seq, b, a in con.sql(_changes_sql('SELECT topic, "partition", "offset", id, op, seq, b, a FROM changes')).fetchall()
    }
    got = {}
    for r in changes.decode_all_changes(read_records(spark, data_dir)).collect():
        got[(r["topic"], r["partition"], r["offset"])] = (
            r["id"], r["op"], r["seq"], json.loads(r["before"]) if r["before"] else None, json.loads(r["after"]) if r["after"] else None
        )
    assert got == want
