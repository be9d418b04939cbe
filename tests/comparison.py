"""Results as plain sorted rows, from Spark and from SQL in DuckDB."""

import datetime

import duckdb

TABLES = ("change_records", "added_records", "doc_records", "emp_exports", "emp_replica", "departments", "sink_routes", "payments")


def normalize(value):
    """Comparable form of a collected value: rows and dicts become tuples, floats rounded."""
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(df):
    return sorted((normalize(r) for r in df.collect()), key=repr)


def sql_rows(sql, base):
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{base}/{name}.parquet'")
    return sorted((normalize(r) for r in con.sql(sql).fetchall()), key=repr)
