"""Operators against brute-force versions on small made-up inputs with a hot key."""

import random

from pyspark.sql import functions as F

from changeloom.operators.asof import lookup_join_asof
from changeloom.operators.latest import apply_changes, latest_by_key
from changeloom.operators.sequence import previous_in_log_order


def _facts_dims(seed=7):
    rnd = random.Random(seed)
    facts, dims = [], []
    off = 0
    for _ in range(400):
        off += 1
        # Key 1 is hot; key None never matches; key 9 has no versions.
        k = rnd.choice([1, 1, 1, 1, 2, 3, None, 9])
        facts.append((off, rnd.randint(0, 60), off, 0, k))
    for _ in range(80):
        off += 1
        k = rnd.choice([1, 1, 2, 3])
        dims.append((k, rnd.randint(0, 60), off, 1, f"v{off}"))
    return facts, dims


def _brute_asof(facts, dims):
    out = {}
    for fid, seq, off, part, k in facts:
        best = None
        for dk, dseq, doff, dpart, val in dims:
            if dk == k and k is not None and dseq <= seq:
                if best is None or (dseq, doff, dpart) > best[0]:
                    best = ((dseq, doff, dpart), val)
        out[fid] = best[1] if best else None
    return out


def test_asof_join_matches_brute_force_across_ranges(spark):
    facts, dims = _facts_dims()
    f = spark.createDataFrame(facts, "fid long, seq long, offset long, partition int, k long")
    d = spark.createDataFrame(dims, "ID long, seq long, offset long, partition int, val string").withColumn("dim", F.struct("val"))
    expected = _brute_asof(facts, dims)
    for width in (1, 7, 1000):
        left = lookup_join_asof(f, d.drop("val"), "k", width=width, how="left").collect()
        got = {r["fid"]: (r["dim"]["val"] if r["dim"] else None) for r in left}
        assert got == expected
        inner = lookup_join_asof(f, d.drop("val"), "k", width=width).collect()
        assert sorted(r["fid"] for r in inner) == sorted(k for k, v in expected.items() if v is not None)


def test_previous_in_log_order_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for off in range(300):
        k = rnd.choice([1, 1, 1, 2, 3])
        rows.append((k, rnd.randint(0, 50), off, 0, rnd.choice([1.0, 2.0, None])))
    df = spark.createDataFrame(rows, "id long, seq long, offset long, partition int, price double")
    expected = {}
    for k in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2], r[3]))
        for i, r in enumerate(mine):
            expected[r[2]] = (mine[i - 1][4] if i else None, i > 0)
    for width in (1, 5, 10_000):
        got = {r["offset"]: (r["prev_price"], r["has_prev"]) for r in previous_in_log_order(df, "id", "price", width=width).collect()}
        assert got == expected


def test_latest_by_key_and_mirror_semantics(spark):
    rows = [
        (1, "c", 10, 1, 0, "a"),
        (1, "u", 20, 2, 0, "b"),
        (1, "u", 20, 2, 0, "b"),  # exact copy
        (1, "d", 30, 3, 0, None),
        (1, "u", 25, 9, 0, "late"),  # replayed older update arrives last
        (2, "c", 5, 4, 0, "x"),
        (2, "d", 6, 5, 0, None),
        (2, "c", 7, 6, 0, "again"),  # re-created under the same id
    ]
    df = spark.createDataFrame(rows, "id long, op string, seq long, offset long, partition int, after string")
    live = {r["id"]: r["after"] for r in apply_changes(df).collect()}
    assert live == {2: "again"}
    last = {r["id"]: r["op"] for r in latest_by_key(df, ["id"]).collect()}
    assert last == {1: "d", 2: "c"}


def test_numbering_matches_brute_force(spark):
    from changeloom.operators.sequence import number_in_log_order

    rnd = random.Random(11)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), rnd.randint(0, 40), off, 0) for off in range(250)]
    df = spark.createDataFrame(rows, "id long, seq long, offset long, partition int")
    expected = {}
    for k in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2], r[3]))
        for i, r in enumerate(mine):
            expected[r[2]] = (i + 1, mine[i + 1][1] if i + 1 < len(mine) else None)
    for width in (1, 6, 10_000):
        got = {r["offset"]: (r["version"], r["next_seq"]) for r in number_in_log_order(df, "id", width=width).collect()}
        assert got == expected
