import hashlib
import random
import re

import pytest

from changeloom.llm.secrets import BASE_KINDS, run_secrets, secrets

PATTERNS = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": ("AKIA[A-Z0-9]+()", 16),
    "hex": ("[0-9a-f]+()", 32),
}


def plain_forms(text):
    found = []
    for kind, (pattern, size) in PATTERNS.items():
        found += [(m.start(), BASE_KINDS.index(kind), m.end()) for m in re.finditer(pattern, text or "") if len(m[m.re.groups] or m[0]) >= size]
    return [(start, end, BASE_KINDS[kind]) for start, kind, end in sorted(found)]


def made_key(seed, letters="0123456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ", size=32):
    """A key made up for these tests."""
    draw = random.Random(seed)
    return "".join(draw.choice(letters) for _ in range(size))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with made-up credentials, some of them at the edges of the known forms."""
    draw = random.Random(8)
    parts = ["password", 'Token": "', "api_key=", "apiKEY : '", "secret", ":", "=", " ", "AKIA", "AKIA12", "é", "ſecret=abcdefgh1", "x", "7", "\n", "ABCDEFGH12345", made_key(1, "0123456789abcdef"), "deadbeef", "abcdefgh", "-"]
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 25))) for _ in range(1500)]


def test_known_forms_equal_plain_patterns(spark, docs, texts):
    rows = [(k, t) for k, t in enumerate(texts)] + [(None, t) for t in texts[:3]] + [(r.doc_id, r.text) for r in docs.collect()]
    table = spark.createDataFrame(rows, "spans long, text string").repartition(3)
    found = [(r[0], [(s.start, s.end, s.kind) for s in r[1] if s.kind in BASE_KINDS]) for r in secrets(table.withColumnRenamed("spans", "key"), "key").collect()]
    assert sorted(found, key=repr) == sorted(((k, plain_forms(t)) for k, t in rows), key=repr)


def test_only_unexplained_strings_are_added(spark, empty):
    """A fingerprint that many texts repeat, a name written before, and a run of one letter are no secrets."""
    shared, name = made_key(2), "connectionPoolSizeLimit2ForTheReplicaHost"
    filler = [" ".join(f"{w}{k}" for w in ("river", "stone", "market", "winter")) for k in range(12)]
    rows = [(k, f"{filler[k]} our signing key is {shared} as published") for k in range(6)]
    rows += [(10, f"{filler[7]} set {name} first. The key {name} may be empty."), (11, "the key z1" + "z" * 60), (12, f"{filler[8]} the private part is {made_key(4)} so keep it"), (13, f"{filler[9]} see build {made_key(5)} there")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    at = rows[8][1].index(made_key(4))
    assert {k: spans for k, spans in found.items() if spans} == {12: [("novel", at, at + 32)]}
    assert secrets(empty).count() == 0


def test_counts_and_hashes_follow_the_spans(spark, texts, tmp_path):
    spark.createDataFrame(list(enumerate([None, "", *texts[:200]])), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in run_secrets(spark, str(tmp_path)).collect():
        spans = [None, "", *texts][r.doc_id]
        spans = plain_forms(spans)
        assert [r[f"n_{kind}"] for kind in BASE_KINDS] == [sum(own == kind for *_, own in spans) for kind in BASE_KINDS]
        known = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert r.base_sha256 == hashlib.sha256(known.encode()).hexdigest()
        assert set(filter(None, known.split(","))) <= set(r.spans.split(","))
