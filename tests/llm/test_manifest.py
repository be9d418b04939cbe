import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeloom.llm.manifest import address, audited, nodes_in

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root, and for each leaf the siblings at every level as (before, after)."""
    paths, level, owners = [[] for _ in leaves], list(leaves), [[k] for k in range(len(leaves))]
    while len(level) > 1:
        runs = [range(k, min(k + 3, len(level))) for k in range(0, len(level), 3)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    paths[leaf].append(("".join(level[run.start : k]), "".join(level[k + 1 : run.stop])))
        level, owners = [hashed(*(level[k] for k in run)) for run in runs], [sum((owners[k] for k in run), []) for run in runs]
    return level[0], paths


def plain_audit(rows):
    """Made-up tampering: the last value of a row is what its text has become."""
    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    found, roots = [], []
    for name in names:
        own = sorted(((r[0] is not None, r[0] or 0, leaf_of(r[:5]), leaf_of((*r[:4], r[5]))) for r in trees[name]))
        subroot, paths = plain_tree([r[2] for r in own])
        roots.append(subroot)
        found.append((own, subroot, paths))
    root, high = plain_tree(roots)
    for (own, subroot, paths), above in zip(found, high):
        for (_, key, leaf, now), path in zip(own, paths):
            path = [*path, *above]
            for before, after in path:
                now = hashed(before, now, after)
            yield leaf, subroot, root, hashed(*(x for pair in path for x in pair)), now, now == root


@pytest.mark.parametrize("levels", range(1, 8))
def test_addresses_fill_a_subtree(levels):
    found = [address(level, np.arange(3**level), levels) for level in range(levels)]
    assert sorted(np.concatenate(found).tolist()) == list(range(nodes_in(levels)))
    if levels > 1:  # the upper half comes first, and each lower subtree lies in one piece
        upper, lower = levels // 2, nodes_in(levels - levels // 2)
        assert max(map(max, found[:upper])) < nodes_in(upper)
        assert all(((at - nodes_in(upper)) // lower == np.arange(len(at)) // 3**k).all() for k, at in enumerate(found[upper:]))


@pytest.mark.parametrize("rows", [1, 4, 3000])
def test_proofs_equal_a_plain_tree(spark, docs, rows):
    """Several tiers of subtrees, repeated rows, null ids and sources; every third text has lost its last letter."""
    many = [(k, "big", "en", k % 9, f"text {k}\n") for k in range(rows)]
    odd = [tuple(r[c] for c in COLUMNS) for r in docs.collect()] if rows > 4 else []
    odd += [(None, None, None, None, None), (None, "é", "x", 1, ""), (None, "é", "x", 1, "")] * (rows > 4)
    given = [(*r, r[4][:-1] if r[4] and (r[0] or 0) % 3 == 0 else r[4]) for r in many + odd]
    table = spark.createDataFrame(given, "doc_id long, source string, lang string, n_chars long, text string, row string")
    found = audited(table.repartition(5), COLUMNS, [*COLUMNS[:4], "row"]).select("leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()
    assert sorted(map(tuple, found)) == sorted(plain_audit(given))


def test_untouched_rows_are_verified(docs, empty):
    found = audited(docs, COLUMNS)
    assert found.filter(~F.col("verified")).count() == 0
    assert found.count() == docs.count()
    assert audited(empty, COLUMNS).count() == 0
