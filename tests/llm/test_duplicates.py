import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from changeloom.llm import groups, similar
from changeloom.llm.groups import connected
from changeloom.llm.naming import exact_groups
from changeloom.llm.similar import similar_groups
from changeloom.session import shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def plain_exact_groups(rows):
    named = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t)) for i, t in rows]
    first, sizes = {}, Counter(t for _, t in named)
    for i, t in named:
        first[t] = min(first.get(t, i), i)
    return sorted((i, first[t], sizes[t], i == first[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in named)


@pytest.mark.parametrize("options", [{}, {"block": 16}, {"block": 16, "bits": 4}])
def test_exact_groups_equal_a_plain_grouping(docs, options):
    """Names of four bits clash all the time, so they have to grow."""
    assert sorted(map(tuple, exact_groups(docs, **options).collect())) == plain_exact_groups(texts(docs))


@pytest.mark.parametrize("bits", [4, 16])
def test_short_texts_stay_apart_beside_a_long_one(spark, bits):
    """The long text is named in several passes; texts of one block keep the name of the first."""
    rows = [(k, f"text {k}") for k in range(300)] + [(300, "long " * 40), (301, "text 7")]
    found = exact_groups(spark.createDataFrame(rows, "doc_id long, text string"), block=16, bits=bits)
    assert sorted(map(tuple, found.collect())) == plain_exact_groups(rows)


def plain_similar_groups(rows, width, percent):
    """Compares every pair."""
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(rows)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, one in enumerate(sets):
        for b, two in enumerate(sets[:a]):
            if one and 100 * len(one & two) >= percent * len(one | two):
                root[top(a)] = top(b)
    least = defaultdict(lambda: 1 << 60)
    for k, (i, _) in enumerate(rows):
        least[top(k)] = min(least[top(k)], i)
    return sorted((i, len(sets[k]), least[top(k)]) for k, (i, _) in enumerate(rows))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 67)])
def test_similar_groups_equal_a_comparison_of_all_pairs(docs, width, percent):
    found = similar_groups(docs, width=width, percent=percent)
    assert sorted(map(tuple, found.collect())) == plain_similar_groups(texts(docs), width, percent)


@pytest.mark.parametrize("limit", [0, 20, 64])
def test_similar_sets_share_a_key_wherever_light_ends(limit):
    draw = np.random.default_rng(limit)
    levels = draw.integers(0, 3, similar.SLOTS).astype(np.uint8)
    for _ in range(300):
        size = int(draw.integers(2, 90))
        one = np.unique(draw.integers(0, 1 << 62, size).astype(np.uint64))
        two = np.unique(np.concatenate([one[draw.random(len(one)) > 0.1], draw.integers(0, 1 << 62, size // 12).astype(np.uint64)]))
        shared = len(np.intersect1d(one, two))
        if len(two) > 1 and 100 * shared >= 80 * (len(one) + len(two) - shared):
            (a, left_a), (b, left_b) = (similar.keys_of(s, levels, limit, 80) for s in (one, two))
            common, at_a, at_b = np.intersect1d(a, b, return_indices=True)
            assert len(common)
            assert np.minimum(left_a[at_a], left_b[at_b]).max() >= shared


def test_similarity_below_two_thirds_is_refused(docs):
    with pytest.raises(ValueError, match="percent"):
        similar_groups(docs, percent=50)


def test_empty_tables_have_no_groups(empty):
    assert exact_groups(empty).count() == 0
    assert similar_groups(empty).count() == 0


def test_connected_follows_long_chains(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 95)]
    found = dict(map(tuple, connected(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}


@pytest.mark.parametrize("most", [7, 1 << 20])
def test_connected_agrees_whether_one_task_or_many_hold_the_links(spark, monkeypatch, most):
    monkeypatch.setattr(groups, "TASK_LINKS", most)
    draw = random.Random(most)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)]
    root = list(range(300))
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = connected(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    linked = {node for a, b in links if a != b for node in (a, b)}
    assert sorted(map(tuple, found)) == sorted((node, root[node]) for node in linked)


def test_a_small_table_of_links_takes_few_jobs(spark):
    """However long its chains are."""
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    spark.sparkContext.setJobGroup("chain", "a chain of links")
    try:
        assert connected(links).agg({"root": "max"}).first()[0] == 0
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 10
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_files_of_the_sets_go_once_the_groups_are_known(spark, docs):
    similar_groups(docs)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("shingle_sets")]
    assert not [name for _, folders, _ in os.walk(shared_dir(spark)) for name in folders if name.startswith("shingle-sets")]


def test_long_lists_in_many_groups_are_crowded(spark):
    """One list of 100 members in as many groups, or in two of which one has a single member."""
    def lists(root):
        return spark.range(100).selectExpr("1L AS key", "id AS class", f"{root} AS root")

    assert similar._crowded(lists("id"))
    assert not similar._crowded(lists("least(id, 1)"))
    assert not similar._crowded(lists("id").limit(0))


def test_more_turns_with_neighbours_change_no_group(spark, monkeypatch):
    """Made-up copies that each lack part of a passage: many share keys but are too different to link."""
    monkeypatch.setattr(similar, "CROWDED", 0)
    draw = random.Random(3)
    rows = [(k, " ".join(f"w{i}" for i in range(120) if not at <= i < at + width)) for k in range(200) for at, width in [(draw.randrange(90), draw.randrange(8, 30))]]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, found.collect())) == plain_similar_groups(rows, 5, 80)
