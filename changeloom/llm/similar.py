"""Join of near-equal texts by the Jaccard coefficient of their word n-grams.

Elements of a set are ordered from rare to frequent.  Two similar sets then share
an element among their first few, and two among slightly more.  Small sets are
light: each pair of their first elements becomes a key, and similar sets have a
key in common.  Large sets are heavy and have too many pairs: every single first
element is a key, whose inverted list is scanned.  Where light ends follows from
the cost of both ways over the sizes that occur.  Light sets near that boundary
are listed by single elements too, as they can be similar to heavy ones.

A key's list is not expanded into all pairs.  Its members are compared with its
smallest and largest member first, then with a neighbour in an order that differs
for each list.  Long lists in many groups take several such turns, as long as
these find links.  Only members that this leaves in different groups are compared
with each other, and only if enough elements are left to share from the key on.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.groups import connected, shuffles_freed, stored
from changeloom.llm.text import chunks, hashed_words, mixed, releasing, windows
from changeloom.session import read_table

WORDS = 5
PERCENT = 80
SLOTS = 1 << 18
MOST_LIGHT = 64
BINS = 128
MOST_TURNS = 5
CROWDED = 16  # pairs across groups for each member of a list
FRUITFUL = 50  # pairs that a turn compares for each link it finds, at most
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_SINGLE = np.uint64(0xD1B54A32D192ED03)
_SIZE_BITS = 10
_PREPARED = ["class", "size", "keys", "left", "held", "bins"]
_MEASURED = ["id", "size", "class", "slot", "n"]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct ``width``-word shingles of each text as sorted hashes.

    A text with fewer words has its whole word sequence as its only shingle;
    one without words has none.
    """
    hashes, at = hashed_words(texts, lower=True)
    runs = windows(hashes, width)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        yield np.unique(runs[a : b - width + 1] if b - a >= width else windows(hashes[a:b], b - a) if b > a else hashes[:0])


def _at_least(size, percent: int):
    """The fewest elements that a set of ``size`` shares with any similar set."""
    return -(-size * percent // 100)


def _measured(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text's set size and class, and for the whole task how many sets have an element in each slot."""

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, kind = np.zeros(SLOTS, np.int64), pa.null()
        for part in chunks(batches):
            found, kind = list(shingle_sets(part["text"], width)), part["id"].type
            slots += np.bincount((np.concatenate(found) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
            own = [pa.array([len(s) for s in found], pa.int64()), pa.array(map(_class_of, found), pa.int64())]
            yield pa.RecordBatch.from_arrays([part["id"], *own, *[pa.nulls(len(part), pa.int64())] * 2], _MEASURED)
        if used := np.flatnonzero(slots).tolist():
            none = pa.nulls(len(used), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.nulls(len(used), kind), none, none, pa.array(used), pa.array(slots[used])], _MEASURED)

    return run


def _levels(slots: np.ndarray) -> np.ndarray:
    """How frequent each slot's elements are: 0 for usual ones, more for each doubling beyond chance."""
    mean = slots.mean()
    beyond = (slots - mean) / (4 * np.sqrt(mean) + 8)
    return np.where(beyond < 1, 0, 1 + np.log2(np.maximum(beyond, 1))).astype(np.uint8)


def light_limit(sizes: np.ndarray, slots: np.ndarray, percent: int) -> int:
    """The size up to which enumerating pairs costs less than scanning lists.

    A list costs its entry and the other members that a scan meets, whose mean
    number follows from the second moment of the slots.
    """
    usual = slots[_levels(slots) == 0]
    partners = 1 + np.square(usual - usual.mean()).sum() / max(1, usual.sum()) if len(usual) else 1.0
    n = np.arange(len(sizes))
    first = n - _at_least(n, percent) + 1
    pairs, lists = sizes * (first + 1) * first / 2, sizes * first * (1 + partners)
    costs = [pairs[: k + 1].sum() + lists[k + 1 :].sum() + lists[_at_least(k, percent) : k + 1].sum() for k in range(len(n))]
    return int(np.argmin(costs))


def keys_of(own: np.ndarray, levels: np.ndarray, limit: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which a set meets all sets similar to it, and what each leaves to share.

    If a key is the first that two sets have in common, they share no element
    before it in the order, so no more elements than the key leaves to either.
    """
    size, least = len(own), _at_least(len(own), percent)
    if size < 2:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    order = np.lexsort((own, levels[(own % np.uint64(SLOTS)).astype(np.int64)]))[: size - least + 2]
    first, keys, left = own[order], [], []
    if size <= limit:
        a, b = np.triu_indices(len(first), 1)
        keys.append(mixed(np.minimum(first[a], first[b]) * _PAIR + np.maximum(first[a], first[b])))
        left.append(size + 1 - b)
    if size > limit or size >= _at_least(limit + 1, percent):
        keys.append(mixed(first[: size - least + 1] ^ _SINGLE))
        left.append(size - np.arange(size - least + 1))
    return np.concatenate(keys), np.concatenate(left).astype(np.int32)


def _class_of(own: np.ndarray) -> int:
    """A number for a set that grows with its size in steps of about one percent; equal sets have equal numbers."""
    step = int(np.log2(len(own)) * 64) if len(own) else 0
    return min(step, (1 << _SIZE_BITS) - 1) << (63 - _SIZE_BITS) | xxhash.xxh3_64_intdigest(own.tobytes()) >> (_SIZE_BITS + 1)


def _prepared(width: int, levels: np.ndarray, limit: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The class, keys and elements of every set that can have links; 32 bits of an element's hash tell it apart within two sets."""

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            sets = [own for own in shingle_sets(part["text"], width) if len(own) > 1]
            keys, left = zip(*(keys_of(own, levels, limit, percent) for own in sets), strict=True) if sets else ((), ())
            held = [np.sort((own >> np.uint64(32)).astype(np.uint32)).tobytes() for own in sets]
            bins = [np.bincount((own >> np.uint64(20)).astype(np.int64) % BINS, minlength=BINS).astype(np.uint32).tobytes() for own in sets]
            columns = [pa.array(map(_class_of, sets), pa.int64()), pa.array(map(len, sets), pa.int32()), pa.array([k.view(np.int64) for k in keys], pa.list_(pa.int64()))]
            columns += [pa.array(left, pa.list_(pa.int32())), pa.array(held, pa.binary()), pa.array(bins, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, _PREPARED)

    return run


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Elements that two sorted sets have in common."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _may_share(a: np.ndarray, b: np.ndarray) -> int:
    """The most elements that two sets can have in common by how many of theirs fall into each bin."""
    return int(np.minimum(a, b).sum())


def _similar(column: str, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the pairs whose sets are similar by ``held``, or may be by ``bins``."""

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(len(batch), bool)
            for i, pair in enumerate(zip(batch["data_a"], batch["data_b"], strict=True)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in pair)
                shared, total = (_shared(a, b), len(a) + len(b)) if column == "held" else (_may_share(a, b), int(a.sum() + b.sum()))
                good[i] = 100 * shared >= percent * (total - shared)
            yield batch.filter(pa.array(good)).select(["a", "b"])

    return run


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two classes can be similar by their sizes, which their numbers begin with."""
    steps = [F.shiftright(c, 63 - _SIZE_BITS) for c in (a, b)]
    return F.abs(steps[0] - steps[1]) <= int(64 * np.log2(100 / percent)) + 1


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes that are similar.

    Bins, a tenth of the data, rule out most others first.  ``sets`` lie in
    buckets by class, so only the pairs travel.
    """
    for column in ("bins", "held"):
        one, two = (sets.select(F.col("class").alias(c), F.col(column).alias(f"data_{c}")) for c in "ab")
        pairs = stored(pairs.join(one, "a").join(two, "b").mapInArrow(_similar(column, percent), "a long, b long"), "pairs")
    return pairs


def _next_to(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours in the sorted lists that no link connects yet."""
    for batch in batches:
        key, own, root = (batch[c].to_numpy() for c in ("key", "class", "root"))
        met = np.flatnonzero((key[1:] == key[:-1]) & (root[1:] != root[:-1]))
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(own[met], own[met + 1])), pa.array(np.maximum(own[met], own[met + 1]))], ["a", "b"])


def _apart(listed: DataFrame, links: DataFrame) -> DataFrame:
    """The lists whose members the links leave in more than one group, with each member's group as ``root``."""
    roots = connected(links).withColumnRenamed("node", "class")
    rooted = listed.select("key", "left", "class", "size").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    split = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("key")
    return stored(rooted.join(split, "key"), "key-lists")


def _crowded(listed: DataFrame) -> bool:
    """Whether comparing all members across groups costs far more than another turn with neighbours."""
    counts = listed.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.pow("n", F.lit(2))).alias("within"))
    members, across = counts.agg(F.sum("n"), F.sum(F.pow("n", F.lit(2)) - F.col("within")) / 2).first()
    return (across or 0) > CROWDED * (members or 0)


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between classes that connect all classes which similar pairs connect."""
    listed = sets.select(F.explode(F.arrays_zip("keys", "left")).alias("k"), "class", "size").select("k.keys", "k.left", "class", "size").withColumnRenamed("keys", "key")
    ends = listed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low <> high")
    listed = stored(listed.join(ends, "key"), "key-lists")
    first = [listed.select(F.least("class", end).alias("a"), F.greatest("class", end).alias("b")) for end in ("low", "high")]
    done = stored(first[0].union(first[1]).filter((F.col("a") < F.col("b")) & _alike("a", "b", percent)).distinct(), "pairs")
    links = _verified(done, sets, percent)

    # In every list the members stand in another order each time, so each meets many others.
    listed = _apart(listed, links)
    for turn in range(MOST_TURNS):
        shuffled = listed.withColumn("turn", F.xxhash64(F.lit(turn), "key", "class")).repartitionByRange("key", "turn").sortWithinPartitions("key", "turn")
        pairs = shuffled.select("key", "class", "root").mapInArrow(_next_to, "a long, b long").filter(_alike("a", "b", percent)).distinct()
        pairs = stored(pairs.join(done, ["a", "b"], "left_anti"), "pairs")
        found = _verified(pairs, sets, percent)
        done, links = done.union(pairs), links.union(found)
        listed = _apart(listed, links)
        if found.count() * FRUITFUL < pairs.count() or not _crowded(listed):
            break

    one, two = (listed.select("key", F.col("class").alias(c), *[F.col(x).alias(f"{x}_{c}") for x in ("root", "size", "left")]) for c in "ab")
    most = F.least("left_a", "left_b")
    may = most * 100 >= (F.col("size_a") + F.col("size_b") - most) * percent
    across = one.join(two, "key").filter((F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b")) & may)
    return links.union(_verified(across.select("a", "b").distinct().join(done, ["a", "b"], "left_anti"), sets, percent))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``: the smallest id that links of similar texts lead to.

    Two texts are linked if their sets of ``width``-word shingles share
    ``percent`` of their union, 67 at least.  Texts without words, null ones too,
    have no links.  Equal sets are compared once, however often they occur.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must be between 67 and 100")
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    measured = stored(plain.mapInArrow(_measured(width), f"id {kind}, size long, class long, slot long, n long"), "set-sizes")
    slots, sizes = np.zeros(SLOTS, np.int64), np.zeros(MOST_LIGHT + 1, np.int64)
    for slot, n in measured.filter("slot is not null").groupBy("slot").agg(F.sum("n")).collect():
        slots[slot] = n
    rows = measured.filter("slot is null").select("id", "size", "class")
    for size, n in rows.filter(F.col("size") <= MOST_LIGHT).groupBy("size").count().collect():
        sizes[size] = n

    prepare = _prepared(width, _levels(slots), light_limit(sizes, slots, percent), percent)
    once = plain.select("text").mapInArrow(prepare, "class long, size int, keys array<long>, left array<int>, held binary, bins binary")
    once = once.groupBy("class").agg(*[F.first(c).alias(c) for c in _PREPARED[1:]])
    name, buckets = f"shingle_sets_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffles_freed(spark):
        once.write.bucketBy(buckets, "class").sortBy("class").saveAsTable(name)
    roots = stored(connected(_links(spark.table(name), percent)), "roots")
    spark.sql(f"DROP TABLE {name}")  # with its files, which are as large as the texts

    least = rows.filter("size > 0").groupBy("class").agg(F.min("id").alias("least"))
    linked = roots.join(least, roots["node"] == least["class"]).select("class", "root", "least")
    linked = linked.join(linked.groupBy("root").agg(F.min("least").alias("own")), "root").select("class", "own")
    own = least.join(linked, "class", "left").select("class", F.coalesce("own", "least").alias("own"))
    return rows.join(own, "class", "left").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("own", "id").alias("component_id"))


def run_similar_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents linked by four-word shingles that overlap by 85 percent."""
    return similar_groups(read_table(spark, base, "documents"), width=4, percent=85)
