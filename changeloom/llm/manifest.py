"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

Rows are leaves, in order within their group.  Runs of three neighbouring nodes hash to
their parent until one node is left: the group's own root.  The roots of all groups hash
to the dataset's root in the same way.

A tree is stored as aligned subtrees of a fixed height, each in van Emde Boas order: the
upper half of its levels first, then the lower subtrees one after another, each laid out
likewise.  A node's address follows from its level and place alone, so building and
reading siblings need no pointers, and near relatives lie close together at any block
size.  The roots of the subtrees are the leaves of the next tier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeloom.llm.groups import stored

FANOUT = 3
HEIGHT = 6  # hashing levels of a stored subtree, which has 729 leaves at most
DIGEST = 32


def digest(*values: Column) -> Column:
    """The hash of values: each is ``-`` if null, else its length in bytes, a colon and the value."""
    written = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def _hashed(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def nodes_in(levels: int) -> int:
    """How many nodes a complete tree with so many levels has."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(level: int, place: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes at ``place`` of a level lie in a tree with so many levels; level 0 is the root."""
    if levels == 1:
        return np.zeros_like(place)
    upper = levels // 2
    if level < upper:
        return address(level, place, upper)
    width = FANOUT ** (level - upper)
    return nodes_in(upper) + place // width * nodes_in(levels - upper) + address(level - upper, place % width, levels - upper)


@lru_cache(maxsize=64)
def _level(level: int, levels: int) -> list[int]:
    """The addresses of all nodes of a level."""
    return address(level, np.arange(FANOUT**level), levels).tolist()


def height_of(leaves: int) -> int:
    """How many times the nodes hash to parents before one is left."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FANOUT), height + 1
    return height


def subtree(leaves: Sequence[str], height: int) -> list[str]:
    """The nodes above and with these leaves by address; '' where the tree has no node."""
    nodes, levels, size = [""] * nodes_in(height + 1), height + 1, len(leaves)
    for at, leaf in zip(_level(height, levels), leaves):
        nodes[at] = leaf
    for level in range(height - 1, -1, -1):
        size, below = -(-size // FANOUT), _level(level + 1, levels)
        for k, at in zip(range(size), _level(level, levels)):
            nodes[at] = _hashed([nodes[child] for child in below[FANOUT * k : FANOUT * k + FANOUT]])
    return nodes


def siblings(nodes: Sequence[str], place: int, height: int) -> list[str]:
    """For each level from a leaf to the subtree's root: the nodes before it in its run and those after it."""
    path = []
    for level in range(height, 0, -1):
        run, addresses = place - place % FANOUT, _level(level, height + 1)
        path += ["".join(nodes[at] for at in addresses[run:place]), "".join(nodes[at] for at in addresses[place + 1 : run + FANOUT])]
        place //= FANOUT
    return path


def folded(leaf: str, path: Sequence[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in zip(path[::2], path[1::2]):
        leaf = _hashed([before, leaf, after])
    return leaf


def _packed(nodes: Sequence[str]) -> bytes:
    return b"".join(bytes.fromhex(node) if node else bytes(DIGEST) for node in nodes)


def _unpacked(data: bytes) -> list[str]:
    text, none = data.hex(), "00" * DIGEST
    return ["" if text[k : k + 2 * DIGEST] == none else text[k : k + 2 * DIGEST] for k in range(0, len(text), 2 * DIGEST)]


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heights = [min(HEIGHT, height_of(total)) for total in batch["total"].to_pylist()]
        built = [subtree([m["digest"] for m in members], height) for members, height in zip(batch["members"].to_pylist(), heights, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["tree"], batch["block"], batch["total"], batch["members"], pa.array(heights, pa.int32()), pa.array(map(_packed, built), pa.binary()), pa.array([nodes[0] for nodes in built], pa.string())],
            ["tree", "block", "total", "members", "height", "nodes", "root"],
        )


def _tier(nodes: DataFrame) -> DataFrame:
    """The stored subtrees over ``tree``, ``place``, ``total``, ``digest`` and ``row``; none holds more than 729 nodes."""
    width = FANOUT**HEIGHT
    member = F.struct("place", "digest", "row")
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / width).alias("block")).agg(F.first("total").alias("total"), F.array_sort(F.collect_list(member)).alias("members"))
    kind = grouped.schema["members"].dataType.simpleString()
    return stored(grouped.mapInArrow(_subtrees, f"tree string, block long, total long, members {kind}, height int, nodes binary, root string"), "merkle-subtrees")


def tiers(nodes: DataFrame) -> list[DataFrame]:
    """Stored subtrees tier by tier, until every tree has a single one."""
    found = [_tier(nodes)]
    while found[-1].filter("block > 0").limit(1).count():
        above = found[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / FANOUT**HEIGHT).alias("total"), F.col("root").alias("digest"), F.lit(None).cast("string").alias("row"))
        found.append(_tier(above))
    return found


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path from each member of a subtree to the last root."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            nodes = _unpacked(row["nodes"])
            for k, member in enumerate(row["members"]):
                rows.append((row["tree"], member["place"], row["subroot"], row["last"], siblings(nodes, k, row["height"]) + row["path"]))
        columns = list(zip(*rows)) if rows else [[]] * 5
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["tree", "block", "subroot", "last", "path"])


PATHS = "tree string, block long, subroot string, last string, path array<string>"


def _above(found: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest tier's subtrees with the path from each one's root to the last root."""
    for tier in reversed(found[1:]):
        top = tier.join(top, ["tree", "block"]).mapInArrow(_paths, PATHS)
    return found[0].join(top, ["tree", "block"])


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            nodes = _unpacked(row["nodes"])
            for k, member in enumerate(row["members"]):
                path = siblings(nodes, k, row["height"]) + row["path"]
                own = member["row"]
                rows.append((own["id"], member["digest"], row["subroot"], row["last"], _hashed(path), folded(own["now"], path)))
        columns = list(zip(*rows)) if rows else [[]] * 6
        kinds = [batch.schema.field("members").type.value_type.field("row").type.field("id").type, *[pa.string()] * 5]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows with their ``place`` in their ``tree`` by ``order``, from 0, and the tree's ``total``.

    Rows are sorted by range and numbered within each range, so a large tree is spread over many tasks.
    Only one row per tree and range is needed to join the ranges' numbers.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "merkle-leaves")
    parts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(Window.partitionBy("tree")).alias("total"))
    return ranged.join(stored(parts, "merkle-ranges"), ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def audited(docs: DataFrame, columns: Sequence[str], now: Sequence[str] | None = None, group_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Builds the manifest of ``docs`` over ``columns`` and checks each row's present values, ``now``, against it.

    Per row: its ``leaf``, its group's ``subroot``, the ``root``, the hash of its proof's
    siblings, and the ``folded_root`` that the present values lead to; ``verified`` says
    whether that is the root.  Groups and ids are ordered with null first, rows of equal
    ids by their leaf.  An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    leaves = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), digest(*map(F.col, columns)).alias("digest"), digest(*map(F.col, now or columns)).alias("now"))
    # The row's number keeps equal rows apart, so that many of them do not share one range.
    leaves = stored(leaves.withColumn("tie", F.monotonically_increasing_id()), "merkle-rows")
    placed = numbered(leaves, ["id", "digest", "tie"]).select("tree", "place", "total", "digest", F.struct("id", "now").alias("row"))
    low = tiers(placed)
    roots = low[-1].select(F.lit("").alias("tree"), F.col("tree").alias("row"), F.col("root").alias("digest"))
    high = tiers(numbered(roots, ["row"]).select("tree", "place", "total", "digest", "row"))

    root = high[-1].select("tree", "block", F.col("root").alias("subroot"), F.col("root").alias("last"), F.array().cast("array<string>").alias("path"))
    owners = high[0].select(F.explode("members").alias("own")).select(F.col("own.row").alias("tree"), F.col("own.place").alias("place"), F.col("own.digest").alias("subroot"))
    paths = _above(high, root).mapInArrow(_paths, PATHS).select(F.col("block").alias("place"), "last", "path")
    top = stored(owners.join(paths, "place").select("tree", F.lit(0).cast("long").alias("block"), "subroot", "last", "path"), "merkle-groups")

    kind = docs.schema[id_col].dataType.simpleString()
    proofs = _above(low, top).mapInArrow(_proofs, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", id_col)
