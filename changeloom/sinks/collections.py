"""Document collections kept as Parquet folders, one sub-folder per write batch.

A collection folder holds ``batch=N`` sub-folders.  Each write overwrites its
own batch folder, so a retried batch replaces itself instead of doubling.
Rows carry the key, their log order and a delete marker; readers take the
latest row per key across batches and hide deleted keys.  Because delete
markers are kept with their log order, a replayed older update can never
bring a deleted row back.

After each batch a small file in ``_batches`` lists the finished batches with
their columns.  Readers open the newest list and just the folders it names, so
they neither search old folders nor read their footers, and a column may be
added or change its type from one batch to the next.  ``compact`` rewrites all
batches as one and lists only that one; old folders stay for readers at work.
A collection has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.operators.latest import latest_by_key

ORDER_COL = "_order"
DELETED_COL = "_deleted"
COMPACT_AFTER = 16


def _lists(spark: SparkSession, path: str):
    """The file system of a collection and the folder of its lists."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_batches")
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _newest(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, list[dict]]:
    """The last finished batch and the folders that hold the collection then; (-1, []) if there is none.

    With ``before`` as they were before that batch.
    """
    files, folder = _lists(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    names = [n for n in names if n.endswith(".json") and (before is None or int(n.split("-")[0]) < before)]
    if not names:
        return -1, []
    stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(folder, max(names)))
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(max(names).split("-")[0]), json.loads(text)


def _finish(spark: SparkSession, path: str, batch_id: int, step: int, entries: list[dict]) -> None:
    """Write the list under a new name, complete from the moment it can be seen."""
    files, folder = _lists(spark, path)
    name = f"{batch_id:012d}-{step}-{uuid.uuid4().hex[:8]}"
    written, final = (spark._jvm.org.apache.hadoop.fs.Path(folder, name + end) for end in (".part", ".json"))
    stream = files.create(written)
    try:
        stream.write(bytearray(json.dumps(entries).encode()))
    finally:
        stream.close()
    if not files.rename(written, final):
        raise OSError(f"could not finish batch {batch_id} of {path}")


def write_batch(docs: DataFrame, path: str, batch_id: int = 0) -> None:
    """Write one batch of rows; only ``{path}/batch={batch_id}`` is overwritten, other batches stay."""
    spark, base = docs.sparkSession, path.rstrip("/")
    docs.write.mode("overwrite").parquet(f"{base}/batch={int(batch_id)}")
    _, earlier = _newest(spark, path, int(batch_id))
    _finish(spark, path, int(batch_id), 0, [*earlier, {"base": base, "batch": int(batch_id), "schema": docs.schema.json()}])


def _common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds the values of both: numbers stay numbers, anything else becomes text."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        whole = isinstance(a, T.IntegralType) and isinstance(b, T.IntegralType)
        return T.LongType() if whole else T.DoubleType()
    return T.StringType()


def written(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All rows at ``path`` with the columns of every batch and ``batch``; ``None`` if nothing has been written there yet.

    With ``before`` only what earlier batches had written.
    """
    _, entries = _newest(spark, path, before)
    if not entries:
        return None
    groups: dict[tuple[str, str], list[int]] = {}
    for entry in entries:
        groups.setdefault((entry["base"], entry["schema"]), []).append(entry["batch"])
    types: dict[str, T.DataType] = {}
    for _, schema in groups:
        for field in T.StructType.fromJson(json.loads(schema)):
            types[field.name] = _common_type(types.get(field.name, field.dataType), field.dataType)
    parts = []
    for (base, schema), batches in groups.items():
        own = T.StructType.fromJson(json.loads(schema))
        rows = spark.read.schema(own).option("basePath", base).parquet(*[f"{base}/batch={n}" for n in batches])
        changed = {f.name: F.col(f.name).cast(types[f.name]) for f in own if f.dataType != types[f.name]}
        parts.append(rows.withColumns(changed))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def next_batch(spark: SparkSession, path: str) -> int:
    """The id after the last batch of the collection at ``path``."""
    return _newest(spark, path)[0] + 1


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Rewrite the collection as one batch with the last row per key, delete markers included."""
    last, entries = _newest(spark, path)
    if len(entries) > 1:
        rows = latest_by_key(written(spark, path).drop("batch"), keys, order_by=[ORDER_COL])
        base = f"{path.rstrip('/')}/compacted-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{base}/batch={last}")
        _finish(spark, path, last, 1, [{"base": base, "batch": last, "schema": rows.schema.json()}])


def read_collection(spark: SparkSession, path: str, keys: Sequence[str], keep_markers: bool = False) -> DataFrame | None:
    """Current documents: the latest row per key over all batches, deletes hidden.

    ``None`` when nothing has been written at ``path`` yet.
    """
    rows = written(spark, path)
    if rows is None:
        return None
    rows = rows.drop("batch")
    current = latest_by_key(rows, keys, order_by=[ORDER_COL])
    if keep_markers:
        return current
    return current.where(~F.col(DELETED_COL)).drop(ORDER_COL, DELETED_COL)


def mark(docs: DataFrame, order_cols: Sequence[str], deleted: F.Column | bool = False) -> DataFrame:
    """Add the bookkeeping columns: ``_order`` from ``order_cols``, ``_deleted``."""
    flag = deleted if isinstance(deleted, F.Column) else F.lit(bool(deleted))
    return docs.withColumn(ORDER_COL, F.struct(*[F.col(c) for c in order_cols])).withColumn(DELETED_COL, flag)


def upsert(docs: DataFrame, path: str, keys: Sequence[str], order_cols: Sequence[str], deleted: F.Column | bool = False, batch_id: int | None = None) -> None:
    """Replace or insert whole documents by key (deletes when ``deleted`` is true).

    Without a ``batch_id`` the documents become the batch after the last one.
    The batch is first reduced to its last row per key, so the write is
    proportional to the number of keys touched, not to the number of changes.
    After ``COMPACT_AFTER`` batches they are rewritten as one.
    """
    marked = mark(docs, order_cols, deleted)
    reduced = latest_by_key(marked, keys, order_by=[ORDER_COL])
    spark = docs.sparkSession
    write_batch(reduced, path, next_batch(spark, path) if batch_id is None else batch_id)
    if len(_newest(spark, path)[1]) > COMPACT_AFTER:
        compact(spark, path, keys)


def sync_collection(spark: SparkSession, docs: DataFrame, path: str, keys: Sequence[str], order_cols: Sequence[str], deleted: F.Column | bool = False) -> DataFrame:
    """Upsert ``docs`` into the collection at ``path`` and return its current documents."""
    upsert(docs, path, keys, order_cols, deleted)
    return read_collection(spark, path, keys)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a result table (overwrite) and return it read back from storage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)
