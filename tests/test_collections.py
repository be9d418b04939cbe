"""Collections that last: changed columns, retried batches and compaction."""

from changeloom.sinks.collections import COMPACT_AFTER, compact, next_batch, read_collection, sync_collection, upsert, written


def rows(spark, values, kind="string"):
    return spark.createDataFrame(values, f"id long, name {kind}, at long")


def documents(spark, path):
    return sorted(map(tuple, read_collection(spark, path, ["id"]).select("id", "name").collect()))


def test_a_column_may_change_its_type(spark, tmp_path):
    path = str(tmp_path / "items")
    sync_collection(spark, rows(spark, [(1, 5, 1), (2, 6, 1)], "int"), path, ["id"], ["at"])
    sync_collection(spark, rows(spark, [(2, 7, 2)], "long"), path, ["id"], ["at"])
    assert documents(spark, path) == [(1, 5), (2, 7)]
    sync_collection(spark, rows(spark, [(3, "x", 3)]), path, ["id"], ["at"])
    assert documents(spark, path) == [(1, "5"), (2, "7"), (3, "x")]


def test_compaction_keeps_documents_markers_and_open_readers(spark, tmp_path):
    path = str(tmp_path / "items")
    upsert(rows(spark, [(1, "a", 1), (2, "b", 1)]), path, ["id"], ["at"])
    upsert(rows(spark, [(2, None, 5)]), path, ["id"], ["at"], deleted=True)
    reader = written(spark, path)
    compact(spark, path, ["id"])
    assert documents(spark, path) == [(1, "a")]
    assert reader.count() == 3  # a reader that began before
    assert written(spark, path).select("batch").distinct().count() == 1
    upsert(rows(spark, [(2, "late", 3)]), path, ["id"], ["at"])
    assert documents(spark, path) == [(1, "a")]  # the older change does not bring the row back
    upsert(rows(spark, [(2, "late", 3)]), path, ["id"], ["at"], batch_id=2)  # the same batch again
    assert (documents(spark, path), next_batch(spark, path)) == ([(1, "a")], 3)


def test_many_batches_are_rewritten_as_one(spark, tmp_path):
    path = str(tmp_path / "items")
    for k in range(COMPACT_AFTER + 2):
        upsert(rows(spark, [(k % 5, f"v{k}", k)]).coalesce(1), path, ["id"], ["at"])
    assert written(spark, path).select("batch").distinct().count() == 2
    last = {k % 5: f"v{k}" for k in range(COMPACT_AFTER + 2)}
    assert documents(spark, path) == sorted(last.items())
