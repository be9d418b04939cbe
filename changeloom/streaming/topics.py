"""Streams that publish to a topic, and that mirror tables found while running."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.envelope import DEPARTMENTS, EMPLOYEES, open_envelopes, parse_changes, rejects, without_read_values
from changeloom.plans.profiles import PROFILE_COLUMNS, PROFILE_TOPIC, department_versions, employee_facts, join_departments, profile_rows
from changeloom.sinks.collections import compact, read_collection, upsert, write_batch, written
from changeloom.sources.topics import RECORD_ID
from changeloom.streaming.jobs import LOG, store_versions, stored_before, with_state

PROFILE_TYPE = "employeeId bigint, name string, salary bigint, department string, location string, _op string"


def published_profile_batches(spark: SparkSession, folder: str) -> Callable[[DataFrame, int], None]:
    """Publish each enriched employee change of a batch, then update the profiles from what was published.

    A batch's records are one folder of the topic, which a retry replaces: a stop after
    writing and before committing neither loses nor doubles a record.  A record that the
    source delivers again at the same offset is published once.
    """
    topic, states = f"{folder}/topics/{PROFILE_TOPIC}", f"{folder}/state/departments"

    def fn(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_changes(batch.where(F.col("topic").isin(EMPLOYEES.topic, DEPARTMENTS.topic)), tables=[EMPLOYEES, DEPARTMENTS])
        parsed = without_read_values(parsed).persist()
        try:
            write_batch(rejects(parsed), f"{folder}/quarantine", batch_id)
            versions = department_versions(parsed, parsed=True)
            known = with_state(spark, versions, states, batch_id, "ID", "dept")
            facts = employee_facts(parsed, parsed=True).dropDuplicates(["partition", "offset"])
            earlier = written(spark, topic, before=batch_id)
            if earlier is not None:
                sent = earlier.select(F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"))
                facts = facts.join(sent, ["partition", "offset"], "left_anti")
            rows = profile_rows(join_departments(facts, known))
            value = F.to_json(F.struct(*PROFILE_COLUMNS), {"ignoreNullFields": "false"})
            records = rows.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "seq", F.col("employeeId").cast("string").alias("key"), value.alias("value"))
            write_batch(records, topic, batch_id)
            fresh = written(spark, topic).where(F.col("batch") == batch_id)
            upsert(_documents(fresh), f"{folder}/employeeProfiles", ["employeeId"], ["seq", "src_offset", "src_partition"], batch_id=batch_id)
            store_versions(versions, states, batch_id, "ID", state=known)
        finally:
            parsed.unpersist()

    return fn


def _documents(published: DataFrame) -> DataFrame:
    return published.withColumn("_doc", F.from_json("value", PROFILE_TYPE)).select("src_partition", "src_offset", "seq", "key", "_doc.*")


def read_profile_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the profile topic with its document's fields."""
    return _documents(written(spark, f"{folder}/topics/{PROFILE_TOPIC}")).drop("seq")


# Tables found while running


def _key_fields(key: F.Column) -> F.Column:
    """The names of the fields in a record key's payload, in order; null where there are none."""
    names = F.json_object_keys(F.get_json_object(key, "$.payload"))
    return F.when(F.size(names) > 0, names)


def keyed_changes(records: DataFrame) -> DataFrame:
    """Changes of any table, by its own key fields, ``fields``: ``doc_key``, ``op``, ``seq``, ``doc`` and ``reason``.

    ``doc`` is the after image with every field kept.  ``doc_key`` joins the key's whole
    numbers.  ``reason`` is null for a change that applies.
    """
    opened = open_envelopes(records)
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    is_object = F.schema_of_variant(image).startswith("OBJECT")
    values = F.when(is_object, image).cast("map<string, variant>")

    def number(name: F.Column) -> F.Column:
        value = F.try_element_at(values, name)
        numeric = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        return F.when(numeric, F.try_variant_get(value, "$", "double").try_cast("bigint").cast("string"))

    numbers = F.transform("fields", number)
    reason = F.coalesce("reason", F.when(numbers.isNull() | F.exists(numbers, lambda n: n.isNull()), F.lit("no_row_id")), F.when(F.col("seq").isNull(), F.lit("no_log_position")))
    after = F.when(F.col("op") != "d", F.to_json("after"))
    return opened.select(*RECORD_ID, "value", F.array_join(numbers, ",").alias("doc_key"), "op", "seq", after.alias("doc"), reason.alias("reason"))


def matching_topic_batches(spark: SparkSession, pattern: str, folder: str, compact_every: int = 8) -> Callable[[DataFrame, int], None]:
    """Mirror every table whose whole topic name matches ``pattern``, one collection per topic.

    A topic is taken up when its first record arrives, and its key fields are learned from
    its record keys.  Records that come before any key wait for the next batch.
    """
    fields_path, waiting_path = f"{folder}/state/fields", f"{folder}/state/waiting"

    def fn(batch: DataFrame, batch_id: int) -> None:
        records = batch.where(F.col("topic").rlike(f"^(?:{pattern})$") & F.col("value").isNotNull()).persist()
        try:
            learned = records.groupBy("topic").agg(F.max(_key_fields(F.col("key"))).alias("fields")).where(F.col("fields").isNotNull())
            before = stored_before(spark, fields_path, batch_id, only_previous=True)
            known = learned if before is None else before.unionByName(learned).groupBy("topic").agg(F.max("fields").alias("fields"))
            write_batch(known, fields_path, batch_id)
            known = written(spark, fields_path).where(F.col("batch") == batch_id).drop("batch")
            waiting = stored_before(spark, waiting_path, batch_id, only_previous=True)
            keyed = (records if waiting is None else records.unionByName(waiting)).join(known, "topic", "left")
            write_batch(keyed.where(F.col("fields").isNull()).drop("fields"), waiting_path, batch_id)
            changes = without_read_values(keyed_changes(keyed.where(F.col("fields").isNotNull()))).persist()
            try:
                write_batch(changes.where(F.col("reason").isNotNull()).select(*RECORD_ID, "value", "reason"), f"{folder}/quarantine", batch_id)
                good = changes.where(F.col("reason").isNull()).select("topic", "doc_key", "op", "doc", *LOG)
                for row in good.select("topic").distinct().collect():
                    path = f"{folder}/collections/{row.topic}"
                    upsert(good.where(F.col("topic") == row.topic).drop("topic"), path, ["doc_key"], LOG, deleted=F.col("op") == "d", batch_id=batch_id)
                    if batch_id % compact_every == compact_every - 1:
                        compact(spark, path, ["doc_key"])
            finally:
                changes.unpersist()
        finally:
            records.unpersist()

    return fn


def read_matching_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The current documents of all collections, named by their topic."""
    topics = [row.topic for row in written(spark, f"{folder}/state/fields").select("topic").distinct().collect()]
    found = ((topic, read_collection(spark, f"{folder}/collections/{topic}", ["doc_key"])) for topic in sorted(topics))
    parts = [rows.select(F.lit(topic).alias("collection"), "doc_key", "op", "seq", "doc") for topic, rows in found if rows is not None]
    return reduce(DataFrame.unionByName, parts)
