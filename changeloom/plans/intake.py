"""The first step of jobs that need several tables, or a table and its rejects: parse every record once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.envelope import TableSpec, parse_changes, rejects
from changeloom.sinks.collections import write_table
from changeloom.sources.topics import RECORD_ID

_JSON = ("before_json", "after_json")


def parsed_once(records: DataFrame, tables: Sequence[TableSpec], folder: str, keep_json: bool = False) -> DataFrame:
    """The tables' records as a stored ``parse_changes`` result by topic, one row per record.

    Rejected records go to ``{folder}/quarantine``.  The images' JSON text stays only with ``keep_json``.
    """
    own = parse_changes(records.where(F.col("topic").isin(*[spec.topic for spec in tables])), tables=tables)
    # Only rejects need the record's text from here on.
    slim = own.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).drop("key", *([] if keep_json else _JSON))
    name = "-".join(spec.table.lower() for spec in tables)
    parsed = write_table(slim, f"{folder}/parsed/{name}", partition_by=["topic"])
    write_table(rejects(parsed).dropDuplicates(RECORD_ID), f"{folder}/quarantine/{name}")
    return parsed
