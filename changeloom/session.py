"""Session helpers: where jobs write, and how tables are found."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Collections, quarantine tables and streaming checkpoints live below it, so
    every executor sees them.  On a cluster the setting is required; only a
    local session without it gets a fresh private folder (as in tests).
    """
    sc = spark.sparkContext
    path = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not path:
        try:
            path = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            path = None
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="changeloom-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/changeloom/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``{base}/{name}.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))
