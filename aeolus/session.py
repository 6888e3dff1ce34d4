"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "aeolus",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    The jobs keep the session clock in UTC and take each station's zone from
    the registry, so the only global setting they rely on is the UTC session
    time zone. Adaptive execution stays on so joins against small dimension
    tables become broadcasts only when their measured size allows it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streaming state (one key per reading for de-duplication) can outgrow
        # executor memory; RocksDB keeps it on local disk with memory caching.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; every local time is derived explicitly."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's warehouse, where job tables live by default."""
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "aeolus", *parts)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    It is read from ``spark.checkpoint.dir``. When a local session lacks the
    setting, a folder under the warehouse is used and recorded in the session,
    so later calls agree; on a cluster that is an error, since executors and
    driver need not share the warehouse's disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        path = warehouse_path(spark, "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def new_version_path(base: str) -> str:
    """A fresh, never-before-used folder name under ``base`` for a new table version."""
    return os.path.join(base, f"v-{uuid.uuid4().hex}")


def materialise(spark: SparkSession, df):
    """Cut lineage by writing ``df`` as a Parquet table under the checkpoint folder.

    Used where a job reads an expensive intermediate result more than once
    (for example several model fits, or a fill that joins a table with its own
    per-block summary): the written table is read instead of recomputing it,
    and a lost executor only costs re-reading files, not the whole lineage.
    """
    path = new_version_path(os.path.join(checkpoint_dir(spark), "tables"))
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
