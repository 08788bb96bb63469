"""Session settings and the shared work folder.

All times in this package are UTC.  ``use_utc`` pins the session time zone so
that ``date_format`` and the Python side agree with ``window``, which aligns
buckets to the UTC epoch whatever the zone.

Jobs that write tables or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be shared storage
(HDFS, S3, ...) visible to every executor.  ``work_dir`` reads it from the
session; only a single-machine ``local`` master, with no executor elsewhere,
may fall back to a new temporary folder when the setting is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tickstream", **conf: str) -> SparkSession:
    """Return a session with the settings the jobs assume.

    AQE re-plans joins and coalesces shuffle partitions at run time, and its
    skew handling splits hot partitions of sort-merge joins.  Stateful streams
    keep their state in RocksDB so that it can outgrow executor memory.

    The topic's values are JSON that compresses about sevenfold in Parquet,
    and parsing it is the dominant cost, so input splits are kept at 64 MB
    (about half a gigabyte of JSON per task) and the per-file open cost at
    1 MB, which lets a small file split by row group instead of being packed
    into a couple of tasks.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.files.maxPartitionBytes": "64m",
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None)
    if checkpoint:
        spark.sparkContext.setCheckpointDir(checkpoint)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session to UTC and to TIMESTAMP_MICROS Parquet output.

    INT96 timestamps carry no usable min/max statistics, so range filters on
    stored tables could not skip row groups without the second setting.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A single-machine ``local`` master
    has no other machine to share with, so there, and only there, an unset
    setting is filled with a new temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"{CHECKPOINT_CONF} is not set: name a shared folder (HDFS, S3, ...) "
                "for the job's tables and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="tickstream-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared checkpoint folder.

    Each call without ``run_id`` names a new folder, so two runs never share
    tables or checkpoints; pass the same ``run_id`` to resume a run.
    """
    run = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/tickstream/{job}/{run}"
