"""Session construction and the shared working folder.

Jobs that must cut lineage, save models or give a stream its checkpoint write
under the folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "riskloom",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on.

    Master and shuffle partitions are the submitting command's unless given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in UTC_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and models.

    Reads ``spark.checkpoint.dir``.  When it is unset on a local master a
    fresh folder is made and registered as the checkpoint directory; on a
    cluster an unset value is a configuration error, because a machine-local
    folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="riskloom-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_root(spark), *parts])


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return work_path(spark, "runs", f"{kind}-{uuid.uuid4().hex[:12]}")


def source_key(data_dir: str) -> str:
    """A short stable key for a source folder, used to keep per-source artefacts apart."""
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:12]
