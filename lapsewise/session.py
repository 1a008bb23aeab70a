"""Session settings and the shared work folder.

Jobs that persist models or cut lineage write below the cluster's
checkpoint folder (``spark.checkpoint.dir``).  That folder must be shared
storage on a cluster; only a local session may get a fresh temporary one.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the settings the jobs assume (UTC clock, AQE on)."""
    builder = SparkSession.builder.master(master).appName("lapsewise")
    for key, value in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Timestamps are read and written in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, created for local sessions when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running churn jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="lapsewise-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the checkpoint folder for persisted models and tables.

    Spark gives each session its own subfolder for checkpoints.  Persisted work
    goes beside those, so later sessions find it."""
    base = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")
    path = "/".join([base, "lapsewise", *[p.strip("/") for p in parts if p]])
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for other stores.

    Spark reports local folders as ``file:/...`` or ``file:///...``."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        return "/" + rest.lstrip("/")
    if ":" in path.split("/", 1)[0]:
        return None
    return path


def folder_key(folder: str) -> str:
    """A stable name for an input folder: absolute when local, as given otherwise."""
    local = local_path(folder)
    return os.path.abspath(local) if local is not None else folder
