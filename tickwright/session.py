"""Session settings and the shared work area.

All times in this library are UTC: clock-aligned buckets, dates and formatted text.  The
jobs pin ``spark.sql.session.timeZone`` to UTC before they build a plan.

Jobs that write intermediate tables or streaming checkpoints put them below the folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent (a laptop or a
test) does :func:`work_root` create a local folder and record it in the session.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every job here assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(app_name: str = "tickwright", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


WORK_DIR_KEY = "tickwright.work.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  That setting can only be given when the session
    starts; when it is absent a fresh local folder is created once per session, remembered
    under ``tickwright.work.dir`` and used as the SparkContext checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WORK_DIR_KEY, None)
    if not root:
        if not re.match(r"local(\[[^,\]]*(,[^\]]*)?\])?$", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tickwright-")
        spark.conf.set(WORK_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the work root for one run of one job."""
    return os.path.join(work_root(spark), job, uuid.uuid4().hex)
