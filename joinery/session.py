"""Spark session defaults and the shared work folder.

Jobs that persist output or cut lineage write under the folder the cluster names in
``spark.checkpoint.dir``.  Only on a local master, when that setting is unset, do we create a
private folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "joinery", **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session; on a local master with nothing configured, a private folder is
    created and registered.  A cluster without a checkpoint directory is refused: a folder on one
    machine would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="joinery-")
    sc.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the work folder for one run of one job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/joinery-output/{name}/{stamp}-{uuid.uuid4().hex[:8]}"
