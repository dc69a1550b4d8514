"""Session settings and the shared working folder of the jobs.

Times in this data model are wall-clock times stored as UTC-labelled
timestamps, so every job runs with the session time zone pinned to UTC;
otherwise date parts and hours would shift with the machine's zone.

Jobs that must materialise a table (Silver, the fact, staged upserts) write it
below the cluster's shared checkpoint folder (`spark.checkpoint.dir`). Only a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


#: Settings that the jobs need whatever session they are given.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Rows of a month-partitioned table go straight to the file of their month. Without this
    # Spark first sorts all rows of a task by month, which spills once they outgrow memory.
    "spark.sql.maxConcurrentOutputFileWriters": "100",
    # The JVM never compiles a method of more than 8,000 bytes of code. Cleaning a request row
    # generates a larger one; below this limit Spark cuts such work into several methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

#: Folders that `new_work_dir` named in this process.
_MADE: set[str] = set()


def build_session(master: str | None = None, app_name: str = "civicflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured for the pipeline: UTC, AQE, no UI."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = SETTINGS | {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on."""
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        return spark.conf.get(key, None)
    except Exception:
        return None


def session_id(spark: SparkSession) -> str:
    """Identifier of the running application (classic or connected session)."""
    app = _conf(spark, "spark.app.id")
    if app:
        return app
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return str(id(spark))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables and streaming checkpoints.

    Uses the cluster's `spark.checkpoint.dir`. A local session without one gets
    a new folder, registered as its checkpoint folder.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = _conf(spark, "spark.master") or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="civicflow-")
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name below the shared root (created by the first write)."""
    root = shared_root(spark).rstrip("/")
    path = posixpath.join(root, "civicflow", f"{purpose}-{uuid.uuid4().hex[:12]}")
    _MADE.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made with `new_work_dir`; other folders stay."""
    if path not in _MADE:
        raise ValueError(f"not a working folder of this run: {path}")
    _MADE.remove(path)
    try:
        jvm = spark.sparkContext._jvm
    except Exception:
        return
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
