"""Spark session defaults and the shared storage folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are designed for.  UTC only affects display and
# string casts: all slice arithmetic runs on epoch seconds.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

STORAGE_CONF = "spark.wattflow.storage.dir"


def build_session(master: str | None = None, app_name: str = "wattflow",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables written by the jobs.

    Uses ``spark.wattflow.storage.dir`` when set, else the cluster's
    ``spark.checkpoint.dir``.  Only a local-mode session with neither set gets
    a fresh folder of its own, which also becomes its checkpoint folder; a
    cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    for key in (STORAGE_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            if not sc.getCheckpointDir():
                sc.setCheckpointDir(f"{value.rstrip('/')}/checkpoints")
            return value.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="wattflow-")
        sc.setCheckpointDir(folder)
        spark.conf.set(STORAGE_CONF, folder)
        return folder
    raise RuntimeError(
        "no shared folder for written tables: set spark.checkpoint.dir "
        f"or {STORAGE_CONF} to a folder all executors can reach")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the storage root for one job run."""
    return f"{storage_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """``df.checkpoint`` into the shared folder, resolving that folder first.

    Cuts the lineage with a reliable checkpoint, so a lost executor does not
    force recomputing everything upstream.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def dealt(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt by columns to the session's number of shuffle partitions.

    The fixed number keeps partitions small that later steps make many times larger;
    Spark would merge them by their size before those steps.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that do not need each other at the same time; return their results in order.

    Each step starts Spark jobs of its own, so while one is planned or committed the others
    use the cores.  Steps must write to different folders, since Spark's writers share a
    temporary folder in the one they write to.  All steps end before an error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Python functions of the jobs run on executors, and stateful ones also start in a
    Python process beside the driver.  A zip of the package is added with
    ``addPyFile`` (Spark ships it to executors) and put on the ``PYTHONPATH``
    that the session hands to the Python processes it starts.
    """
    if spark.conf.get("spark.wattflow.package.shipped", "false") == "true":
        return
    import wattflow
    package_dir = os.path.dirname(os.path.abspath(wattflow.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="wattflow-pkg-"), "wattflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc = spark.sparkContext
    sc.addPyFile(archive)
    current = sc.environment.get("PYTHONPATH", "")
    sc.environment["PYTHONPATH"] = archive + (os.pathsep + current if current else "")
    spark.conf.set("spark.wattflow.package.shipped", "true")
