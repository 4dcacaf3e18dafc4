"""Session-level helpers: where jobs may write, and a session for local runs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write tables or cut lineage put their output under this folder,
    which every executor can reach. It is read from the session. Only when it
    is unset and the session runs in local mode (one machine, so its disk is
    what every executor sees) is a fresh temporary folder set instead; on a
    cluster an unset folder is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="dugout-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_run_name() -> str:
    """A name that no other run of a job has."""
    return uuid.uuid4().hex[:12]


def fresh_output_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{fresh_run_name()}"


@contextmanager
def open_partitions(spark: SparkSession, files: int = 64) -> Iterator[None]:
    """Partitioned writes inside keep up to ``files`` partitions of a task open, so wide rows are neither shuffled nor sorted."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(files))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def local_session(app: str = "dugout", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, ANSI, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
