"""Spark session settings and the shared working folder.

Every job in this package is a plain DataFrame plan, so it runs unchanged on a
laptop (``local[*]``) or a cluster. The settings below are the ones the jobs
rely on: adaptive execution (runtime broadcast of small sides, skew splitting,
partition coalescing) and a UTC session clock. The clock matters little,
because every time in the click logs is zone-free (``TIMESTAMP_NTZ``), but it
keeps printed values stable.

Jobs that must cut lineage or stage intermediate tables write under the
session's checkpoint folder (``spark.checkpoint.dir``), which a cluster points
at shared storage. A folder of our own is only made when none is configured
and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "clicktrends",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """The session with these settings while the block runs, then with its own again."""
    own = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in own.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def share_file_listing(spark: SparkSession) -> None:
    """Have long lists of files looked up by a few tasks a core, unless the session has a number of its own.

    By default Spark starts a task for each file of a list, up to 10,000, which
    takes far longer than looking the files up. The setting stays, as a stream
    reads it again for every batch.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(4 * spark.sparkContext.defaultParallelism))


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and staged tables, shared by all executors.

    Uses the session's checkpoint folder. Only a local-mode session without one
    gets a fresh temporary folder, which then becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3A, ...) so lineage can be cut and intermediate tables staged")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicktrends-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
