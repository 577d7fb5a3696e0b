"""Session helpers shared by the jobs, the command line and the tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Skip capturing the Python call site of every DataFrame call; building the
    # whole-audit plan makes thousands of such calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Lets HotSpot compile generated methods over its 8000-byte limit.  The log
# filters (routine-message patterns and timestamp shapes in one predicate)
# generate such a method, which otherwise runs interpreted at a fraction of
# the speed.  Cluster configurations should carry the same flag.
JIT_OPTIONS = "-XX:-DontCompileHugeMethods"


def session_conf(shuffle_partitions: int | None = None, extra: dict | None = None) -> dict:
    """The settings a session is built with: defaults, then the caller's, which win.

    The JIT flag is added only where the caller names no JVM options of its own.
    """
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for side in ("driver", "executor"):
        conf.setdefault(f"spark.{side}.extraJavaOptions", JIT_OPTIONS)
    return conf


def build_session(master: str | None = None, app_name: str = "fleetscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the audit jobs assume.

    JVM options apply only when this call starts the JVM; a session that
    already exists (as under spark-submit) keeps its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in session_conf(shuffle_partitions, extra).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh folder for tables and stream checkpoints written by one run.

    It lives under the shared folder named by ``spark.checkpoint.dir`` so that
    every executor sees it and lost executors can be replaced.  Only a local
    session may fall back to a private temporary folder when the setting is
    missing; a cluster session without it is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="fleetscope-")
        spark.conf.set("spark.checkpoint.dir", root)
    return os.path.join(root, "fleetscope", f"{purpose}-{uuid.uuid4().hex}")
