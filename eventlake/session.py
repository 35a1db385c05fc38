"""Session settings the library relies on, and the shared work folder for jobs that write."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes. Times are UTC; JSON objects with a repeated key keep
# the last value, as common JSON readers do.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that suit the jobs at scale; callers may override them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library's rules depend on to an existing session.

    Also ships this package to the executors' Python workers (as ``--py-files`` would), once per
    Spark context, so that pandas functions defined here can be unpickled there.
    """
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED_FLAG = "spark.eventlake.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the context's Python files, once."""
    context = spark.sparkContext
    if context.getConf().get(_SHIPPED_FLAG, None) == "true" or spark.conf.get(_SHIPPED_FLAG, None) == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="eventlake-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(archive_dir, "eventlake"), "zip", root_dir=os.path.dirname(package_dir), base_dir="eventlake"
    )
    context.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")


def build_session(master: str | None = None, app_name: str = "eventlake", **conf: str) -> SparkSession:
    """Create (or get) a session with the required and recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **REQUIRED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for key, value in {**settings, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. In local mode, when it is unset, a fresh
    folder is created and recorded in the session so later calls reuse it.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return plain_local(root).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="eventlake-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def plain_local(location: str) -> str:
    """A ``file:`` URI as a plain path; other locations unchanged."""
    if location.startswith("file://"):
        return location[len("file://"):]
    if location.startswith("file:"):
        return location[len("file:"):]
    return location


def is_local(location: str) -> bool:
    """True for a path on this machine's file system (no URI scheme)."""
    return "://" not in location and not location.startswith("file:")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if is_local(path):
        os.makedirs(path, exist_ok=True)
    return path
