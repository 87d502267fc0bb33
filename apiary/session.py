"""Spark session settings the warehouse relies on, and where jobs keep their work."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings that jobs make in the session they are given.  Feed timestamps and keys are UTC.  The
#: JVM never compiles methods above 8000 bytes; without the limit, Spark generates longer ones for
#: the many columns of the feeds, and these run several times slower.
JOB_CONF = {"spark.sql.session.timeZone": "UTC", "spark.sql.codegen.hugeMethodLimit": "8000"}

#: Settings every job expects: those above, ANSI casts, adaptive execution.
RECOMMENDED_CONF = {
    **JOB_CONF,
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "apiary", conf: dict | None = None) -> SparkSession:
    """Creates (or returns) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> None:
    """Makes the settings of ``JOB_CONF`` in a session."""
    for name, value in JOB_CONF.items():
        spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from the session (``spark.checkpoint.dir``).  Only when it is unset, a folder
    under the session's warehouse directory is used and registered as the checkpoint
    directory, so that ``DataFrame.checkpoint()`` works too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
