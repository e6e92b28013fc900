"""Session settings the operators rely on."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every query needs.  Duplicate JSON keys must parse (the last one
# wins, as the producers' JSON libraries do); all times are UTC.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Runtime settings that suit these jobs at any scale; applied only when the
# session does not set them already.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Only read when a session starts: files of a checkpoint go once no frame uses it.
STARTUP_CONF = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the decoders depend on.

    The duplicate-key setting is read when an expression is analysed, so this
    must run before the query DataFrames are built.
    """
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def get_session(app_name: str = "salesflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, **STARTUP_CONF, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below this folder, so
    it must be on storage every executor can reach.  A session with a local
    master may leave it unset: a temporary folder is then made, recorded in the
    session and removed when the process ends.  On a cluster an unset folder is
    an error, since executors would write to their own disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not (master == "local" or master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="salesflow-checkpoints-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def materialize(df):
    """Write ``df`` once as a reliable checkpoint under ``spark.checkpoint.dir``
    and return a frame reading it back.

    Used where a plan reads the same (narrow) rows more than once, so the
    expensive upstream work - parsing message values - runs once; it also
    cuts lineage, so a lost executor does not replay the parse."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
