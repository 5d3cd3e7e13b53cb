"""Session settings and the shared folder jobs write their tables and checkpoints to."""

from __future__ import annotations

import hashlib
import posixpath
import tempfile

from pyspark.sql import SparkSession

# Settings these jobs are tuned for; a cluster's own defaults may add to them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "callpulse", **conf) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession, per_application: bool = False) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Tables and streaming checkpoints that must outlive an executor go there,
    never to a machine-local folder. With ``per_application`` the folder is the
    application's own subfolder of it, which no other application reuses.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    app = spark.sparkContext.getCheckpointDir()
    root = (app or base) if per_application else (base or app)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: set it to a folder every executor shares")
        # In local mode the one machine's disk is what every executor shares.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="callpulse-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def shared_path(spark: SparkSession, *parts: str, per_application: bool = False) -> str:
    return posixpath.join(shared_root(spark, per_application), "callpulse", *parts)


def location_tag(*values: str) -> str:
    """A short stable tag naming outputs derived from the given input locations."""
    return hashlib.sha1("|".join(values).encode()).hexdigest()[:12]
