"""Spark session settings and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalescing small shuffle
# partitions, splitting skewed ones, switching to broadcast joins when a side
# turns out small at run time) and UTC so timestamps mean the same everywhere.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "profitlens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster leave ``master`` as None so ``spark-submit`` decides; size
    ``shuffle_partitions`` so one partition of the largest shuffle (the ledger
    resolution) stays around 128-256 MB.
    """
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


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    This is the folder named by ``spark.checkpoint.dir``. Only when a session
    has none and runs in one process (a laptop or a test) is a fresh local folder
    created and registered, so that ``DataFrame.checkpoint()`` works the same
    way. On a cluster such a folder would be a different one on every machine,
    so a missing setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="profitlens-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """Default location of a job's output under the shared folder, e.g. ``output_path(spark, "corporate_scores")``.

    Like Spark's own checkpoints it sits in a folder of the application, so two
    applications never write into each other's tables; within one
    application a rerun replaces its earlier output. Jobs accept an explicit
    path for a permanent location.
    """
    return "/".join([shared_dir(spark), "profitlens", spark.sparkContext.applicationId, *parts])