"""Session settings and the shared folder where jobs keep their stored stages."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

STAGE_ROOT_CONF = "spark.sparkbars.stageRoot"


def build_session(master: str | None = None, app_name: str = "sparkbars",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session tuned for the bar workloads: AQE on, UTC session clock, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, the same one in every session of a cluster.

    ``spark.checkpoint.dir`` names it. (``getCheckpointDir`` gives a new random folder below it for
    each session, where a later session would not find what an earlier one stored.) A local run
    that names none gets a temporary folder; on a cluster, that is an error.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("No shared folder for stored stages: set spark.checkpoint.dir to a folder every executor can reach.")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sparkbars-"))
    return spark.sparkContext.getCheckpointDir()


def stage_root(spark: SparkSession) -> str:
    """Folder of all stored stages: ``spark.sparkbars.stageRoot``, else one below the shared folder."""
    root = spark.conf.get(STAGE_ROOT_CONF, None)
    return root.rstrip("/") if root else f"{shared_folder(spark)}/sparkbars"


def job_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Stage folder of one job over one input folder.

    Keyed by the input folder as it is given, so that runs over different inputs never overwrite
    each other's stages, while a rerun over the same input replaces or extends its own.
    """
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{stage_root(spark)}/{key}/{job}"
