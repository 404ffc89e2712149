"""Session helpers: a tuned local session for tools and tests, and the shared output folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for. AQE re-plans joins and coalesces
# shuffle partitions from runtime sizes; image rows are large, so Arrow batches
# stay small.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "spark.retigrade.outputDir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "retigrade") -> SparkSession:
    """A local session with the settings above, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("RETIGRADE_DRIVER_MEMORY", "16g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    try:
        return spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a scratch one only in local mode.

    On a cluster the folder must be a shared one named in ``spark.checkpoint.dir``;
    a machine-local folder would lose checkpoints with the executor that wrote them.
    """
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return spark.sparkContext.getCheckpointDir() or found
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running retigrade jobs")
    scratch = tempfile.mkdtemp(prefix="retigrade-ckpt-")
    spark.sparkContext.setCheckpointDir(scratch)
    return spark.sparkContext.getCheckpointDir() or scratch


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.retigrade.outputDir`` wins; otherwise a folder inside the shared
    checkpoint folder is used.
    """
    try:
        configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/retigrade-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so runs never overwrite each other."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
