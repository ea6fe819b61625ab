"""Session settings for running the jobs, and the shared folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution coalesces small shuffles,
# splits skewed join partitions and turns joins against small measured sides into
# broadcast joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Starting points for inputs of about 100 TB on a large cluster: larger scan
# splits; 100,000 initial shuffle partitions, so a reducer of the deduplicating
# aggregation (which shuffles nearly every report) receives about 1 GB; adaptive
# execution then coalesces the small shuffles of aggregated tables towards 128 MB.
LARGE_INPUT_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "100000",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


def build_session(app_name: str = "parcelscope", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job output and lineage cuts: the checkpoint
    folder named by ``spark.checkpoint.dir``, else the SQL warehouse folder.

    A warehouse on a machine's own disk is refused on a cluster, where the other machines
    could not read it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("/", "file:")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder name under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/parcelscope/{job}/run-{uuid.uuid4().hex[:12]}"
