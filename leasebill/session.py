"""Session settings the jobs are designed for, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for a cluster run. AQE re-plans joins from runtime sizes (a
# broadcast only happens once a side is measured small), splits skewed join
# partitions, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.files.maxPartitionBytes": "256MB",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or stream state put them under it, so
    that an executor lost mid-job never takes state with it. When the session
    names no checkpoint folder, the session's warehouse folder (which a
    cluster places on shared storage) is used instead.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise ValueError("spark.checkpoint.dir must name a shared folder for jobs that write")
        path = warehouse.rstrip("/") + "/leasebill-shared"
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/leasebill-runs/{job}-{uuid.uuid4().hex[:12]}"
