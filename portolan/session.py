"""Session settings and the shared work folder.

Jobs that write intermediate or output files place them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  When a session has no
checkpoint folder, a local run derives one from the catalog's warehouse folder;
on a cluster that folder may lie on one machine, so the job fails instead.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings for a local session; on a cluster these come from the deployment.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stream state (seen rows, running counts) on local disk with changelog checkpoints,
    # so it is bounded by disk rather than executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "portolan",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session sized for ``cores`` threads."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores)))
    for key, value in {**LOCAL_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a local run sets it from the warehouse folder when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def database_name(purpose: str) -> str:
    """A fresh catalog database name for one run of a job that manages its own tables."""
    return f"{purpose}_{uuid.uuid4().hex[:10]}"
