"""Session construction and the shared working folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces shuffle partitions at runtime, skew handling splits hot keys,
# and UTC keeps day arithmetic independent of the machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "platterstat",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Jobs write intermediate tables, result folders and stores below it, so
    every executor sees them and a lost executor can be replaced. The folder
    comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
    Only a local-mode session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="platterstat-"))
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its
    lineage, so later uses read the same rows instead of recomputing them."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_as_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it
    from there. For large tables: packed columns take a fraction of the room of a
    checkpoint's rows, and later uses read only the columns they need."""
    spark = df.sparkSession
    path = new_run_dir(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of a job, unique so runs never collide."""
    return os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex)
