"""Shared working storage for jobs that must write intermediate or final tables.

Jobs that cut lineage or write outputs use the folder the cluster names in ``spark.checkpoint.dir``, so that the
files survive the loss of any executor. Each run writes into a new uniquely named folder, unless the session names a
lasting one in ``spark.fundmart.warehouse.dir``. Only a local-mode session without a checkpoint folder gets a fresh
private one, created here and registered as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session setting that names the lasting folder of the warehouse and the streamed tables.
WAREHOUSE_SETTING = "spark.fundmart.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a private one only for local sessions without it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write their intermediate tables there")
    root = tempfile.mkdtemp(prefix="fundmart-ckpt-")
    # Registered on the context, so later calls (and Spark's own checkpoints) find the same folder.
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if "://" in root:
        return f"{root.rstrip('/')}/fundmart/{job}/{uuid.uuid4().hex}"
    path = os.path.join(root, "fundmart", job, uuid.uuid4().hex)
    os.makedirs(path, exist_ok=True)
    return path


def output_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where ``job`` writes its tables: ``out_dir``, else the session's warehouse folder, else a new folder."""
    return (out_dir or spark.conf.get(WAREHOUSE_SETTING, None) or job_folder(spark, job)).rstrip("/")


def materialize(df, job: str = "materialized"):
    """Cut lineage by writing ``df`` as Parquet to a new folder below the shared checkpoint folder and reading
    it back (never a local checkpoint).

    Unlike ``DataFrame.checkpoint``, which computes the plan once for the action and again to write the
    checkpoint unless it is cached, and stores Java-serialised rows, this computes the plan once and stores
    compressed columns. The written files survive the loss of any executor.
    """
    spark = df.sparkSession
    path = job_folder(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
