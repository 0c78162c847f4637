"""Session settings the jobs rely on, and the shared folder they write scratch data to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct answers or a sane plan at scale.
# Time zone: all calendar logic (months, dates, weekdays) is defined in UTC.
# Adaptive execution: runtime broadcast decisions from real sizes, partition
# coalescing after selective filters, and splitting of skewed join partitions
# (one movie can hold a tenth of all ratings).
# Task sizes: ratings take ten to thirty times more memory in a sort or an aggregate
# than in files and shuffles. With the default sizes, tasks hold gigabytes and spill
# them; the many first partitions let shuffles of any size keep to the smaller one.
# A join partition above 16 MB (one movie's ratings) is split as well, not only above 256 MB.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings in ``REQUIRED_CONF`` to ``spark`` and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session may name none; then a fresh local folder becomes its checkpoint
    directory. On a cluster that would be a folder other machines cannot see, so an
    unset folder raises instead.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="cinestar-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/cinestar-runs/{name}-{uuid.uuid4().hex[:12]}"


def home_dir(spark: SparkSession, root: str, name: str) -> str:
    """Where ``name`` is kept for the input tables in ``root``, the same folder on every run."""
    root = root.rstrip("/")
    return f"{shared_dir(spark)}/cinestar-tables/{root.rsplit('/', 1)[-1]}-{hashlib.sha256(root.encode()).hexdigest()[:12]}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
