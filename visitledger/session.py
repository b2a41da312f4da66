"""Spark session settings and shared working folders."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession

# Settings every job relies on: UTC calendar, adaptive execution with skew
# handling, and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# What one task of a job over large tables should get, so that its memory stays the same as they grow.
TASK_ROWS = 250_000
TASK_BYTES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.files.maxPartitionBytes": 32 << 20,
}


def build_session(
    master: str = "local[*]",
    app_name: str = "visitledger",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context or from ``spark.checkpoint.dir``. When
    neither is set, a local session gets a fresh local folder; a cluster,
    whose executors could not share one, gets an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="visitledger-ckpt-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run's tables, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write a DataFrame as Parquet under the checkpoint root and read it back.

    The plan runs once; later passes read columnar files instead of
    recomputing the lineage, and a lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_observed(df: DataFrame, name: str, metrics: dict) -> tuple[DataFrame, dict]:
    """``materialize`` that also returns aggregate metrics gathered while writing.

    ``metrics`` maps names to aggregate columns; they are computed by
    ``observe`` during the same write, so counting costs no extra pass. The
    metrics are exact when ``df`` ends in a shuffle (an aggregation or join):
    the observation then runs in the writing stage, whose partitions Spark
    counts once even when tasks are retried.
    """
    observation = Observation(name)
    observed = df.observe(observation, *[c.alias(k) for k, c in metrics.items()])
    out = materialize(observed, name)
    return out, observation.get


def _in_bytes(size: str) -> int:
    """A size as Spark's settings give it, such as '64MB'."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "_kmgtp".index(unit or "_")


@contextmanager
def small_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Within the block, jobs over ``rows`` rows are dealt out in tasks of a bounded size.

    With a fixed number of shuffle partitions, what a task sorts grows with the
    tables. The block must both build and run its DataFrames. It only makes the
    session's settings finer, and puts them back at its end.
    """
    finer = {k: str(size) for k, size in TASK_BYTES.items() if size < _in_bytes(spark.conf.get(k))}
    partitions = -(-rows // TASK_ROWS)
    if partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        finer["spark.sql.shuffle.partitions"] = str(partitions)
    before = {k: spark.conf.get(k) for k in finer}
    try:
        for k, value in finer.items():
            spark.conf.set(k, value)
        yield
    finally:
        for k, value in before.items():
            spark.conf.set(k, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
