"""Folders whose tables are replaced all at once.

New files go into folders of their own. What counts is the manifest, a small
file that names them: it is written beside the current one and renamed into
place, so readers see a folder before a write or after it, never in between.
A write that is stopped halfway leaves everything as it was and can be run
again. Files of earlier versions stay where they are, for running readers.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.dates import month_start
from visitledger.session import path_exists, small_tasks

PARTITION_COLUMN = "mes"


class ConcurrentWrite(Exception):
    """Another write published its manifest first; nothing was changed."""


class PublishedFolder:
    """Reads and publishes the manifest of the folder at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _hadoop_path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _file_system(self):
        return self._hadoop_path("manifests").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        if not path_exists(self.spark, f"{self.path}/{folder}"):
            return []
        return [status.getPath().getName() for status in self._file_system().listStatus(self._hadoop_path(folder))]

    def version(self) -> int:
        """The number of the current manifest, 0 before the first."""
        return max((int(name) for name in self._names("manifests") if name.isdigit()), default=0)

    def manifest(self) -> dict:
        """What was published last, and its ``version``."""
        version = self.version()
        if not version:
            return {"version": 0}
        text = self.spark.read.text(f"{self.path}/manifests/{version:012d}", wholetext=True).first()[0]
        return {**json.loads(text), "version": version}

    def publish(self, before: dict, content: dict) -> None:
        """Make ``content`` the current manifest, in a single rename.

        ``before`` is the manifest that it builds on; if another one has been
        published since, this one is refused.
        """
        files, name = self._file_system(), f"{before['version'] + 1:012d}"
        draft = self._hadoop_path(f"manifests/draft-{uuid.uuid4().hex}")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        taken = self.version() != before["version"]
        if taken or not files.rename(draft, self._hadoop_path(f"manifests/{name}")):
            raise ConcurrentWrite(f"{self.path} has changed since this write began")

    def write(self, rows: DataFrame) -> str:
        """Write rows to a new folder, which no manifest names yet."""
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        return folder

    def write_by_month(self, rows: DataFrame) -> dict[str, list[str]]:
        """Write rows to new folders, one for each month of ``Data``.

        The rebalance lets adaptive execution split a large month over several
        tasks and pack small months together, so files stay near the advisory
        size whatever the month sizes are.
        """
        folder = f"data/{uuid.uuid4().hex}"
        with small_tasks(self.spark):
            by_month = rows.withColumn(PARTITION_COLUMN, month_start("Data")).hint("rebalance", PARTITION_COLUMN)
            by_month.write.partitionBy(PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        prefix = f"{PARTITION_COLUMN}="
        return {n.removeprefix(prefix): [f"{folder}/{n}"] for n in self._names(folder) if n.startswith(prefix)}
