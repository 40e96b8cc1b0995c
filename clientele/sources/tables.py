"""Stored tables: full-refresh writes, append-only logs and versioned tables.

Parquet has no transactional merge, and a job must never overwrite the files
it is reading. A :class:`VersionedTable` therefore writes each new state to a
fresh ``version=NNNNNN`` folder and readers pick the newest version whose
write committed (Spark writes ``_SUCCESS`` only after the job commit). A job
that dies mid-write leaves an uncommitted folder that readers ignore, so a
rerun starts from the last good version. Folder listing goes through the
Hadoop ``FileSystem`` of the path, so the same code runs on local disks, HDFS
and object stores.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d{6,})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Full refresh of a table: the whole result replaces what was at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append-only write; earlier files are never rewritten."""
    df.write.mode("append").parquet(path)


class VersionedTable:
    """A table whose every state is a separate committed folder under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        found = []
        for name in list_children(self.spark, self.root):
            m = _VERSION.match(name)
            if m and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                found.append(int(m.group(1)))
        return sorted(found)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path_of(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        """The newest committed version, or ``None`` when the table has none yet."""
        v = self.current_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self.path_of(v))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number.

        The folder is new, so the version being read by ``df``'s own plan is
        never touched. A leftover uncommitted folder of a failed attempt with the
        same number is replaced.
        """
        current = self.current_version()
        nxt = (current or 0) + 1
        df.write.mode("overwrite").parquet(self.path_of(nxt))
        return nxt
