"""Build settings: the reporting clock and where a build keeps its tables.

Every time-relative measure (trailing 7/30/90-day windows, recency, tenure,
freshness) is computed against an explicit ``as_of`` instead of the wall clock,
so a rebuild over the same input gives the same answer.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession

#: Reporting clock used when the caller gives none: the end of the daily load
#: window that closes the 2025 trading year.
DEFAULT_AS_OF = datetime(2026, 1, 1, 6, 0, 0)

AS_OF_CONF = "clientele.as_of"


@dataclass(frozen=True)
class Clock:
    """``as_of`` is the instant payments are measured from; ``today`` is its date.

    Order and session windows start at midnight of ``today``; payment windows
    start at ``as_of`` itself.
    """

    as_of: datetime = DEFAULT_AS_OF

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def today_start(self) -> datetime:
        return datetime(self.as_of.year, self.as_of.month, self.as_of.day)


def clock_for(spark: SparkSession, as_of: datetime | None = None) -> Clock:
    """The clock of a run: an explicit ``as_of``, else the ``clientele.as_of`` setting, else the default."""
    if as_of is not None:
        return Clock(as_of)
    configured = spark.conf.get(AS_OF_CONF, None)
    if configured:
        return Clock(datetime.fromisoformat(configured))
    return Clock()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the ``spark.checkpoint.dir`` setting, else from the checkpoint
    directory already registered on the context. Only a local-mode session
    with neither gets a fresh private folder, registered as its checkpoint
    directory; a cluster session must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder (for example on HDFS or object storage)"
        )
    folder = tempfile.mkdtemp(prefix="clientele-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one run's tables."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the checkpoint root."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
