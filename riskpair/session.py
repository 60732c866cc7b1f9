"""Session-level helpers: the shared work folder and fresh, never-reused paths.

Jobs that must cut lineage or keep versions write into the shared folder that
the cluster names in ``spark.checkpoint.dir``; every write goes to a new
sub-folder, so a job never deletes or overwrites files it did not just make.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_id() -> str:
    """A sortable, unique name for one run: UTC time plus a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder path under the shared folder, unique to this call."""
    return "/".join([shared_dir(spark), "riskpair", *parts, run_id()])
