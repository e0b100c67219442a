"""Where jobs keep what they write: the session's shared checkpoint folder.

On a cluster the checkpoint folder (``spark.checkpoint.dir``) is storage
every executor and the driver reach, so written tables, stream checkpoints
and lineage cuts all live under it. The library reads that setting; only a
local-mode session without one (a single machine, where a local folder is
shared by every executor thread) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up when the session allows it."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagsift-"))
        else:
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to storage every executor can reach"
            )
    if configured:
        return configured.rstrip("/")
    # Spark checkpoints into a per-context sub-folder of the folder it was given.
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, "reports", "full")``."""
    return "/".join([shared_root(spark), "tagsift", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder (one per run)."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")
