"""Where jobs keep checkpoints and saved stages.

The folder comes from the session: ``spark.checkpoint.dir`` (or a directory
already set with ``SparkContext.setCheckpointDir``), which on a cluster must be
a shared file system. Only a local-mode session without one gets a fresh
temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when
    needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="smichut-checkpoints-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on a shared file system; "
            "jobs save stages and checkpoints there"
        )
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs under the checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/runs/{label}-{uuid.uuid4().hex[:12]}"
