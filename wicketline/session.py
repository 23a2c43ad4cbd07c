"""Where jobs put their output when the caller gives no explicit path.

Jobs that write (landing, seven tables, warehouse loads, stream checkpoints) take their
output paths as arguments. The query wrappers that take only ``(spark, root)`` place
their output in a fresh folder under the shared folder named by the session's
``spark.checkpoint.dir``, which on a cluster is storage every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When it is unset and Spark runs in local mode (tests, a laptop), a private temporary
    folder is created and set as the checkpoint folder; on a cluster an unset value is an
    error, because a machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="wicketline-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(CHECKPOINT_KEY, root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(shared_root(spark), "wicketline", job, uuid.uuid4().hex)
