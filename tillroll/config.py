"""Where jobs keep what they write, and session settings they rely on.

Outputs that must outlive one action (staged tables, reports, stream sinks
and their checkpoints) go under the session's checkpoint folder, which on a
cluster is shared storage that survives the loss of any executor. The folder
is read from ``spark.checkpoint.dir``, or else is the one set with
``setCheckpointDir``; when the session names none, a folder inside the session's warehouse is used and registered as checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

WORK_SUBDIR = "tillroll"
# Bumped whenever the layout of a job's stored outputs or stream state changes,
# so a job never resumes from state written in an older layout.
STATE_LAYOUT = "6"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering one in the warehouse when unset."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    root = root or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for `job` over the given inputs, under the checkpoint folder.

    The same job over the same inputs always gets the same folder, so a
    restarted job finds its committed outputs and stream checkpoints.
    """
    digest = hashlib.sha1("\0".join((STATE_LAYOUT, *inputs)).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{job}/{digest}"
