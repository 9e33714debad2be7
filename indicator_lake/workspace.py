"""Where jobs write published tables and intermediate results.

Jobs write under the session's shared checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at storage every executor can reach. On a local master with no such folder set,
a fresh folder is made and registered with ``SparkContext.setCheckpointDir``; on a cluster a
missing setting is an error, because a machine-local folder would be invisible to the other
executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at storage shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="indicator-lake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder for one run of one job."""
    return f"{work_root(spark)}/indicator_lake/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_name(purpose: str) -> str:
    """A catalog table name no other run uses."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"
