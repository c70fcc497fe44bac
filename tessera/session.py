"""Session-level helpers: the shared work folder and fresh output locations.

Jobs that persist intermediate tables, checkpoints or sink output write below one shared root.
On a cluster this must be a folder every executor can reach, so it is taken from the session's
``spark.checkpoint.dir`` setting. Only a local-mode session without that setting gets a private
temporary root (and has its checkpoint directory set to it).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's job output and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before running jobs "
            "that persist tables or checkpoints"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused location below the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/tessera/{job}/{uuid.uuid4().hex}"
