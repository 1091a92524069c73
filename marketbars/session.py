"""Shared-storage work folders taken from the session.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage such as HDFS or an
object store), so any executor can read them and lost executors do not lose
them. A folder is only created here when a local session names none.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set locally if unset."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketbars-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Output folder of the job ``name``.

    With ``source`` (the input the job reads) the folder is the same on every
    run over that input, so a rerun replaces the previous outputs and streams
    resume from their checkpoints; without it the folder is new for each run.
    """
    if source is None:
        return f"{checkpoint_root(spark)}/marketbars/{name}-{uuid.uuid4().hex[:12]}"
    from marketbars import __version__

    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/marketbars/{__version__}/{name}/{digest}"


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the session's shared checkpoint folder (eager).

    Cuts the lineage with files on shared storage, so a lost executor does not
    force recomputing everything upstream.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
