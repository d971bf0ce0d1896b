"""Session-level settings the jobs rely on.

Jobs that write data (landing files, tables, streaming checkpoints) keep it
under the shared folder the cluster names in ``spark.checkpoint.dir``.  On a
local session without that setting a fresh temporary folder is created and
set; on a cluster the setting is required.
"""

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="passcast-"))
    return spark.sparkContext.getCheckpointDir()


def checkpointed(frame: DataFrame) -> DataFrame:
    """The rows as stored in the shared folder, without their lineage."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(frame.sparkSession))
    return frame.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that holds it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def job_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A stable folder for one job over one folder of input tables.

    Reruns of the same job over the same inputs reuse it, so a rerun
    overwrites its own partitions instead of piling up copies.
    """
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/passcast/{digest}/{job}"
