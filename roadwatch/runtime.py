"""Session-level helpers: where jobs keep intermediate tables and checkpoints.

Jobs that cut lineage (staged parse results, stream checkpoints) write under
the folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage that survives the loss of any executor.  Only a local-mode session
without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and stream checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set and Spark runs in local mode, a fresh folder is made
    and registered as the checkpoint directory; on a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    sc_dir = sc.getCheckpointDir()
    if sc_dir:
        # The context appends a per-application subfolder; use its parent.
        return sc_dir.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that stage tables or checkpoint streams"
        )
    local = tempfile.mkdtemp(prefix="roadwatch-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root}/roadwatch/{purpose}/{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back, where several steps need it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run made with :func:`scratch_path`.

    Only for folders the calling job created itself in the same run; never
    for a path that came from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its folders) on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder of any Hadoop file system; none if it doesn't exist."""
    if not path_exists(spark, folder):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
