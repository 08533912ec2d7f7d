"""Where jobs keep the tables they write when no location is given.

A cluster names its shared folder in `spark.checkpoint.dir`; jobs write under
it so every executor sees the same files and lineage can be cut by a written
table.  Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from the session settings."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="snapshot-lake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure `DataFrame.checkpoint()` has the shared folder to write to."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared root."""
    return f"{shared_root(spark)}/snapshot_lake/{job}/{uuid.uuid4().hex}"


def layer_paths(base: str) -> dict[str, str]:
    """Roots of the Bronze, Silver and Gold tables of one dataset below `base`."""
    return {layer: f"{base}/{layer}" for layer in ("bronze", "manifests", "silver", "gold", "quarantine")}


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's Hadoop file system."""
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


def partition_folders(spark: SparkSession, root: str, key: str) -> dict[str, str]:
    """The values of a table's first partition column that hold anything, with their folders.

    Lists the folders right below the root, and looks into each no further than
    its first folder or data file: the work follows the number of values, such as dates.
    """
    fs, p = _file_system(spark, root)
    if not fs.exists(p):
        return {}
    found = [s.getPath() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith(f"{key}=")]
    return {unquote(f.getName().split("=", 1)[1]): str(f) for f in found if _holds_rows(fs, f)}


def _holds_rows(fs, path) -> bool:
    below = fs.listStatusIterator(path)
    while below.hasNext():
        if below.next().getPath().getName()[0] not in "_.":  # marks of finished writes and checksums
            return True
    return False


def at_once(spark: SparkSession, jobs: Iterable[Callable[[], object]], threads: int = 8) -> None:
    """Run independent Spark jobs side by side, so that small ones don't wait for each other."""
    with ThreadPoolExecutor(threads) as pool:
        for running in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]:
            running.result()
