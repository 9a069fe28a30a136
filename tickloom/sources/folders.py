"""Shared temporary storage and file utilities for Hadoop-compatible filesystems."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import is_local


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder instead, for as long as the process runs.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = _create_temp_folder()
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/tickloom-{uuid.uuid4().hex}"


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that they survive executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def written_out(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new folder so that Spark plans joins with accurate size statistics."""
    folder = folder or new_run_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``written_out`` wrapper whose output is deleted on exit. Checkpoint any results needed afterwards."""
    folder = RunOwnedFolder(spark, new_run_folder(spark))
    try:
        yield lambda rows: written_out(rows, f"{folder.path}/{uuid.uuid4().hex}")
    finally:
        folder.remove()


class RunOwnedFolder:
    """A folder created by the current run. The library deletes no other folders from storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self.path = spark, path

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


class Draft:
    """A unique staging ``path``, hidden from readers of ``parent``. Unpublished data is deleted on exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._hidden = RunOwnedFolder(spark, f"{parent}/_draft-{uuid.uuid4().hex}")
        self.path = f"{self._hidden.path}/rows"

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *exc_info) -> None:
        self._hidden.remove()

    def publish(self, target: str, subfolder: str = "") -> RunOwnedFolder:
        """Atomically rename the staged output, or one of its subfolders, to the new path ``target``."""
        move(self._spark, f"{self.path}/{subfolder}", target)
        return RunOwnedFolder(self._spark, target)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_mounted_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local disk or network share, rather than HDFS or an object store."""
    return _qualify_path(spark, path).startswith("file:")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within one filesystem. ``target`` must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (
        fs.mkdirs(target_path.getParent())
        and fs.rename(_get_filesystem_and_path(spark, source)[1], target_path)
    ):
        raise OSError(f"Cannot move {source} to {target}")


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted relative paths under ``folder`` matching the glob ``pattern``; empty if the folder is missing."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(glob_path) or ())
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def get_last_path(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the base name of the last ``list_paths`` match, or None, without fetching the others from the JVM."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = fs.globStatus(glob_path)
    return statuses[-1].getPath().getName() if statuses else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def overlap(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths are equal or one contains the other."""
    first, second = (_qualify_path(spark, path) for path in (one, other))
    return first.startswith(second) or second.startswith(first)


def _create_temp_folder() -> str:
    temp_folder = tempfile.mkdtemp(prefix="tickloom-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
