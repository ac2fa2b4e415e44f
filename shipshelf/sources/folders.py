"""Folder operations on Hadoop-compatible file systems, and the shared checkpoint folder for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path to a folder that may not exist yet. ``folder / name`` returns a subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def find(self, pattern: str) -> list[tuple[str, ...]]:
        """Return the sorted glob matches under this folder, each as a tuple of relative path segments."""
        fs, path = (self / pattern)._locate()
        depth = pattern.count("/") + 1
        matches = fs.globStatus(path) or []
        return sorted(
            tuple(match.getPath().toString().split("/")[-depth:]) for match in matches
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        fs, path = (self / name)._locate()
        fs.create(path, False).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file in this folder, failing if ``new_name`` already exists."""
        (fs, path), (_, new_path) = (
            (self / file_name)._locate() for file_name in (name, new_name)
        )
        if fs.exists(new_path) or not fs.rename(path, new_path):
            raise OSError(f"can't rename {name} to {new_name} in {self.path}")

    @contextmanager
    def temporary_child(self) -> Iterator["Folder"]:
        """Create a temporary subfolder that is deleted if the block succeeds and kept if it fails."""
        child = self / uuid.uuid4().hex
        fs, path = child._locate()
        fs.mkdirs(path)
        yield child
        fs.delete(path, True)

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> Folder:
    """This application's part of the folder that ``spark.checkpoint.dir`` names.

    Only a local session may do without the setting, since its temporary folder is visible to all its tasks.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="shipshelf-"))
    return Folder(spark, sc.getCheckpointDir())


def resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return a job's output folder: ``output`` if given, otherwise a unique path under the shared folder."""
    return (
        Folder(spark, output)
        if output
        else get_shared_folder(spark) / f"output-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that it is not recomputed and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
