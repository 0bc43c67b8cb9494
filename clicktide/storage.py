"""Hadoop file system helpers and shared working directories accessible to all executors."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from clicktide.runtime import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves to the same location outside Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, excluding those Spark treats as hidden; empty if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, path)[1], target_path
    ):
        raise OSError(f"could not move {path} to {target}")


def set_modification_times(spark: SparkSession, folder: str, epoch_millis: int) -> bool:
    """Set the modification time of every file in ``folder``. Return false on stores that ignore the request."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    files = [status.getPath() for status in fs.listStatus(hadoop_path)]
    for file in files:
        fs.setTimes(file, epoch_millis, -1)
    return not files or fs.getFileStatus(files[0]).getModificationTime() == epoch_millis


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a locally mounted file system, as opposed to HDFS or an object store."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicktide-"))
    return sc.getCheckpointDir()


def create_work_dir(spark: SparkSession, label: str) -> str:
    """Create a working directory under the shared directory. It is deleted when the application exits."""
    path = f"{get_shared_dir(spark)}/clicktide-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in the shared directory and return a DataFrame that reads it back.

    The data survives executor loss, and Spark knows its actual size when deciding on a broadcast join.
    """
    spark = rows.sparkSession
    path = f"{create_work_dir(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
