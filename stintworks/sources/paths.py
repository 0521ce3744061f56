"""Path utilities built on the Hadoop FileSystem API, so they also work on object stores."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in directory ``path``, or return an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_file(spark: SparkSession, path: str, last: int | None = None) -> bytes:
    """Read a small file in full, or only the final ``last`` bytes of a file of any size."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        if last is not None:
            stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - last, 0))
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if ``path`` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker that Spark writes on commit."""
    return exists(spark, f"{path}/_SUCCESS")


def mark_committed(spark: SparkSession, path: str) -> None:
    """Write a ``_SUCCESS`` marker to ``path``."""
    write_file(spark, f"{path}/_SUCCESS", b"")


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/stintworks/{label}-{uuid.uuid4().hex}"
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stintworks-"))
    return sc.getCheckpointDir()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
