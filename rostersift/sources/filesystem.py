"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import itertools
import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid three Py4J calls per entry.
    statuses = fs.listStatus(hadoop_path)
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0/")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0/") if path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or folder in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def estimate_row_count(df: DataFrame, max_footers: int = 8) -> int:
    """Estimate a Parquet scan's row count from its size and sampled footers; 0 for other inputs."""
    spark = df.sparkSession
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    open_file = _get_jvm_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath
    open_reader = _get_jvm_class(
        spark, "org.apache.parquet.hadoop.ParquetFileReader"
    ).open
    uris = list(itertools.islice(df._jdf.inputFiles(), max_footers))
    if (
        plan_leaves.size() != 1
        or not uris
        or not all(uri.endswith(".parquet") for uri in uris)
    ):
        return 0
    sampled_rows = sampled_bytes = 0
    for uri in uris:
        hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(
            _get_jvm_class(spark, "java.net.URI")(uri)
        )
        file = open_file(hadoop_path, spark._jsc.hadoopConfiguration())
        with closing(open_reader(file)) as reader:
            sampled_rows, sampled_bytes = (
                sampled_rows + reader.getRecordCount(),
                sampled_bytes + file.getLength(),
            )
    return sampled_rows * int(plan_leaves.head().stats().sizeInBytes()) // sampled_bytes


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders. Fails if the file already exists."""
    write_bytes(spark, path, b"")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file and its parent folders. Fails if the file already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def copy_file(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a file as a stream, preserving its modification time. Fails if ``new_path`` exists."""
    src_fs, src_path = _resolve(spark, path)
    dst_fs, dst_path = _resolve(spark, new_path)
    # Bypass the local file system's checksum lookup, which cannot handle every file name.
    src_fs = (
        src_fs.getRawFileSystem() if src_fs.getUri().getScheme() == "file" else src_fs
    )
    with closing(src_fs.open(src_path)) as reader, closing(
        dst_fs.create(dst_path, False)
    ) as writer:
        _get_jvm_class(spark, "org.apache.hadoop.io.IOUtils").copyBytes(
            reader, writer, 2**16
        )
    dst_fs.setTimes(dst_path, src_fs.getFileStatus(src_path).getModificationTime(), -1)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Fails if ``new_path`` exists."""
    fs, src_path = _resolve(spark, path)
    _, dst_path = _resolve(spark, new_path)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Cannot rename {path} to {new_path}")


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Like ``get_qualified_uri``, but without percent-encoding, as Spark expects for paths."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class TemporaryDirectory:
    """A new, uniquely named folder in ``parent``, deleted on close or on application exit.

    This library never deletes anything but the temporary folders created by the current run.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/rostersift-{uuid.uuid4().hex}"
        self._filesystem, self._location = _resolve(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def close(self) -> None:
        """Delete the folder immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
