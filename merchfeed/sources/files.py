"""Hadoop file system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """List the names of the files and folders directly under `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_exclusive(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, raising `FileExistsError` if it already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, raising `FileExistsError` if `target` already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        if fs.exists(target_path):
            raise FileExistsError(target)
        raise OSError(f"could not move {source} to {target}")


class ManagedFolder:
    """A new, uniquely named folder. These are the only paths that the library deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.path = f"{parent_dir}/{prefix}-{uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)
