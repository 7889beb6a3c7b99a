"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _glob(spark: SparkSession, folder: str, pattern: str):
    """Return the `FileStatus` entries matching `pattern` under `folder`, sorted by path."""
    escaped_folder = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in folder
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching the glob pattern, relative to `folder`."""
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in _glob(spark, folder, pattern))
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def find_last_matching(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last matching name in sort order, without fetching the others from the JVM."""
    matches = _glob(spark, folder, pattern)
    return matches[-1].getPath().getName() if matches else None


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Fails if `new_path` already exists."""
    fs, source = _resolve_hadoop_path(spark, path)
    target = _resolve_hadoop_path(spark, new_path)[1]
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Fails if it already exists."""
    fs, target = _resolve_hadoop_path(spark, path)
    temp_path = target.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        raise FileExistsError(path)
