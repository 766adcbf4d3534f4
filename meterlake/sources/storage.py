"""File utilities for jobs, supporting any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Fully qualify `location` so the catalog does not resolve it relative to its warehouse."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly inside `folder`, or return an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list file paths relative to `folder`, skipping hidden and metadata entries."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    files = []
    for status in file_system.listStatus(path) if file_system.exists(path) else []:
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory():
            files += [
                f"{name}/{subpath}" for subpath in data_files(spark, f"{folder}/{name}")
            ]
        else:
            files.append(name)
    return files


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within its file system, creating the target's parents."""
    file_system, path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"cannot move {source} to {target}")


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_nonempty_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` exists and is not empty."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.exists(path) and file_system.listStatusIterator(path).hasNext()


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def create_marker(spark: SparkSession, marker: str) -> None:
    """Create an empty marker file and its parents if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, marker)
    file_system.createNewFile(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def remove_folder_if_no_data(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller just created, if it contains no data files."""
    if not data_files(spark, folder):
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. Fails if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
