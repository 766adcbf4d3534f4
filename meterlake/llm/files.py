"""Helpers for direct file I/O in tasks and for broadcasting vocabularies to executors."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from meterlake.sources import storage

MAX_VOCABULARY_BYTES = 64 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path (not percent-encoded) to an Arrow filesystem and path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def publish_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `location` on success.

    Readers never see partial output from a failed attempt, and a retry overwrites the same file.
    """
    filesystem, path = _resolve_filesystem(location)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` and return its qualified path. Raise `FileExistsError` if it is not empty."""
    if storage.is_nonempty_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(spark, folder)
    return storage.qualify_path(spark, folder)


def read_vocabulary_file(path: str | None, default_filename: str) -> bytes:
    """Read the file at `path`, or `default_filename` in TOKENIZER_DIR if no path is given."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_filename)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to send to every executor")
    return file.read_bytes()


class WorkerSingleton:
    """Lazily builds one instance per Python worker and caches it across tasks.

    The arguments are broadcast, so executors do not need a vocabulary file on local disk.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._shared.value
        if "tool" not in state:
            state["tool"] = self._build(*state["arguments"])
        return state["tool"]
