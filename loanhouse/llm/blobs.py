"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports.

Each task attempt writes to unique file names and returns them as rows. Readers locate files through
those rows, which Spark commits once per task, so they never see files from a failed attempt.
"""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from loanhouse.sources.files import Location


def resolve_url(spark: SparkSession, folder: str) -> str:
    """Return Spark's fully qualified URL for ``folder``, so it resolves the same way on every node."""
    location = Location(spark, folder)
    return location.file_system.makeQualified(location.path).toString()


def create_output_folder(spark: SparkSession, folder: str) -> None:
    """Create the output ``folder``. If it is not empty, raise ``FileExistsError`` instead of clearing it."""
    location = Location(spark, folder)
    if location.count():
        raise FileExistsError(f"{folder} is not empty")
    location.make_folder()


def attempt_file_name(file_index: int, suffix: str) -> str:
    """Build a file name unique to the current task attempt and ``file_index``."""
    task_context = TaskContext.get()
    return f"{task_context.partitionId():07}-{file_index:05}-{task_context.taskAttemptId()}{suffix}"


def create(url: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(url)
    return filesystem.open_output_stream(path, compression=None)


def open_for_reading(url: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(url)
    return filesystem.open_input_file(path)


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    scheme, rest = url.split(":", 1)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
