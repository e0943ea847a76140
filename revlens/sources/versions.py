"""Tables that are replaced as a whole: numbered versions, complete only once marked.

A new version is written to a folder of its own and marked at the very end. Readers take the
highest marked version, so a run that stops part-way changes nothing for them, and the next
run starts in a new folder. The mark is this module's own file, so it also works where Spark is
told to write no ``_SUCCESS`` files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_MARK = "_COMPLETE"


def _path(spark: SparkSession, path: str):
    """(file system, path) as Hadoop objects."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def current_version(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """(number, path) of the latest complete version under ``folder``, or (0, None)."""
    files, pattern = _path(spark, f"{folder}/version-*/{_MARK}")
    found = [mark.getPath().getParent() for mark in files.globStatus(pattern) or []]
    numbered = [(int(path.getName().split("-")[1]), path.toString()) for path in found]
    return max(numbered, default=(0, None))


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new version's path, mark it as the current one and return the path."""
    number, _ = current_version(spark, folder)
    path = f"{folder}/version-{number + 1}-{uuid.uuid4().hex}"
    write(path)
    files, mark = _path(spark, f"{path}/{_MARK}")
    files.create(mark, False).close()
    return path
