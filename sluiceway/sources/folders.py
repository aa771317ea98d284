"""Read-only helpers for the Hadoop file system that the session is configured to use."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of the direct children of ``directory``, or ``[]`` if it does not exist."""
    path, file_system = _get_path_and_filesystem(spark, directory)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any file or directory."""
    path, file_system = _get_path_and_filesystem(spark, pattern)
    return bool(file_system.globStatus(path))


def literal(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _get_path_and_filesystem(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
