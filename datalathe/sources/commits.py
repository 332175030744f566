"""Atomic writes on any Hadoop file system.

Each write goes to a new numbered directory and is committed only once its marker file exists. Nothing is
overwritten, renamed or deleted, so a job that fails mid-write leaves earlier commits intact.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_FOLDER_PATTERN = re.compile(r"(?P<number>\d{8})-(?:(?P<tag>\w+)-)?[0-9a-f]{8}")


class Commit(NamedTuple):
    """A committed write. ``tag`` is a writer-supplied identifier, such as a micro-batch ID."""

    number: int
    tag: str | None
    path: str


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file or directory, or a glob pattern with at least one match."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a directory of modest size to a new path, which may be on another file system."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    )


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def _build_glob_after(number: int) -> str:
    """Build a glob for commit numbers above ``number`` by matching a common prefix followed by a greater digit."""
    digits = f"{number:08d}"
    prefixes = (
        f"{digits[:i]}[{int(digit) + 1}-9]"
        for i, digit in enumerate(digits)
        if digit != "9"
    )
    return "{" + ",".join(prefixes) + "}*"


def list_commits(spark: SparkSession, root: str, after: int = 0) -> list[Commit]:
    """List the commits under ``root``, oldest first. Directories numbered ``after`` or lower are not scanned."""
    markers = matching_paths(
        spark, f"{root}/{_build_glob_after(after)}/{_COMMIT_MARKER}"
    )
    dir_names = sorted(marker.split("/")[-2] for marker in markers)
    matches = filter(None, map(_COMMIT_FOLDER_PATTERN.fullmatch, dir_names))
    return [
        Commit(int(match["number"]), match["tag"], f"{root}/{match[0]}")
        for match in matches
    ]


def commit(
    spark: SparkSession,
    root: str,
    write: Callable[[str], object],
    tag: str | None = None,
    after: int = 0,
) -> str:
    """Call ``write`` on the next directory under ``root``, commit it and return its path. Assumes a single writer.

    Pass a known commit number as ``after`` to speed up the search for the latest commit.
    """
    next_number = (
        max(
            (previous.number for previous in list_commits(spark, root, after)),
            default=after,
        )
        + 1
    )
    dir_name = "-".join(filter(None, (f"{next_number:08d}", tag, uuid.uuid4().hex[:8])))
    if not _COMMIT_FOLDER_PATTERN.fullmatch(dir_name):
        raise ValueError(
            f"A tag may hold only letters, digits and underscores: {tag!r}"
        )
    write(f"{root}/{dir_name}")
    fs, marker = _get_fs_and_path(spark, f"{root}/{dir_name}/{_COMMIT_MARKER}")
    fs.create(marker, False).close()
    return f"{root}/{dir_name}"


def get_latest_output_path(spark: SparkSession, root: str) -> str:
    """Return the path of the latest commit under ``root``."""
    commits = list_commits(spark, root)
    if not commits:
        raise FileNotFoundError(
            f"No finished output under {root}; run the job that writes it first."
        )
    return commits[-1].path
