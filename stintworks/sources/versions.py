"""Versioned outputs that stay readable while they are replaced.

An output is a directory of versions numbered from ``v000001``. Each write creates a new version and
readers use the latest committed one, so a failed write leaves the previous version in effect. Old
versions are never deleted here, as they may still have active readers.
"""

import json
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from stintworks.sources.paths import (
    children,
    exists,
    is_committed,
    read_file,
    write_file,
)

_VERSIONED, _NOTES = "_VERSIONED", "_NOTES.json"


class UnfinishedOutputError(FileNotFoundError):
    """Raised when a table or extract is missing or has no committed write."""


def create_version(spark: SparkSession, path: str, notes: Mapping | None = None) -> str:
    """Reserve the next version directory by writing ``notes`` as its metadata; return its path."""
    if not is_versioned(spark, path):
        write_file(spark, f"{path}/{_VERSIONED}", b"")
    version_dir = _version_path(path, max(_numbers(spark, path), default=0) + 1)
    write_file(spark, f"{version_dir}/{_NOTES}", json.dumps(dict(notes or {})).encode())
    return version_dir


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is versioned, without listing a potentially large directory."""
    return exists(spark, f"{path}/{_VERSIONED}")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed version, or ``None`` if there isn't one."""
    version_dirs = (
        _version_path(path, version)
        for version in sorted(_numbers(spark, path), reverse=True)
    )
    return next(
        (
            version_dir
            for version_dir in version_dirs
            if is_committed(spark, version_dir)
        ),
        None,
    )


def require_version(spark: SparkSession, path: str) -> str:
    """Return the latest committed version's directory or raise. Partial writes are ignored."""
    if version_dir := latest_version(spark, path):
        return version_dir
    raise UnfinishedOutputError(
        f"{path} is missing or unfinished; run the job that writes it"
    )


def read_version_metadata(spark: SparkSession, version_dir: str) -> dict:
    """Read the metadata stored with a version."""
    return json.loads(read_file(spark, f"{version_dir}/{_NOTES}"))


def _numbers(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name[1:])
        for name in children(spark, path)
        if re.fullmatch(r"v\d{6,}", name)
    ]


def _version_path(path: str, version: int) -> str:
    return f"{path}/v{version:06d}"
