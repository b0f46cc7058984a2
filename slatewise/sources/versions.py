"""Crash-safe output versioning: readers still find a complete version if a job fails at any point.

Each version is written to a unique path. Once it is complete, it is published by creating a *manifest*: an empty
file whose name contains a sequence number and the version name. Creating one file is atomic on every file system,
including object stores. Published versions are never deleted; expiry is left to the storage retention policy.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from slatewise.sources.folders import (
    base_name,
    child,
    create_empty_file,
    exists,
    list_names,
    move,
    new_folder,
)

_MANIFEST_PATTERN = re.compile(r"(\d+)-(\w+)\.published")
_SPARK_FILE_PREFIXES = ("part-", "_SUCCESS")


class VersionStore:
    """Manages the versions in a directory. A version may contain several tables, which are replaced atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _manifests(self) -> list[tuple[int, str]]:
        matches = filter(
            None, map(_MANIFEST_PATTERN.fullmatch, list_names(self.spark, self.folder))
        )
        return sorted((int(match[1]), match[2]) for match in matches)

    def published(self) -> list[str]:
        """Return the paths of all published versions, oldest first. Concurrent publishes are ordered by name."""
        return [child(self.folder, name) for _, name in self._manifests()]

    def current(self) -> str:
        """Return the latest version's path. It is immutable, so it is safe to read while others are published."""
        version_paths = self.published()
        if not version_paths:
            raise FileNotFoundError(f"{self.folder} holds no complete version")
        return version_paths[-1]

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a path to write to, and publish it as the current version if the block succeeds."""
        with new_folder(self.spark, self.folder) as version_path:
            yield version_path
        self._publish(version_path)

    def restore(self, version_path: str) -> None:
        """Roll back to an earlier version by writing a new manifest. No data is copied."""
        if version_path not in self.published():
            raise FileNotFoundError(
                f"{version_path} was never published in {self.folder}"
            )
        if version_path != self.current():
            self._publish(version_path)

    def _publish(self, version_path: str) -> None:
        next_sequence = (
            max((sequence for sequence, _ in self._manifests()), default=0) + 1
        )
        create_empty_file(
            self.spark,
            child(
                self.folder, f"{next_sequence:08d}-{base_name(version_path)}.published"
            ),
        )


def get_version_store(spark: SparkSession, path: str) -> VersionStore:
    """Return the version store of an output written through ``replacing``, located in a hidden sibling directory."""
    path, name = str(path).rstrip("/"), base_name(path)
    return VersionStore(spark, f"{path.removesuffix(name)}.{name}.versions")


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return the location of an output's current version: ``path``, unless the job failed before moving it there."""
    latest_paths = get_version_store(spark, path).published()[-1:]
    return next(
        (version_path for version_path in latest_paths if exists(spark, version_path)),
        path,
    )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Publish the block's output, then move it to ``path``, where any tool can read it as a plain directory.

    The previous version is moved back to the version store. Both moves are directory renames; where those are not
    atomic, as on some object stores, use ``VersionStore`` directly. Raises if ``path`` contains unmanaged files.
    """
    store = get_version_store(spark, path)
    existing_names = list_names(spark, path)
    if existing_names and not (
        store.published()
        and all(
            name.startswith(_SPARK_FILE_PREFIXES) or "=" in name
            for name in existing_names
        )
    ):
        raise FileExistsError(
            f"{path} holds files that are no earlier output of this library"
        )
    with store.publishing() as version_path:
        yield version_path
    if exists(spark, path):
        vacated_paths = (
            previous_path
            for previous_path in reversed(store.published())
            if not exists(spark, previous_path)
        )
        move(spark, path, next(vacated_paths, child(store.folder, uuid.uuid4().hex)))
    move(spark, version_path, path)
