"""Atomic, versioned writes on a plain file system."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from reeltally.sources import filesystem

logger = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"

_LABEL = r"[A-Za-z0-9_.-]+"
_VERSION_NAME = re.compile(rf"v([0-9]+)-({_LABEL})")


class Version(NamedTuple):
    """A numbered subfolder. The label identifies its contents, such as a delivery name."""

    number: int
    label: str
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """An append-only folder of numbered versions, for a single writer and concurrent readers.

    A version is committed once its marker file exists. An interrupted write leaves a folder without
    the marker, which readers ignore and the next write skips. Versions are never modified or
    deleted, so a reader never sees a mix of two versions.
    """

    spark: SparkSession
    path: str

    def newest_first(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(self._is_complete, self._attempts())

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.newest_first(), None)

    def require_latest(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no complete version")
        return version

    def find(self, label: str) -> Version | None:
        """Return the latest committed version with the given label, if any."""
        candidates = (version for version in self._attempts() if version.label == label)
        return next(filter(self._is_complete, candidates), None)

    @contextmanager
    def commit(self, label: str) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block exits without an error."""
        if not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-', not {label!r}"
            )
        next_number = 1 + max(
            (version.number for version in self._attempts()), default=0
        )
        path = f"{self.path}/v{next_number:06d}-{label}"
        yield path
        filesystem.write_text(self.spark, f"{path}/{COMMIT_MARKER}", "")
        logger.info("Published %s", path)

    def _attempts(self) -> list[Version]:
        matches = map(
            _VERSION_NAME.fullmatch, filesystem.list_names(self.spark, self.path)
        )
        versions = (
            Version(int(m[1]), m[2], f"{self.path}/{m[0]}") for m in matches if m
        )
        return sorted(versions, reverse=True)

    def _is_complete(self, version: Version) -> bool:
        return filesystem.exists(self.spark, f"{version.path}/{COMMIT_MARKER}")
