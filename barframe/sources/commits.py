"""Atomic writes to plain directories.

Spark's overwrite mode deletes the existing files first, so an interrupted job loses data, and it cannot
overwrite a directory that it is reading. Here every write goes to a new directory and becomes visible
only once its commit marker exists. Nothing is ever deleted or renamed.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark.sql import SparkSession

from barframe.sources import filesystem

_WITHDRAWN_PREFIX = "withdrawn-"

Outcome = TypeVar("Outcome")


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since this one read the table."""


def retry_on_conflict(
    operation: Callable[[], Outcome], max_attempts: int = 10
) -> Outcome:
    """Run a read-modify-write operation on a table, retrying on concurrent write conflicts."""
    for _ in range(max_attempts - 1):
        with suppress(ConcurrentWriteError):
            return operation()
    return operation()


class CommitLog:
    """A log of committed writes under a root directory, with a separate version sequence for each kind."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def folders(self, kind: str) -> dict[int, str]:
        """Return the directory of each commit of the given kind, keyed by version in ascending order."""
        return {
            int(name.split("-")[1]): f"{self._root}/{name}"
            for name in self._markers(f"{kind}-")
        }

    @contextmanager
    def writing(self, kind: str, version: int) -> Iterator[str]:
        """Yield a new output directory and commit it if the context exits without an error."""
        prefix = f"{kind}-{version:010d}-"
        name = prefix + uuid.uuid4().hex[:8]
        yield f"{self._root}/{name}"
        if not self._markers(prefix):
            self._mark(name)
            if self._markers(prefix) == [name]:
                return
            # If two writers race to commit, at least the later one sees both markers and aborts.
            self._mark(_WITHDRAWN_PREFIX + name)
        raise ConcurrentWriteError(
            f"{kind} {version} of {self._root} was written by someone else"
        )

    def _markers(self, prefix: str) -> list[str]:
        names = set(filesystem.list_child_names(self._spark, f"{self._root}/_commits"))
        return sorted(
            name
            for name in names
            if name.startswith(prefix) and _WITHDRAWN_PREFIX + name not in names
        )

    def _mark(self, name: str) -> None:
        filesystem.create_empty_file(self._spark, f"{self._root}/_commits/{name}")
