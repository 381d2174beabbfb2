"""Atomic writes to a plain folder, for jobs that must be safe to retry.

Each write goes to its own folder and becomes visible once an empty marker file with its name exists. Nothing is
renamed, overwritten or deleted, so writes are also atomic on object stores. Concurrent writers to the same folder
are not supported.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse.sources.filesystem import FileSystem

_MARKER_DIR = "_commits"
_LABEL_PATTERN = re.compile(r"[\w-]+", re.ASCII)


@dataclass(frozen=True)
class Commit:
    """A single write. A ``full`` commit supersedes all earlier commits; any other commit is incremental."""

    root: str
    number: int
    full: bool
    label: str
    attempt: str

    @classmethod
    def from_marker(cls, root: str, marker: str) -> "Commit":
        number, kind, label, attempt = marker.rpartition("/")[2].split(".")
        return cls(root, int(number), kind == "full", label, attempt)

    @property
    def name(self) -> str:
        return f"{self.number:010d}.{'full' if self.full else 'part'}.{self.label}.{self.attempt}"

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"


class CommitLog:
    """A folder of numbered commits, created on the first commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._files = FileSystem(spark, root)

    def history(self) -> list[Commit]:
        markers = self._files.glob(self.root, f"{_MARKER_DIR}/[0-9]*")
        return [Commit.from_marker(self.root, marker) for marker in markers]

    def current(self) -> list[Commit]:
        """Return the commits in the current snapshot: the latest full commit and all later ones."""
        history = self.history()
        last_full_number = max(
            (commit.number for commit in history if commit.full), default=0
        )
        return [commit for commit in history if commit.number >= last_full_number]

    def superseded(self) -> list[Commit]:
        """Return the commits that are no longer read, whose folders a retention job may delete."""
        current = set(self.current())
        return [commit for commit in self.history() if commit not in current]

    def has_label(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed, in which case a retry must skip it."""
        return label is not None and bool(
            self._files.glob(self.root, f"{_MARKER_DIR}/[0-9]*.*.{label}.*")
        )

    @contextmanager
    def commit(self, label: str | None = None, full: bool = False) -> Iterator[Commit]:
        """Yield a pending commit. Data written under its ``path`` is committed only if the block succeeds."""
        if label is not None and not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-', unlike {label!r}"
            )
        commit = Commit(
            self.root,
            self._last_number() + 1,
            full,
            label or "run",
            uuid.uuid4().hex[:12],
        )
        yield commit
        if self._last_number() >= commit.number:
            raise RuntimeError(
                f"Another job wrote to {self.root} meanwhile; this write was not committed"
            )
        self._files.create_file(f"{self.root}/{_MARKER_DIR}/{commit.name}")

    def note(self, label: str) -> None:
        """Record ``label`` with an empty commit."""
        with self.commit(label):
            pass

    def _last_number(self) -> int:
        return max((commit.number for commit in self.history()), default=0)
