"""Commit log for folder-backed tables.

Each commit is a subfolder `commit=<number>-<kind>-<write id>`, published by an atomic rename. Just
before the rename, its name is written to two pointer files, keyed by commit number and by write ID.
These locate the latest commit and detect replayed writes, so a write never lists the table's history.
"""

import re
from bisect import bisect_left
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.files import HadoopFileSystem

# Commit kinds: append, full overwrite and compaction. The values sort in this order.
ADD, FULL, MERGED = "add", "full", "merged"
_COMMIT_NAME_PATTERN = rf"(\d{{10}})-({ADD}|{FULL}|{MERGED})-([\w-]+)"


class Commit(NamedTuple):
    number: int
    kind: str
    write_id: str

    def __str__(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.write_id}"

    @property
    def supersedes_others(self) -> bool:
        return self.kind != ADD

    def successor_prefix(self) -> str:
        """Return the commit name prefix of the next write."""
        return f"{self.number + 1:010d}"

    @classmethod
    def parse(cls, name: str) -> Self | None:
        match = re.fullmatch(_COMMIT_NAME_PATTERN, name)
        return match and cls(int(match[1]), match[2], match[3])


class CommitLog:
    def __init__(self, fs: HadoopFileSystem, folder: str):
        self._files, self._folder = fs, folder.rstrip("/")

    def path(self, commit: Commit) -> str:
        return f"{self._folder}/commit={commit}"

    def publish(self, staging_path: str, kind: str, write_id: str) -> None:
        """Publish a staging folder as the next commit."""
        latest_commit = self.newest()
        commit = Commit(
            latest_commit.number + 1 if latest_commit else 0, kind, write_id
        )
        self._files.write_text(self._by_number(commit.number), str(commit))
        self._files.write_text(self._by_write(write_id), str(commit))
        self._files.rename(staging_path, self.path(commit))

    def newest(self) -> Commit | None:
        """Find the latest committed write by binary search, skipping a pointer left by an incomplete publish."""

        def is_unused(number: int) -> bool:
            return not self._files.exists(self._by_number(number))

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        last_number = (
            bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_unused)
            - 1
        )
        if last_number < 0:
            return None
        commit = self._noted(self._by_number(last_number))
        return (
            commit
            if commit and self._files.exists(self.path(commit))
            else self._noted(self._by_number(last_number - 1))
        )

    def of_write(self, write_id: str) -> Commit | None:
        """Return the commit for a write ID, even if its folder has since been superseded and deleted."""
        commit = self._noted(self._by_write(write_id))
        if not commit or self._files.exists(self.path(commit)):
            return commit
        has_successor = self._files.exists(self._by_number(commit.number + 1))
        return (
            commit
            if has_successor and self._noted(self._by_number(commit.number)) == commit
            else None
        )

    def history(self) -> list[Commit]:
        """Return all commits whose folders exist, oldest first."""
        partitions = (name.partition("=") for name in self._files.names(self._folder))
        return sorted(
            filter(
                None,
                (
                    Commit.parse(name)
                    for column, _, name in partitions
                    if column == "commit"
                ),
            )
        )

    def live(self) -> list[Commit]:
        """Return the commits in the table's current snapshot, oldest first."""
        latest_commit = self.newest()
        if not latest_commit or latest_commit.kind == FULL:
            return [latest_commit] if latest_commit else []
        commits = self.history()
        return commits[
            max(
                (
                    index
                    for index, commit in enumerate(commits)
                    if commit.supersedes_others
                ),
                default=0,
            ) :
        ]

    def _noted(self, pointer_path: str) -> Commit | None:
        return Commit.parse(self._files.read_text(pointer_path))

    def _by_number(self, number: int) -> str:
        return f"{self._folder}/_numbers/{number}"

    def _by_write(self, write_id: str) -> str:
        return f"{self._folder}/_writes/{write_id}"


def is_replayed_from(first_commit: str, file_path: Column) -> Column:
    """Check whether a stream starting at `first_commit` should read a file.

    Later compactions are skipped because they only duplicate rows the stream has already read.
    """
    if not first_commit:
        return ~(
            file_path.contains(f"-{MERGED}-")
            & file_path.rlike(rf"/commit=\d+-{MERGED}-")
        )
    commit = F.regexp_extract(file_path, f"/commit=({_COMMIT_NAME_PATTERN})/", 1)
    return (commit == first_commit) | (commit > first_commit) & is_replayed_from(
        "", file_path
    )
