"""Resolve which folders make up a stored table's current snapshot.

A folder is a ``full`` write, an ``append``, or a ``merged`` compaction output with a manifest of its
source folders. A merged folder supersedes only those sources, so an append that commits during a
compaction is never lost. If two compactions include the same write, readers use the later one and
fall back to the source folders of the other. Writers therefore need no lock.
"""

import re
import uuid
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import SparkSession

from cellweave.sources import folders

_FOLDER_NAME_PATTERN = re.compile(r"(\d{8,})-(append|full|merged)-(.+)")
_MERGED_FROM = "_MERGED_FROM"


class WriteFolder(NamedTuple):
    """The folder of one table write. A merged folder sorts after all writes that it supersedes."""

    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        """The folder's name."""
        return f"{self.number:08d}-{self.kind}-{self.label}"


class TableListing:
    """A cached listing of a table's writes, plus those committed through this instance since.

    Each folder is checked for a ``_SUCCESS`` marker at most once, and folders superseded by a merged
    folder are not checked.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._attempts = _parse_writes(folders.list_child_names(spark, location))
        self._probed: dict[WriteFolder, bool] = {}
        self._sizes: dict[WriteFolder, int] = {}

    def folder(self, write: WriteFolder) -> str:
        """Return the path of a write's folder."""
        return f"{self._location}/{write.name}"

    def current(self) -> list[WriteFolder]:
        """Return the folders that cover the latest full write and each later append exactly once."""
        newest_first = sorted(self._attempts, reverse=True)
        full_writes = (
            write
            for write in newest_first
            if write.kind == "full" and self._finished(write)
        )
        snapshot, covered, required, base = (
            [],
            set(),
            set(),
            next(full_writes, WriteFolder(0, "", "")),
        )
        for write in newest_first:
            if write < base:
                break
            if write in covered or not self._finished(write):
                continue
            sources = self.holdings(write)
            required |= sources
            if covered.isdisjoint(sources) and min(sources) >= base:
                snapshot.insert(0, write)
                covered |= sources
                base = max(
                    [base, *(source for source in sources if source.kind == "full")]
                )
        if any(
            write >= base and write.kind != "merged" for write in required - covered
        ):
            raise FileNotFoundError(
                f"Folders that {self._location} still needs were removed."
            )
        return snapshot

    def retired(self) -> list[WriteFolder]:
        """Return the committed folders that are not part of the current snapshot."""
        return sorted(filter(self._finished, self._attempts.difference(self.current())))

    def holdings(self, write: WriteFolder) -> frozenset[WriteFolder]:
        """Return a committed write together with all writes that were merged into it."""
        is_merged = write.kind == "merged"
        return (
            _get_merged_writes(self._spark, self.folder(write))
            if is_merged
            else frozenset()
        ) | {write}

    def size(self, write: WriteFolder) -> int:
        """Return the size in bytes of a committed write's folder."""
        if write not in self._sizes:
            self._sizes[write] = folders.get_total_bytes(
                self._spark, self.folder(write)
            )
        return self._sizes[write]

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label was committed, even if it was later compacted."""
        if any(
            write.label == label and self._finished(write) for write in self._attempts
        ):
            return True
        return any(
            source.label == label
            for write in self.current()
            for source in self.holdings(write)
        )

    def begin(self, kind: str, label: str) -> WriteFolder:
        """Return a new write with the next sequence number."""
        return WriteFolder(max(self._attempts, default=(0,))[0] + 1, kind, label)

    def begin_merge(self, writes: Iterable[WriteFolder]) -> WriteFolder:
        """Create a merged folder and its manifest. Once committed, it supersedes ``writes``."""
        sources = sorted(frozenset().union(*map(self.holdings, writes)))
        merged = WriteFolder(
            sources[-1].number, "merged", f"{len(sources):08d}-{uuid.uuid4().hex}"
        )
        manifest = "\n".join(write.name for write in sources)
        folders.write_text(
            self._spark, f"{self.folder(merged)}/{_MERGED_FROM}", manifest
        )
        return merged

    def finish(self, write: WriteFolder) -> None:
        """Record a write that Spark has committed."""
        self._attempts |= {write}
        self._probed[write] = True

    def _finished(self, write: WriteFolder) -> bool:
        if write not in self._probed:
            self._probed[write] = folders.exists(
                self._spark, f"{self.folder(write)}/_SUCCESS"
            )
        return self._probed[write]


def _parse_writes(names: Iterable[str]) -> frozenset[WriteFolder]:
    matches = filter(None, map(_FOLDER_NAME_PATTERN.fullmatch, names))
    return frozenset(
        WriteFolder(int(match[1]), match[2], match[3]) for match in matches
    )


@lru_cache(maxsize=128)
def _get_merged_writes(spark: SparkSession, folder: str) -> frozenset[WriteFolder]:
    """Read a merged folder's manifest. Safe to cache: the folder is uniquely named and immutable."""
    return _parse_writes(
        folders.read_text(spark, f"{folder}/{_MERGED_FROM}").split("\n")
    )
