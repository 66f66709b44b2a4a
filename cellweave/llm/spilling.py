"""Arrays and a priority queue that spill to disk when they exceed their memory budget.

Queues spill to any file system that Arrow can open. Arrays need random access, so they spill only
to a mounted directory, as memory-mapped temporary files.
"""

import heapq
import itertools
import tempfile
import warnings
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyarrow.fs import FileSystem

from cellweave.llm.run_files import LocalRunStore, RemoteRunStore

# Python object overhead of a queued block, measured in items.
_ITEMS_PER_HEADER = 20


@dataclass(frozen=True)
class Memory:
    """A memory budget of ``items`` per data structure, and the ``folder`` to spill to.

    The folder is a mounted path or a URI. If it is None, spilling is disabled.
    """

    items: int
    folder: str | None

    @classmethod
    def spilling_to(cls, location: str, items: int) -> "Memory":
        """Create a budget that spills to a Hadoop location, or warn and disable spilling."""
        parsed = urlparse(location)
        if parsed.scheme in ("", "file"):
            return cls(items, parsed.path)
        uri = (
            parsed._replace(scheme="s3").geturl()
            if parsed.scheme == "s3a"
            else location
        )
        try:
            FileSystem.from_uri(uri)
        except (OSError, pa.ArrowException) as error:
            warnings.warn(
                f"Shards stay in memory, as nothing can spill: {error}", stacklevel=2
            )
            return cls(items, None)
        return cls(items, uri)

    @property
    def mounted(self) -> bool:
        """Whether files in the spill folder can be memory-mapped."""
        return self.folder is not None and not urlparse(self.folder).scheme

    @property
    def block(self) -> int:
        """The number of items to process per block."""
        return max(2, self.items // 8)

    def overflows(self, num_items: int) -> bool:
        """Return whether spilling is enabled and ``num_items`` exceeds the budget."""
        return self.folder is not None and num_items > self.items

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped if it is over budget and the folder is mounted."""
        if not (self.overflows(size) and self.mounted):
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class AppendOnlyArray:
    """A growable array, written block by block when the final length is unknown."""

    def __init__(self, memory: Memory, dtype: DTypeLike):
        self._memory, self._size = memory, 0
        self._values = np.zeros(0, dtype)

    def append(self, block: np.ndarray) -> None:
        """Append a block of values."""
        end = self._size + len(block)
        if end > len(self._values):
            resized = self._memory.zeros(max(end, 2 * self._size), self._values.dtype)
            resized[: self._size] = self.values
            self._values = resized
        self._values[self._size : end], self._size = block, end

    @property
    def values(self) -> np.ndarray:
        """A view of the values appended so far."""
        return self._values[: self._size]


class _SpilledBlock(NamedTuple):
    offset: int
    width: int
    run_end: int


class BlockQueue:
    """A priority queue of integer pairs, pushed and popped in blocks of shape (2, n).

    Pairs of equal priority keep their order. When the memory budget is exceeded, all in-memory
    blocks are spilled as one sorted run, and the heap holds only the header of its next block.
    """

    def __init__(self, memory: Memory):
        self._memory, self._held = memory, 0
        self._runs: LocalRunStore | RemoteRunStore | None = None
        self._clock = itertools.count(1)
        self._heap: list[tuple[int, int, np.ndarray | _SpilledBlock]] = []

    def __bool__(self) -> bool:
        return bool(self._heap)

    def push(self, priority: int, block: np.ndarray, in_front: bool = False) -> None:
        """Enqueue a block after those of equal priority, or before them if ``in_front`` is set."""
        seq = -next(self._clock) if in_front else next(self._clock)
        heapq.heappush(self._heap, (priority, seq, block.copy()))
        self._held += block.shape[1] + _ITEMS_PER_HEADER
        if self._memory.overflows(self._held):
            self._spill()

    def pop(self) -> tuple[int, np.ndarray]:
        """Dequeue up to about one block of the lowest-priority pairs as (priority, pairs)."""
        priority = self._heap[0][0]
        blocks = []
        num_pairs = 0
        while (
            self._heap
            and self._heap[0][0] == priority
            and num_pairs < self._memory.block
        ):
            blocks.append(self._fetch(heapq.heappop(self._heap)[2]))
            num_pairs += blocks[-1].shape[1]
        return priority, np.concatenate(blocks, axis=1)

    def close(self) -> None:
        """Release any spilled runs."""
        if self._runs:
            self._runs.close()

    def _fetch(self, block: np.ndarray | _SpilledBlock) -> np.ndarray:
        if isinstance(block, np.ndarray):
            self._held -= block.shape[1] + _ITEMS_PER_HEADER
            return block
        pairs = self._read(block.offset, 2 * block.width)
        self._resume_run(block.offset + pairs.nbytes, block.run_end)
        return pairs.reshape(2, -1)

    def _spill(self) -> None:
        store_cls = LocalRunStore if self._memory.mounted else RemoteRunStore
        self._runs, entries = self._runs or store_cls(self._memory.folder), sorted(
            self._heap
        )
        self._heap, self._held = [
            entry for entry in entries if isinstance(entry[2], _SpilledBlock)
        ], 0
        run = (
            np.append([priority, seq, block.shape[1]], block)
            for priority, seq, block in entries
            if isinstance(block, np.ndarray)
        )
        self._resume_run(*self._runs.add(run))

    def _resume_run(self, offset: int, run_end: int) -> None:
        if offset < run_end:
            priority, seq, width = (header := self._read(offset, 3)).tolist()
            block = _SpilledBlock(offset + header.nbytes, width, run_end)
            heapq.heappush(self._heap, (priority, seq, block))

    def _read(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._runs.read(offset, 8 * count), np.int64)
