"""Storage for a queue's spilled sorted runs: a mounted directory, HDFS or an object store.

Runs are laid out contiguously in a single range of byte offsets. Each run is written once and read
sequentially from its start.
"""

import bisect
import os
import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

# Read-ahead buffer size for each remote run, since request overhead far outweighs transfer cost.
_BUFFER_BYTES = 256 << 10


class LocalRunStore:
    """Stores runs in one anonymous temporary file, deleted on close or if the task is killed."""

    def __init__(self, directory: str):
        self._file = tempfile.TemporaryFile(dir=directory)

    def add(self, chunks: Iterable[np.ndarray]) -> tuple[int, int]:
        """Write a run and return its start and end offsets."""
        start = self._file.seek(0, os.SEEK_END)
        self._file.writelines(chunks)
        return start, self._file.tell()

    def read(self, offset: int, size: int) -> bytes:
        """Read the next ``size`` bytes of the run whose current read position is ``offset``."""
        self._file.seek(offset)
        return self._file.read(size)

    def close(self) -> None:
        """Close the file, deleting all runs."""
        self._file.close()


class RemoteRunStore:
    """Stores one file per run in a new directory under a URI. Needs no append or seek support."""

    def __init__(self, uri: str):
        self._system, parent = FileSystem.from_uri(uri)
        self._folder = f"{parent}/runs-{uuid.uuid4().hex}"
        self._system.create_dir(self._folder)
        self._bounds = [0]
        self._streams: list[pa.NativeFile] = []

    def add(self, chunks: Iterable[np.ndarray]) -> tuple[int, int]:
        """Write a run and return its start and end offsets."""
        path = f"{self._folder}/{len(self._streams)}"
        start = self._bounds[-1]
        with self._system.open_output_stream(path, buffer_size=_BUFFER_BYTES) as file:
            self._bounds.append(
                start + sum(file.write(chunk.tobytes()) for chunk in chunks)
            )
        self._streams.append(
            self._system.open_input_stream(path, buffer_size=_BUFFER_BYTES)
        )
        return start, self._bounds[-1]

    def read(self, offset: int, size: int) -> bytes:
        """Read the next ``size`` bytes of the run whose current read position is ``offset``."""
        return self._streams[bisect.bisect(self._bounds, offset) - 1].read(size)

    def close(self) -> None:
        """Close all streams and delete the run directory."""
        for stream in self._streams:
            stream.close()
        self._system.delete_dir(self._folder)
