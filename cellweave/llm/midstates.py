"""SHA-256 Merkle trees whose parent nodes cache the hash midstate before each child.

To recompute a parent with one child replaced, hashing resumes from that slot's midstate with the
replacement and its right siblings. Left siblings are not rehashed.
All digests are lowercase hex.
"""

import hashlib
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from cellweave.llm.arrays import build_struct_array

_DIGEST_CHARS = 64


class ParentNode:
    """An internal node that hashes its children and caches the midstate before each one."""

    def __init__(self, children: Sequence[bytes]):
        state = hashlib.sha256()
        self._states = []
        self._children = b"".join(children)
        for child in children:
            self._states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def left_of(self, slot: int) -> bytes:
        """Return the concatenated sibling digests before ``slot``."""
        return self._children[: slot * _DIGEST_CHARS]

    def right_of(self, slot: int) -> bytes:
        """Return the concatenated sibling digests after ``slot``."""
        return self._children[(slot + 1) * _DIGEST_CHARS :]

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """Recompute this node's digest with ``replacement`` as the child at ``slot``."""
        state = self._states[slot].copy()
        state.update(replacement + self.right_of(slot))
        return state.hexdigest().encode()


class Tile:
    """A Merkle subtree over consecutive nodes, plus its ancestors up to the root.

    Runs of ``arity`` nodes are hashed into parents until one node remains and there are at least
    ``min_height`` levels. ``upper_siblings`` holds the left and right siblings at each higher level.
    """

    def __init__(
        self,
        digests: Sequence[bytes],
        arity: int,
        min_height: int = 0,
        upper_siblings: Iterable[tuple[bytes, bytes]] = (),
    ):
        # _seats holds (parent, slot) pairs. _routes has one index into it per bottom node and level.
        self._seats: list[tuple[ParentNode, int]] = []
        positions, levels = np.arange(len(digests)), []
        while len(digests) > 1 or len(levels) < min_height:
            parents = [
                ParentNode(digests[i : i + arity])
                for i in range(0, len(digests), arity)
            ]
            levels.append(len(self._seats) + positions)
            self._seats += [
                (parents[i // arity], i % arity) for i in range(len(digests))
            ]
            digests, positions = [
                parent.digest for parent in parents
            ], positions // arity
        self.top = digest = digests[0]
        for left, right in upper_siblings:
            parent = ParentNode(_split_digests(left + digest + right))
            levels.append(np.full(len(positions), len(self._seats)))
            self._seats.append((parent, len(left) // _DIGEST_CHARS))
            digest = parent.digest
        self._routes = np.array(levels, np.int64).reshape(len(levels), len(positions)).T

    def fold(self, position: int, replacement: bytes) -> bytes:
        """Recompute the root with ``replacement`` as the bottom node at ``position``."""
        for index in self._routes[position].tolist():
            parent, slot = self._seats[index]
            replacement = parent.fold(slot, replacement)
        return replacement

    def proofs(self) -> pa.ListArray:
        """Return each bottom node's ``left`` and ``right`` siblings at every level to the root."""
        siblings = build_struct_array(
            left=pa.array(
                [parent.left_of(slot) for parent, slot in self._seats], pa.string()
            ),
            right=pa.array(
                [parent.right_of(slot) for parent, slot in self._seats], pa.string()
            ),
        )
        num_nodes, height = self._routes.shape
        offsets = height * np.arange(num_nodes + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, siblings.take(self._routes.ravel()))


def _split_digests(data: bytes) -> list[bytes]:
    return [data[i : i + _DIGEST_CHARS] for i in range(0, len(data), _DIGEST_CHARS)]
