"""Arrays, append-only buffers and a priority queue that spill to disk beyond a memory budget.

Spill files are anonymous and are deleted on close, even if the task is killed. They are private to
a task, so losing an executor only loses the work of its running tasks.
"""

import math
import os
import struct
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from sunloam.llm.arrays import run_offsets

# Memory overhead per array, excluding its data.
_ARRAY_OVERHEAD_BYTES = 128

# Extent header: offset of the previous extent with the same priority (or -1), and size in bytes.
_HEADER_FORMAT = "<qq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


@dataclass(frozen=True)
class SpillContext:
    """A spill directory and the total memory budget shared by all data structures."""

    folder: str
    memory_bytes: int

    @property
    def allowance(self) -> int:
        """The spill threshold for a single data structure, in bytes."""
        return self.memory_bytes // 10

    @property
    def block(self) -> int:
        """The number of items to process per block."""
        return max(self.memory_bytes // 1024, 4)

    def blocks(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )

    def file(self) -> BinaryIO:
        os.makedirs(self.folder, exist_ok=True)
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the spill threshold."""
        if length * np.dtype(dtype).itemsize <= self.allowance:
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class AppendOnlyArray:
    """An array built incrementally, whose final length is not known in advance."""

    def __init__(self, spill_context: SpillContext, dtype: DTypeLike):
        self._scratch, self._dtype = spill_context, dtype
        self._held, self._file = bytearray(), None

    def append(self, items: np.ndarray) -> None:
        self._held += np.asarray(items, self._dtype).tobytes()
        if len(self._held) > self._scratch.allowance:
            self._file = self._file or self._scratch.file()
            self._file.write(self._held)
            self._held.clear()

    def finish(self) -> np.ndarray:
        """Return all items as one array, memory-mapped if they were spilled."""
        if self._file is None:
            return np.frombuffer(self._held, self._dtype)
        with self._file as file:
            file.write(self._held)
            file.flush()
            self._held.clear()
            return np.asarray(np.memmap(file, self._dtype, "r+"))


class SpillingQueue:
    """A bucket priority queue of 64-bit items.

    Within a priority, pushed batches are popped in FIFO order, or LIFO order if ``stacked`` is set.
    When the queue exceeds the spill threshold, each priority's items are written as one extent.
    Each extent links to the previous one, so only one offset per priority stays in memory.
    """

    def __init__(self, spill_context: SpillContext, stacked: bool = False):
        self._scratch = spill_context
        self._stacked = stacked
        self._held: dict[int, deque[np.ndarray]] = defaultdict(deque)
        self._last_extent: dict[int, int] = {}
        self._reading: dict[int, deque[tuple[int, int]]] = {}
        self._held_bytes, self._file = 0, None

    def __contains__(self, priority: int) -> bool:
        return priority in self._held or self._is_on_disk(priority)

    def push(self, priorities: np.ndarray, items: np.ndarray) -> None:
        """Add items, which must already be grouped by priority."""
        bounds = run_offsets(priorities)
        distinct_priorities = priorities[bounds[:-1]].tolist()
        enqueue = deque.appendleft if self._stacked else deque.append
        for priority, (start, end) in zip(
            distinct_priorities, pairwise(bounds.tolist())
        ):
            enqueue(self._held[priority], items[start:end].copy())
        self._held_bytes += items.nbytes + _ARRAY_OVERHEAD_BYTES * len(
            distinct_priorities
        )
        if self._held_bytes > self._scratch.allowance:
            self._spill()

    def pop(self, priority: int, enough: float = math.inf) -> np.ndarray:
        """Pop a priority's items in chunks until at least ``enough`` are read or none remain."""
        chunks, count = [np.empty(0, np.int64)], 0
        while priority in self and count < enough:
            read_from_memory = priority in self._held and (
                self._stacked or not self._is_on_disk(priority)
            )
            chunks.append(
                self._take_held(priority) if read_from_memory else self._read(priority)
            )
            count += len(chunks[-1])
        if self._file and not (self._last_extent or self._reading):
            self._file.close()
            self._file = None
        return np.concatenate(chunks)

    def _is_on_disk(self, priority: int) -> bool:
        return priority in self._last_extent or priority in self._reading

    def _spill(self) -> None:
        self._file = self._file or self._scratch.file()
        offset = self._file.seek(0, os.SEEK_END)
        while self._held:
            priority, chunks = self._held.popitem()
            payload = b"".join(chunks)
            header = struct.pack(
                _HEADER_FORMAT, self._last_extent.get(priority, -1), len(payload)
            )
            self._last_extent[priority] = offset
            offset += self._file.write(header) + self._file.write(payload)
        self._held_bytes = 0

    def _take_held(self, priority: int) -> np.ndarray:
        items = self._held[priority].popleft()
        self._held_bytes -= items.nbytes + _ARRAY_OVERHEAD_BYTES
        if not self._held[priority]:
            del self._held[priority]
        return items

    def _read(self, priority: int) -> np.ndarray:
        """Read up to one block of items from the priority's next extent."""
        extents = self._reading.pop(priority, None) or self._extents(priority)
        offset, size = extents.popleft()
        self._file.seek(offset)
        payload = self._file.read(min(size, 8 * self._scratch.block))
        if len(payload) < size:
            extents.appendleft((offset + len(payload), size - len(payload)))
        if extents:
            self._reading[priority] = extents
        return np.frombuffer(payload, np.int64)

    def _extents(self, priority: int) -> deque[tuple[int, int]]:
        extents = []
        offset = self._last_extent.pop(priority)
        while offset >= 0:
            start = self._file.seek(offset) + _HEADER_BYTES
            offset, size = struct.unpack(_HEADER_FORMAT, self._file.read(_HEADER_BYTES))
            extents.append((start, size))
        return deque(extents if self._stacked else reversed(extents))
