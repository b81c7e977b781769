"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous temporary files scoped to one task attempt. They are deleted when it ends
and a retry starts from scratch, so losing an executor loses no shared state.
"""

from __future__ import annotations

import heapq
import os
import tempfile
from collections import deque
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np


@dataclass(frozen=True)
class MemoryBudget:
    """Spill settings: each structure holds up to ``memory_bytes``, then spills to ``folder``.

    Spilling is disabled if ``folder`` is None. Data is processed ``batch`` items at a time.
    """

    folder: str | None = None
    memory_bytes: int = 32 * 2**20
    batch: int = 2**16

    def is_exceeded_by(self, num_bytes: int) -> bool:
        return self.folder is not None and num_bytes > self.memory_bytes

    def new_file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the budget."""
        if not self.is_exceeded_by(size * np.dtype(dtype).itemsize):
            return np.zeros(size, dtype)
        with self.new_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class SpillArray:
    """An append-only array that can spill to disk. Call ``finish`` to read it after writing."""

    def __init__(self, dtype: type, budget: MemoryBudget):
        self._dtype, self._budget = dtype, budget
        self._pending = bytearray()
        self._file: BinaryIO | None = None

    def append(self, values: np.ndarray) -> None:
        self._pending += values.astype(self._dtype, copy=False).tobytes()
        if self._budget.is_exceeded_by(len(self._pending)):
            self._file = self._file or self._budget.new_file()
            self._file.write(self._pending)
            self._pending.clear()

    def finish(self) -> np.ndarray:
        if self._file is None:
            return np.frombuffer(self._pending, self._dtype)
        with self._file as file:
            file.write(self._pending)
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class SpillQueue:
    """A spillable priority queue of batches, each a matrix with one tuple per column.

    Tuples of equal priority are popped in FIFO order, unless pushed with ``front=True``.
    """

    def __init__(self, budget: MemoryBudget):
        self._budget = budget
        self._priorities: list[int] = []
        self._lines: dict[int, deque[_SpillBatch]] = {}
        self._in_memory: set[_SpillBatch] = set()
        self._bytes = 0
        self._file: BinaryIO | None = None

    def __bool__(self) -> bool:
        return bool(self._priorities)

    def __enter__(self) -> SpillQueue:
        return self

    def __exit__(self, *_: object) -> None:
        if self._file:
            self._file.close()

    def least(self) -> int | None:
        return self._priorities[0] if self else None

    def push(self, priority: int, tuples: np.ndarray, front: bool = False) -> None:
        if priority not in self._lines:
            self._lines[priority] = deque()
            heapq.heappush(self._priorities, priority)
        batch = _SpillBatch(tuples.copy())
        bucket = self._lines[priority]
        (bucket.appendleft if front else bucket.append)(batch)
        self._in_memory.add(batch)
        self._bytes += tuples.nbytes
        if self._budget.is_exceeded_by(self._bytes):
            self._file = self._file or self._budget.new_file()
            while self._in_memory:
                self._in_memory.pop().move_to(self._file)
            self._bytes = 0

    def pop(self) -> np.ndarray:
        """Pop about one batch of tuples with the smallest priority value, or all that remain."""
        bucket = self._lines[self._priorities[0]]
        chunks, count = [], 0
        while bucket and count < self._budget.batch:
            batch = bucket.popleft()
            chunks.append(batch.read(self._file))
            count += chunks[-1].shape[1]
            if batch in self._in_memory:
                self._in_memory.remove(batch)
                self._bytes -= chunks[-1].nbytes
        if not bucket:
            del self._lines[heapq.heappop(self._priorities)]
        return np.concatenate(chunks, axis=1)


class _SpillBatch:
    """A matrix stored in memory or at a known offset in the queue's spill file."""

    __slots__ = ("_tuples", "_place")

    def __init__(self, tuples: np.ndarray):
        self._tuples: np.ndarray | None = tuples

    def move_to(self, file: BinaryIO) -> None:
        tuples, self._tuples = self._tuples, None
        self._place = (
            file.seek(0, os.SEEK_END),
            tuples.nbytes,
            tuples.dtype,
            tuples.shape,
        )
        file.write(tuples.tobytes())

    def read(self, file: BinaryIO | None) -> np.ndarray:
        if self._tuples is not None:
            return self._tuples
        offset, num_bytes, dtype, shape = self._place
        file.seek(offset)
        return np.frombuffer(file.read(num_bytes), dtype).reshape(shape)
