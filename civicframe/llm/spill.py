"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

import pickle
import tempfile
import uuid
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs

from civicframe.llm.arrays import run_starts

Block = np.ndarray | pa.RecordBatch


class Scratch:
    """Scratch space for one task attempt: a unique directory prefixed by ``folder``, created lazily, deleted on exit.

    No other task reads it, so losing an executor only loses that attempt. ``memory_bytes`` is the memory budget for
    each queue or array.
    """

    def __init__(self, folder: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.block_length = max(memory_bytes // 512, 2)
        self._uri = f"{folder}-{uuid.uuid4().hex}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        if "_place" in vars(self):
            filesystem, path = self._place
            filesystem.delete_dir(path)

    @cached_property
    def _place(self) -> tuple[fs.FileSystem, str]:
        filesystem, path = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(path)
        return filesystem, path

    def array(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the budget and the folder is locally mounted."""
        if length * np.dtype(dtype).itemsize > self.memory_bytes and isinstance(
            self._place[0], fs.LocalFileSystem
        ):
            with tempfile.TemporaryFile(dir=self._place[1]) as file:
                return np.asarray(np.memmap(file, dtype, "w+", shape=length))
        return np.zeros(length, dtype)

    def blocks(self, length: int) -> list[slice]:
        """Return slices for iterating over an array of the given length in blocks."""
        return [
            slice(*bounds)
            for bounds in pairwise([*range(0, length, self.block_length), length])
        ]

    def write(self, blocks: list[Block]) -> list[tuple[str, int, int]]:
        """Write blocks to a new spill file and return the path, offset and size in bytes of each."""
        filesystem, path = self._place
        file_path = f"{path}/{uuid.uuid4().hex}"
        locations = []
        with filesystem.open_output_stream(file_path) as file:
            for block in blocks:
                locations.append(
                    (
                        file_path,
                        file.tell(),
                        file.write(pickle.dumps(block, pickle.HIGHEST_PROTOCOL)),
                    )
                )
        return locations

    def read(self, file_path: str, offset: int, n_bytes: int) -> Block:
        """Read a block from a location returned by :meth:`write`."""
        with self._place[0].open_input_file(file_path) as file:
            return pickle.loads(file.read_at(n_bytes, offset))


class BucketQueue:
    """A disk-backed priority queue for small integer priorities, FIFO within each priority."""

    def __init__(self, scratch: Scratch):
        self._scratch = scratch
        self._buckets: dict[int, deque[int]] = defaultdict(deque)
        self._in_memory: dict[int, Block] = {}
        self._on_disk: dict[int, tuple[str, int, int]] = {}
        self._n_pushed = self._n_bytes = 0

    def push(self, priority: int, block: Block, in_front: bool = False) -> None:
        """Append a block of entries to its priority's bucket, or prepend it if ``in_front`` is set."""
        self._n_pushed += 1
        bucket = self._buckets[priority]
        (bucket.appendleft if in_front else bucket.append)(self._n_pushed)
        self._in_memory[self._n_pushed] = block
        self._n_bytes += block.nbytes
        if self._n_bytes > self._scratch.memory_bytes:
            self._on_disk.update(
                zip(
                    self._in_memory, self._scratch.write(list(self._in_memory.values()))
                )
            )
            self._in_memory, self._n_bytes = {}, 0

    def push_sorted(
        self, priorities: np.ndarray, entries: np.ndarray, in_front: bool = False
    ) -> None:
        """Push entries that are already grouped by priority."""
        for start, stop in pairwise([*run_starts(priorities).tolist(), len(entries)]):
            self.push(int(priorities[start]), entries[start:stop].copy(), in_front)

    def pop(self, priority: int) -> Iterator[Block]:
        """Remove and yield the blocks of one priority in order, including any pushed during iteration."""
        bucket = self._buckets[priority]
        while bucket:
            block_id = bucket.popleft()
            if block_id in self._on_disk:
                yield self._scratch.read(*self._on_disk.pop(block_id))
            else:
                self._n_bytes -= self._in_memory[block_id].nbytes
                yield self._in_memory.pop(block_id)

    def pop_joined(self, priority: int) -> Iterator[np.ndarray]:
        """Like :meth:`pop`, but concatenate short arrays until they reach the block length."""
        parts, length = [], 0
        for part in self.pop(priority):
            parts.append(part)
            length += len(part)
            if length >= self._scratch.block_length or not self._buckets[priority]:
                yield np.concatenate(parts)
                parts, length = [], 0
