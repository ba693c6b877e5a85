"""Per-task record queues and tables that spill to files when they exceed a memory limit."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from math import inf
from uuid import uuid4

import numpy as np
import zstandard
from pyarrow import NativeFile

from pitboard.llm.arrays import changes
from pitboard.llm.runtime import resolve_filesystem

_MAX_OPEN_FILES = 64


class Spill:
    """A page store that buffers up to ``memory_bytes`` in memory and spills the rest to files under ``location``.

    Callers process about ``page_records`` records at a time. Spill files have unique names, so a retried task
    starts from scratch. Each file is deleted once all of its pages have been consumed.
    """

    def __init__(self, location: str, memory_bytes: int) -> None:
        self.page_records = max(memory_bytes >> 10, 16)
        self.spilled_bytes = 0
        self._system, self._folder = resolve_filesystem(location)
        self._memory_bytes = memory_bytes
        self._held_bytes = 0
        self._numbers = count()
        self._held: dict[int, np.ndarray] = {}
        self._stored: dict[int, tuple[str, int, int, np.dtype]] = {}
        self._pages_in: Counter[str] = Counter()
        self._readers: dict[str, NativeFile] = {}
        self._packer = zstandard.ZstdCompressor(level=1)
        self._unpacker = zstandard.ZstdDecompressor()

    def put(self, records: np.ndarray) -> int:
        self._held[page_id := next(self._numbers)] = np.frombuffer(
            records.tobytes(), records.dtype
        )
        self._held_bytes += records.nbytes
        if self._held_bytes > self._memory_bytes:
            self._write_out()
        return page_id

    def read(self, page_id: int) -> np.ndarray:
        if page_id in self._held:
            return self._held[page_id]
        path, offset, size, dtype = self._stored[page_id]
        byte_planes = np.frombuffer(
            self._unpacker.decompress(self._reader(path).read_at(size, offset)),
            np.uint8,
        )
        return np.frombuffer(byte_planes.reshape(dtype.itemsize, -1).T.copy(), dtype)

    def take(self, page_id: int) -> np.ndarray:
        """Return a page and remove it from the store."""
        records = self.read(page_id)
        if self._held.pop(page_id, None) is not None:
            self._held_bytes -= records.nbytes
        else:
            self._pages_in[path := self._stored.pop(page_id)[0]] -= 1
            if not self._pages_in[path]:
                self._remove(path)
        return records

    def close(self) -> None:
        for path in list(self._pages_in):
            self._remove(path)

    def _write_out(self) -> None:
        path = f"{self._folder}/spill-{uuid4().hex}"
        offset = 0
        with self._system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as sink:
            self._pages_in[path] = len(self._held)
            for page_id, records in self._held.items():
                # Most bytes barely vary across records, so grouping them by byte position compresses much better.
                byte_planes = (
                    records.view(np.uint8).reshape(-1, records.itemsize).T.copy()
                )
                size = sink.write(self._packer.compress(byte_planes.ravel()))
                self._stored[page_id], offset = (
                    path,
                    offset,
                    size,
                    records.dtype,
                ), offset + size
        self.spilled_bytes += self._held_bytes
        self._held, self._held_bytes = {}, 0

    def _reader(self, path: str) -> NativeFile:
        """Return a file handle from an LRU cache, since opening a file on remote storage is slow."""
        self._readers[path] = self._readers.pop(
            path, None
        ) or self._system.open_input_file(path)
        if len(self._readers) > _MAX_OPEN_FILES:
            self._readers.pop(next(iter(self._readers))).close()
        return self._readers[path]

    def _remove(self, path: str) -> None:
        if path in self._readers:
            self._readers.pop(path).close()
        del self._pages_in[path]
        self._system.delete_file(path)


def concat_pages(pages: list[np.ndarray]) -> np.ndarray:
    """Concatenate pages into a new array. Copying raw bytes is much faster than copying field by field."""
    return np.concatenate([page.view(np.uint8) for page in pages]).view(pages[0].dtype)


class BucketQueue:
    """A priority queue for small integer priorities. Records with equal priority are popped in FIFO order."""

    def __init__(self, spill: Spill) -> None:
        self._spill = spill
        self._pages: dict[int, list[int]] = defaultdict(list)

    def push(self, priorities: np.ndarray, records: np.ndarray) -> None:
        if (priorities[1:] < priorities[:-1]).any():
            order = np.argsort(
                priorities.astype(np.min_scalar_type(priorities.max())), kind="stable"
            )
            priorities = priorities[order]
            records = records.take(order)
        starts = np.flatnonzero(changes(priorities)).tolist()
        for priority, start, end in zip(
            priorities[starts].tolist(), starts, [*starts[1:], len(records)]
        ):
            self._pages[priority].append(self._spill.put(records[start:end]))

    def pop(self, priority: int, batch_size: float = inf) -> Iterator[np.ndarray]:
        """Pop a priority's records in batches of about ``batch_size``, never splitting records pushed together."""
        pages, n_records = [], 0
        for page_id in self._pages.pop(priority, ()):
            pages.append(self._spill.take(page_id))
            if (n_records := n_records + len(pages[-1])) >= batch_size:
                yield concat_pages(pages)
                pages, n_records = [], 0
        if pages:
            yield concat_pages(pages)


class PagedTable:
    """An append-only paged array. ``offsets`` holds each page's start index, followed by the total length."""

    def __init__(self, spill: Spill) -> None:
        self._spill = spill
        self._pages = []
        self.offsets = [0]

    def append(self, records: np.ndarray) -> None:
        self._pages.append(self._spill.put(records))
        self.offsets.append(self.offsets[-1] + len(records))

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self._spill.read, self._pages)

    def visit(
        self,
        requests: Iterable[np.ndarray],
        field: str,
        offsets: list[int] | None = None,
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Group requests by the page their ``field`` indexes into, and yield (page, page offset, request batch)."""
        queue = BucketQueue(self._spill)
        offsets = offsets or self.offsets
        for records in requests:
            queue.push(np.searchsorted(offsets, records[field], "right") - 1, records)
        for page_idx, page in enumerate(self):
            for records in queue.pop(page_idx, self._spill.page_records):
                yield page, offsets[page_idx], records
