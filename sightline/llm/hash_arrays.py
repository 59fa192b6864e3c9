"""Sorted arrays of 64-bit hashes with values, in shared files that workers map into memory."""

from __future__ import annotations

import functools
import shutil
import tempfile
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow.fs


class Shard(NamedTuple):
    """One file: its range of hashes by their top 16 bits, and its size."""

    number: int
    name: str
    rows: int
    columns: int


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Ranges of hashes by their top 16 bits, so shards in turn are sorted overall."""
    return ((hashes >> np.uint64(48)) * np.uint64(shards) >> np.uint64(16)).astype(np.int64)


def write_shard(folder: str, number: int, keys: np.ndarray, values: np.ndarray) -> Shard:
    """Write sorted ``keys`` and their rows of ``values``; a rerun writes another file.

    Values take 32 bits each, or 64 in a file that holds larger ones.
    """
    width = "<u8" if values.size and values.max() > 0xFFFFFFFF else "<u4"
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}.hashes"
    with store.open_output_stream(f"{root}/{name}", compression=None) as file:
        file.write(keys.astype("<u8").tobytes())
        file.write(values.astype(width).tobytes())
    return Shard(number, name, len(keys), values.shape[1])


class HashArrays:
    """Lookups over shards. Files outside a local file system are first copied to an unnamed local file."""

    def __init__(self, folder: str, shards: list[Shard], count: int):
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        self._count, self._columns, self._parts = count, max((s.columns for s in shards), default=1), {}
        for shard in shards:
            if not shard.rows:
                continue
            path = f"{root}/{shard.name}"
            if isinstance(store, pyarrow.fs.LocalFileSystem):
                data = np.memmap(path, np.uint8, "r")
            else:
                copy = tempfile.TemporaryFile()
                with store.open_input_stream(path) as source:
                    shutil.copyfileobj(source, copy)
                copy.flush()
                data = np.memmap(copy, np.uint8, "r")
            keys = data[: 8 * shard.rows].view("<u8")
            width = len(data) // shard.rows - 8
            values = data[8 * shard.rows :].view(f"<u{width // shard.columns}")
            self._parts[shard.number] = keys, values.reshape(shard.rows, shard.columns)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values of each of the sorted ``keys``, 0 where it is missing."""
        found = np.zeros((len(keys), self._columns), np.int64)
        edges = np.searchsorted(shard_of(keys, self._count), np.arange(self._count + 1))
        for number, (own, values) in self._parts.items():
            a, b = edges[number], edges[number + 1]
            if a < b:
                at = np.minimum(np.searchsorted(own, keys[a:b]), len(own) - 1)
                hit = own[at] == keys[a:b]
                found[a:b][hit] = values[at[hit]]
        return found


@functools.lru_cache(maxsize=4)
def opened(folder: str, shards: tuple[Shard, ...], count: int) -> HashArrays:
    """The same lookups for all tasks of a worker process, which so copies remote files once."""
    return HashArrays(folder, list(shards), count)
