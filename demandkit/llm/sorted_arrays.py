"""Sorted arrays of 64-bit keys that Spark tasks build together and workers map into memory.

Tasks count keys on their own, send each other a range of the order at a time,
and write one file per range to a folder that every machine has mounted.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from demandkit.llm import words
from demandkit.session import work_path

MERGE_AT = 4_000_000


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for arrays under the session's shared one."""
    folder = mounted_folder(work_path(spark, name))
    os.makedirs(folder, exist_ok=True)
    return folder


def mounted_folder(url: str) -> str:
    """The path under which workers open files of a shared folder.

    Arrays are mapped into memory, so the folder must be mounted on every
    machine; an address that only Spark's own readers understand is refused.
    """
    scheme, colon, path = url.partition(":")
    if not colon:
        return url
    if scheme != "file":
        raise ValueError(f"the model needs a folder that is mounted on every machine, not {url!r}")
    return "/" + path.lstrip("/")


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array whole or not at all, so that a repeated task can't leave half a file."""
    part = os.path.join(folder, f".{name}-{os.getpid()}-{np.random.default_rng().integers(1 << 60)}")
    with open(part, "wb") as out:
        np.save(out, array)
    os.replace(part, os.path.join(folder, f"{name}.npy"))


@lru_cache(maxsize=10_000)
def load(folder: str, name: str) -> np.ndarray:
    return np.asarray(np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r"))


def pack(numbers: np.ndarray) -> bytes:
    """Ascending 64-bit numbers as steps, byte by byte, which compress well on their way between tasks."""
    return np.diff(numbers, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel(), dtype=np.uint64)


def add_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in ascending order and the sums of their values."""
    if not len(keys):
        return (keys, *values)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return (keys[first], *(np.add.reduceat(v[order], first) for v in values))


def send(part: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A row per range that the ascending ``keys`` touch."""
    cut = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]])
    runs = [slice(a, b) for a, b in zip(cut[:-1], cut[1:])]
    return pa.record_batch([pa.array([int(part[r.start]) for r in runs], pa.int32()),
                            pa.array([pack(keys[r]) for r in runs], pa.binary()),
                            pa.array([pack(np.cumsum(counts[r], dtype=np.uint64)) for r in runs], pa.binary())],
                           names=["part", "keys", "counts"])


def received(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [unpack(x) for x in table.column("keys").to_pylist()]
    counts = [np.diff(unpack(x), prepend=np.uint64(0)) for x in table.column("counts").to_pylist()]
    return add_up(np.concatenate(keys), np.concatenate(counts))


def counted(batches: Iterator[pa.RecordBatch], keys_of: Callable, part_of: Callable) -> Iterator[pa.RecordBatch]:
    """Count keys within a task, a bounded number at a time, before anything is sent."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    waiting = []
    for batch in batches:
        for part in words.slices(batch):
            waiting.append(np.unique(keys_of(part.column("text")), return_counts=True))
            if sum(len(k) for k, _ in waiting) > MERGE_AT:
                keys, counts = add_up(np.concatenate([keys, *(k for k, _ in waiting)]),
                                      np.concatenate([counts, *(c.astype(np.uint64) for _, c in waiting)]))
                waiting = []
                if len(keys) > MERGE_AT:
                    yield send(part_of(keys), keys, counts)
                    keys, counts = keys[:0], counts[:0]
    keys, counts = add_up(np.concatenate([keys, *(k for k, _ in waiting)]),
                          np.concatenate([counts, *(c.astype(np.uint64) for _, c in waiting)]))
    if len(keys):
        yield send(part_of(keys), keys, counts)


@dataclass(frozen=True)
class Ranges:
    """Sorted arrays in several files: the number of each file, its least key and the place of its first entry."""

    kind: str
    files: tuple[int, ...]
    least: np.ndarray
    before: np.ndarray

    @property
    def size(self) -> int:
        return int(self.before[-1])

    def split(self, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Which file each run of the ascending ``keys`` would be in."""
        cut = [0, *np.searchsorted(keys, self.least[1:]), len(keys)]
        return ((n, slice(a, b)) for n, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if a < b)

    def find(self, folder: str, keys: np.ndarray) -> np.ndarray:
        """Place of each of the ascending ``keys`` in the whole order; -1 if it isn't there."""
        out = np.full(len(keys), -1, np.int64)
        for n, run in self.split(keys) if self.files else ():
            there = load(folder, f"{self.kind}-{self.files[n]}")
            at = np.minimum(np.searchsorted(there, keys[run]), len(there) - 1)
            out[run] = np.where(there[at] == keys[run], self.before[n] + at, -1)
        return out

    def take(self, folder: str, name: str, at: np.ndarray) -> np.ndarray:
        """Entries of another array kept in the same order, at ascending places."""
        runs = []
        for n, file in enumerate(self.files):
            a, b = np.searchsorted(at, self.before[n:n + 2])
            if a < b:
                runs.append(load(folder, f"{name}-{file}")[at[a:b] - self.before[n]])
        return np.concatenate(runs) if runs else np.zeros(0)


def ranges_of(kind: str, found: list) -> Ranges:
    found = sorted(found, key=lambda r: r["part"])
    return Ranges(kind, tuple(r["part"] for r in found), np.array([int(r["least"]) for r in found], np.uint64),
                  np.concatenate([[0], np.cumsum([r["size"] for r in found])]).astype(np.int64))
