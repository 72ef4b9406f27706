"""Words, hashes and n-gram histograms of whole Arrow text batches, vectorised with numpy.

The functions work on the UTF-8 bytes of many documents at once: ``flat``
gives the bytes and the offsets of a text column, ``slices`` cuts a batch so
that the temporary arrays stay small however many rows a batch holds.  A null
text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# White space that separates words: tab, line feed, vertical tab, form feed, carriage return, space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MASK = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each document in them (one more than rows)."""
    if column.null_count:
        column = column.fill_null("")
    return flat_bytes(column.cast(pa.large_string()))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for a column of bytes without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_binary(column.type):
        column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``SLICE_ROWS`` rows and ``most`` bytes of text (one longer text stands alone)."""
    _, offsets = flat(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        end = min(end, row + SLICE_ROWS, batch.num_rows)
        yield batch.slice(row, end - row)
        row = end


def map_text(work: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> Callable:
    """A ``mapInArrow`` function that applies ``work`` to bounded runs of rows with a ``text`` column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                if (out := work(part)) is not None:
                    yield out
    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each document (one more than rows).

    Words never run from one document into the next.
    """
    inside = ~SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, read eight at a time."""
    eight = np.ndarray((len(data),), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) * _ODD + np.uint64(1))
    at, which = starts, slice(None)
    while len(left):
        block = eight[at] & _MASK[np.minimum(left, 8)]
        out[which] = mix((out[which] ^ block) * _ODD + np.uint64(7))
        more = np.flatnonzero(left > 8)
        which = more if isinstance(which, slice) else which[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def roll(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring hashes (fewer results than inputs)."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * _ODD + hashes[k:k + n]
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """Number of the document that each item belongs to, from the first item of each document."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def runs_within(first: np.ndarray, width: int) -> np.ndarray:
    """Starts of the runs of ``width`` items that stay within one document."""
    total = int(first[-1])
    if total < width:
        return np.zeros(0, np.int64)
    doc = owners(first)
    return np.flatnonzero(doc[:total - width + 1] == doc[width - 1:])


# Classes of bytes for n-grams of a text's shape: letters by case, digits, parts of longer
# characters, white space; punctuation stays itself.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[97:123] = 97
SHAPE[65:91] = 65
SHAPE[48:58] = 48
SHAPE[128:] = 128
SHAPE[SPACE] = 32


def histograms(data: np.ndarray, offsets: np.ndarray, buckets: int) -> np.ndarray:
    """Square roots of the shares of hashed n-grams per document: a float32 matrix, one row a document.

    Four families take a quarter of the buckets each: pairs of neighbouring
    characters, triples of character shapes, words, and pairs of neighbouring
    words.  A word pair that repeats one word falls in a bucket of its own,
    whatever the word.  Each family's squares sum to 1 unless the text has none.
    The roots let rare n-grams count for more than their few occurrences.
    """
    rows, part = len(offsets) - 1, buckets // 4
    out = np.zeros((rows, 4, part), np.float32)
    if not len(data):
        return out.reshape(rows, buckets)
    folded, shape = LOWER[data].astype(np.uint32), SHAPE[data].astype(np.uint32)
    starts, ends, first = find_words(data, offsets)
    hashes = hash_words(LOWER[data], starts, ends)
    pairs = runs_within(first, 2)
    twice = hashes[pairs] == hashes[pairs + 1]
    pair = np.where(twice, np.uint64(0), np.uint64(1) + roll(hashes, 2)[pairs] % np.uint64(part - 1))
    two, three = runs_within(offsets, 2), runs_within(offsets, 3)
    byte_doc, word_doc = owners(offsets), owners(first)
    spread = np.uint32(2654435761)
    families = (
        (byte_doc[two], ((folded[two] * np.uint32(257) + folded[two + 1]) * spread >> np.uint32(8)) % part),
        (byte_doc[three], (((shape[three] * np.uint32(257) + shape[three + 1]) * np.uint32(257) + shape[three + 2])
                           * spread >> np.uint32(8)) % part),
        (word_doc, hashes % np.uint64(part)),
        (word_doc[pairs], pair),
    )
    for k, (doc, bucket) in enumerate(families):
        counts = np.bincount(doc * part + bucket.astype(np.int64), minlength=rows * part).reshape(rows, part)
        out[:, k] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    return out.reshape(rows, buckets)
