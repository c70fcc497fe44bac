"""Vectorised 64-bit hashes of the words in a column of texts, for code that runs on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (every input bit affects every output bit)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_CODE[65:91] = _CODE[97:123]  # A-Z hash as a-z


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``size``."""
    def table(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def portions(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds the memory of work done per batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_portions(batches: Iterator[pa.RecordBatch], column: int, size: int = _CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text in a column, or of one longer text.

    So the memory of work done per batch depends neither on how many rows come at once nor on how long their texts are.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text, with A-Z taken as a-z.

    Returns all hashes in order and the number of words of each text. Words are separated by the
    six ASCII white-space characters; NULL counts as empty. Equal words have equal hashes
    wherever they stand.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    hashes, counts = [np.empty(0, np.uint64)], np.zeros(len(texts), np.int64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK_BYTES, "right")) - 1)
        at = offsets[first:last + 1] - offsets[first]
        chunk = data[offsets[first]:offsets[last]]
        if len(chunk):
            space = _SPACE[chunk]
            edges = at[(at > 0) & (at < len(chunk))]
            before, after = np.roll(space, 1), np.roll(space, -1)
            before[0] = after[-1] = True
            before[edges] = after[edges - 1] = True
            starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
            size = _CHUNK_BYTES if len(chunk) <= _CHUNK_BYTES else 1 << int(len(chunk)).bit_length()
            powers, inverse = _powers(size)
            sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(_CODE[chunk] * powers[:len(chunk)], out=sums[1:])
            hashes.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
            counts[first:last] = np.diff(np.searchsorted(starts, at))
        first = last
    return np.concatenate(hashes), counts


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of the runs of ``width`` words of one text, sorted; shorter texts are one run."""
    n = len(hashes)
    if not n:
        return hashes
    size, factor = min(n, width), np.uint64(_BASE)
    out = np.full(n - size + 1, size, np.uint64)
    for i in range(size):
        out = out * factor + hashes[i:n - size + 1 + i]
    return np.unique(mix(out))
