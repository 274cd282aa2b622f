"""Words of many texts at once, as arrays of hashes.

A word is a maximal run of anything but ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return).  Splitting and hashing work on
the UTF-8 bytes of a whole Arrow column with numpy, so no Python string is made
for a word.  The bytes of white space never occur inside a longer UTF-8
sequence, hence bytes and characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Texts are worked on in slices of about this many bytes, to bound memory.
SLICE_BYTES = 4 << 20

_random = np.random.default_rng(20)
#: One random 64-bit number per byte value, and an odd base with its inverse modulo 2**64.
_BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = int(_random.integers(0, 2**64, dtype=np.uint64)) | 1
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


#: Values are hashed in segments of this length, so that memory doesn't follow the length of a text.
SEGMENT = 1 << 16
#: The first powers of the base and of its inverse.
_UP, _DOWN = _powers(_BASE, SEGMENT), _powers(_INVERSE, SEGMENT)


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values; another ``salt`` gives an independent-looking value."""
    h = h + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair; equal runs hash alike wherever they lie.

    Both ``starts`` and ``ends`` must ascend.  With a ``table``, ``values`` are places in it.
    """
    out = (ends - starts).astype(np.uint64)
    # For each run: the sum of all values before it, and the power of the base that its sum is divided by.
    before, scale = np.empty(len(starts), dtype=np.uint64), np.empty(len(starts), dtype=np.uint64)
    sums, carry = np.zeros(SEGMENT + 1, dtype=np.uint64), 0
    for at in range(0, len(values) + 1, SEGMENT):
        part = values[at : at + SEGMENT]
        if table is not None:
            part = table[part]
        factor = pow(_BASE, at, 2**64)
        np.cumsum(part * _UP[: len(part)] * np.uint64(factor), out=sums[1 : len(part) + 1])
        a, b = np.searchsorted(starts, [at, at + SEGMENT])
        before[a:b] = sums[starts[a:b] - at] + np.uint64(carry)
        scale[a:b] = _DOWN[starts[a:b] - at] * np.uint64(pow(_INVERSE, at, 2**64))
        a, b = np.searchsorted(ends, [at, at + SEGMENT])
        out[a:b] += (sums[ends[a:b] - at] + np.uint64(carry) - before[a:b]) * scale[a:b]
        carry = (carry + int(sums[len(part)])) % 2**64
    return mix(out)


class Words:
    """The words of a slice of texts.

    ``data``: the texts' bytes; ``text_ends``: where each text ends in them;
    ``starts``, ``ends``: the words in them; ``hashes``: a hash per word;
    ``first``: for each text, its first word's number, then the number of words.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        # A null is an empty text, whatever its slot holds.
        lengths = np.diff(offsets) if len(texts) else np.zeros(0, dtype=np.int64)
        if texts.null_count:
            texts = texts.fill_null(b"")
            offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
            lengths = np.diff(offsets)
        buffer = texts.buffers()[2]
        low, high = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
        self.data = np.frombuffer(buffer, dtype=np.uint8)[low:high] if high > low else np.zeros(0, dtype=np.uint8)
        self.text_ends = np.cumsum(lengths)
        inside = ~SPACE[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = self.text_ends[(self.text_ends > 0) & (self.text_ends < len(self.data))]
        begins[edges] = inside[edges]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        stops[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.hashes = hash_runs(self.data, self.starts, self.ends, _BYTE)
        self.first = np.concatenate([[0], np.searchsorted(self.starts, self.text_ends, side="left")])

    def __len__(self) -> int:
        return len(self.starts)

    def windows(self, size: int) -> np.ndarray:
        """Numbers of the words at which ``size`` words of one text start."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        return np.flatnonzero(np.arange(len(self)) + size <= last)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes; a longer text stands alone."""
    sizes = pc.binary_length(batch.column(batch.schema.names.index(column))).fill_null(0).to_pylist()
    start, total = 0, 0
    for i, n in enumerate(sizes):
        if i > start and total + n > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield batch.slice(start)
