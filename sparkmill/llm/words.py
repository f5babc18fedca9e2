"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
Hashes depend on the bytes alone, so they agree between processes and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES, SLICE_ROWS = 2 << 20, 2000
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
STEP = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]


class Powers:
    """Powers of the hash base and of its inverse, as far as any text needed so far."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", BASE), ("down", INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each range of 64-bit codes, the same wherever that run of codes stands."""
    Powers.reach(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * Powers.up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * Powers.down[starts])


class Texts:
    """The bytes of consecutive texts and where each text's words begin and end; ``breaks`` tells for each of the
    256 bytes whether it stands between words."""

    def __init__(self, column: pa.Array, breaks: np.ndarray = SPACE):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, ends, data = column.buffers()
        offsets = np.frombuffer(ends, dtype=np.int64, count=len(column) + 1 + column.offset)[column.offset:]
        self.bytes = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        space = breaks[self.bytes]
        edge = np.zeros(len(space) + 1, dtype=bool)
        edge[self.offsets] = True
        before, after = np.ones(len(space), dtype=bool), np.ones(len(space), dtype=bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        self.starts = np.flatnonzero(~space & (before | edge[:-1]))
        self.ends = np.flatnonzero(~space & (after | edge[1:])) + 1
        self.word_offsets = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
        """A hash for each byte range; with ``lower``, A-Z count as a-z."""
        return range_hashes((LOWER_CODES if lower else BYTE_CODES)[self.bytes], starts, ends)

    def word_hashes(self, lower: bool = True) -> np.ndarray:
        return self.hashes(self.starts, self.ends, lower)


def slices(batch: pa.RecordBatch, column: str, breaks: np.ndarray = SPACE) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of rows of about two megabytes of text; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
    begin = 0
    while begin < len(sizes):
        reach = np.cumsum(sizes[begin:begin + SLICE_ROWS])
        count = max(1, int(np.searchsorted(reach, SLICE_BYTES, side="right")))
        part = batch.slice(begin, count)
        yield part, Texts(part[column], breaks)
        begin += count


def shingle_sets(texts: Texts, words: int) -> list[np.ndarray]:
    """Each text's distinct ``words``-word shingles as sorted hashes.

    A text with fewer words has its whole word sequence as one shingle, a text without words none.
    """
    hashes, found = texts.word_hashes(), []
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    joined = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        joined += hashes[k:k + len(joined)] * weights[k]
    joined = mix(joined)
    for begin, end in zip(texts.word_offsets[:-1], texts.word_offsets[1:], strict=True):
        if end - begin >= words:
            ordered = np.sort(joined[begin:end - words + 1])
            found.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        else:
            found.append(mix(np.sum(hashes[begin:end] * weights[:end - begin], keepdims=True) + np.uint64(end - begin))[:end - begin])
    return found
