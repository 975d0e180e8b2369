"""Words of whole Arrow text columns as 64-bit hashes, for operators that scan text inside tasks.

A column is cut into words in one pass over its bytes: no per-row Python, no prefix, no length limit.
Equal words have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


class Alphabet:
    """Which bytes belong to words, and whether A-Z is folded to lower case first."""

    def __init__(self, separators: Iterable[int], fold_case: bool):
        self.folded = np.arange(256, dtype=np.uint8)
        if fold_case:
            self.folded[65:91] += 32
        breaks = np.zeros(256, dtype=bool)
        breaks[list(separators)] = True
        self.inside = ~breaks[self.folded]


_SPACES = [0x20, *range(0x09, 0x0E)]
#: Runs of anything but white space, as written.
SPACED = Alphabet(_SPACES, fold_case=False)
#: Runs of anything but white space, A-Z in lower case.
SPACED_FOLDED = Alphabet(_SPACES, fold_case=True)
#: Runs of letters, digits and non-ASCII characters, A-Z in lower case.
ALPHANUMERIC = Alphabet([b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122)], fold_case=True)


@dataclass
class Words:
    """The words of a text column: row ``i`` holds words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range."""
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    x = (x ^ (x >> np.uint64(29))) * _FACTOR
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C17
    weights = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)

    def powers(of: int) -> np.ndarray:
        factors = np.full(size, of, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return weights, powers(base), powers(pow(base, -1, 1 << 64))


def _polynomial(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte weights, and powers of an odd base with their inverses, modulo 2**64.

    The hash of a word is the weighted sum of its bytes, read from one running sum over all text.
    """
    return _powers(1 << max(21, (size - 1).bit_length()))


def split_words(text: pa.Array, alphabet: Alphabet) -> Words:
    """Cut every text of an Arrow string column into words; null has none."""
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    text = pc.fill_null(text, "").cast(pa.string())
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int32)[text.offset : text.offset + len(text) + 1]
    raw = text.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    bounds = offsets.astype(np.int64) - int(offsets[0])
    inside = alphabet.inside[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    starts = bounds[:-1][bounds[:-1] < len(data)]
    begins[starts] = inside[starts]
    lasts = bounds[1:][bounds[1:] > 0] - 1
    ends[lasts] = inside[lasts]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    weights, powers, inverses = _polynomial(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(weights[alphabet.folded][data] * powers[: len(data)], out=running[1:])
    hashes = mix((running[end] - running[begin]) * inverses[begin] + (end - begin).astype(np.uint64))
    return Words(hashes, np.searchsorted(begin, bounds), begin, end, data)


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` neighbouring values: doubling, so its cost is logarithmic in n."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    power, width, done, result = hashes, 1, 0, None
    while True:
        if n & width:
            if result is None:
                result = power
            else:
                size = len(hashes) - done - width + 1
                result = mix(result[:size] * _FACTOR + power[done : done + size])
            done += width
        if done == n:
            return mix(result + np.uint64(n))
        size = len(power) - width
        power = mix(power[:size] * _FACTOR + power[width : width + size])
        width *= 2


def window_starts(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where a run of ``n`` words of one row starts, and that row."""
    count = np.maximum(np.diff(first) - n + 1, 0)
    rows = np.repeat(np.arange(len(count)), count)
    inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return first[:-1][rows] + inner, rows


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(sizes), 0
        while at < len(sizes):
            used = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, used + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to
