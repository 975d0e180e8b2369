"""A Bloom filter built in parts by many tasks and broadcast as one array of bounded size.

A key lives in one part, chosen by its hash; a task fills a part on its own.  A full filter answers
"yes" for more keys that were never added, never "no" for one that was.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from ledgerline.llm.words import mix

PROBES = 4
BITS_PER_KEY = 8
_STEP = 0xC2B2AE3D27D4EB4F


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def _entry(keys: np.ndarray, tag: int) -> np.ndarray:
    return mix(keys + np.uint64(tag * _STEP % (1 << 64)))


def filled(entries: list[tuple[np.ndarray, int]], most_bytes: int | None = None) -> bytes:
    """The bits of one part that holds the given keys, each with a tag."""
    count = sum(len(keys) for keys, _ in entries)
    size = 1 << int(np.ceil(np.log2(max(64, BITS_PER_KEY * count))))
    if most_bytes is not None:
        size = min(size, 1 << int(np.log2(max(8, most_bytes) * 8)))
    bits = np.zeros(size, bool)
    for keys, tag in entries:
        probe = _entry(keys, tag)
        for _ in range(PROBES):
            bits[probe & np.uint64(size - 1)] = True
            probe = mix(probe)
    return np.packbits(bits, bitorder="little").tobytes()


class BitFilter:
    def __init__(self, parts: list[bytes]):
        self._allot([len(p) for p in parts])
        self.bits = np.frombuffer(b"".join(parts), np.uint8)

    @classmethod
    def streamed(cls, lengths: list[int], parts: Iterable[tuple[int, bytes]]) -> BitFilter:
        """A filter put together from ``(part, bits)`` as they come, so that only one part is held twice."""
        made = cls.__new__(cls)
        made._allot(lengths)
        made.bits = np.zeros(sum(lengths), np.uint8)
        for part, bits in parts:
            at = int(made.starts[part]) // 8
            made.bits[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
        return made

    def _allot(self, lengths: list[int]) -> None:
        sizes = np.array(lengths, np.uint64) * np.uint64(8)
        self.masks, self.starts = sizes - np.uint64(1), np.cumsum(sizes) - sizes

    def holds(self, keys: np.ndarray, tag: int) -> np.ndarray:
        part = part_of(keys, len(self.masks))
        masks, starts = self.masks[part], self.starts[part]
        found, probe = np.arange(len(keys)), _entry(keys, tag)
        for _ in range(PROBES):
            at = starts[found] + (probe & masks[found])
            hit = (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
            found, probe = found[hit], mix(probe[hit])
        held = np.zeros(len(keys), bool)
        held[found] = True
        return held
