"""64-bit hashes of words and of runs of words, for many texts at once.

Words are what ASCII white space separates.  Hashes depend on nothing but the
words, so tasks on different machines agree on them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
PLACE_VALUES = _RANDOM.integers(0, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
LEFT, RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit number over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a run followed by another, given both hashes."""
    return mix(left * LEFT + (right ^ RIGHT))


@dataclass
class Words:
    """Word hashes of several texts in a row, and where each text's words start (one more entry than texts)."""

    hashes: np.ndarray
    starts: np.ndarray

    def runs(self, length: int) -> np.ndarray:
        """Hash of the run of ``length`` words at each word; runs may reach into the next text, see ``fits``."""
        power, size, out, covered = self.hashes, 1, None, 0
        while True:
            if length & size:
                out = power if out is None else joined(out[: len(power) - covered], power[covered : covered + len(out)])
                covered += size
            if covered == length or len(power) <= size:
                return out if covered == length else self.hashes[:0]
            power = joined(power[:-size], power[size:])
            size *= 2

    def fits(self, length: int) -> np.ndarray:
        """Whether the run of ``length`` words at each word stays in its text."""
        ends = np.repeat(self.starts[1:], np.diff(self.starts))
        return np.arange(len(self.hashes)) + length <= ends


def word_hashes(texts: list[bytes], ignore_case: bool = False) -> Words:
    """Hash every word of UTF-8 ``texts``; with ``ignore_case`` A-Z equal a-z."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    if ignore_case:
        data = SMALL[data]
    space = IS_SPACE[data]
    first = np.flatnonzero(~space & np.r_[True, space[:-1]])
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    starts = np.searchsorted(first, text_starts)
    if not len(first):
        return Words(np.zeros(0, dtype=np.uint64), starts)
    place = np.arange(first[0], len(data)) - np.repeat(first, np.diff(np.r_[first, len(data)]))
    values = BYTE_VALUES[data[first[0] :]] * (PLACE_VALUES[place & 0xFFFF] + (place >> 16).astype(np.uint64) * np.uint64(2))
    values[space[first[0] :]] = 0
    return Words(mix(np.add.reduceat(values, first - first[0])), starts)
