"""Hashes of many ranges of a byte or number array at once, from one pass of prefix sums."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(20240607).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: A value for each byte; A-Z have those of a-z in the second table.
BYTE_VALUES = _SYMBOLS
FOLDED_VALUES = _SYMBOLS.copy()
FOLDED_VALUES[65:91] = _SYMBOLS[97:123]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        powers = np.full(size, np.uint64(base))
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def powers(least: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2**64; at least ``least`` of each."""
    return _powers(1 << max(20, (least - 1).bit_length()))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads each value's bits over all 64."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    return values


class RangeHash:
    """Equal ranges of ``values`` (64-bit numbers) have equal hashes, wherever they stand."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def of_length(self, length: int) -> np.ndarray:
        """The hashes of all ranges of one length, by their start."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:count]) * self.down[:count])
