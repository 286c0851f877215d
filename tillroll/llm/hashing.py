"""Vectorised hashes of parts of byte strings."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


class Powers:
    """Powers of an odd number and of its inverse, modulo 2**64, grown as needed."""

    def __init__(self) -> None:
        self.up, self.down = np.ones(1, np.uint64), np.ones(1, np.uint64)
        self.inverse = np.uint64(pow(int(BASE), -1, 1 << 64))

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            size = 1 << size.bit_length()
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size, BASE)], dtype=np.uint64)
            self.down = np.cumprod(
                np.r_[np.uint64(1), np.full(size, self.inverse)], dtype=np.uint64)
        return self.up, self.down


POWERS = Powers()


def prefix_hashes(raw: bytes) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any part of the bytes."""
    codes = np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1)
    up, _ = POWERS.upto(len(raw) + 1)
    return np.r_[np.uint64(0), np.cumsum(codes * up[:len(raw)], dtype=np.uint64)]


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start up to its end."""
    _, down = POWERS.upto(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts])
