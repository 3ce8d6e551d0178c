"""Rolling polynomial hashes of all windows of a sequence, in numpy, modulo 2 ** 64."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
#: Bytes handled at a time.
STEP = 1 << 18
#: One random odd number per byte value.
BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of `size` codes (uint64); windows of powers of two are joined."""
    if len(codes) < size:
        return np.empty(0, dtype=np.uint64)
    count = len(codes) - size + 1
    out, done, width, power = None, 0, 1, codes
    while True:
        if size & width:
            part = power[done : done + count]
            out = part if out is None else out * np.uint64(pow(_FACTOR, width, 1 << 64)) + part
            done += width
        if done == size:
            return mixed(out)
        power = power[:-width] * np.uint64(pow(_FACTOR, width, 1 << 64)) + power[width:]
        width *= 2


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the differences of polynomial hashes over all bits."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes = hashes * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each range, whatever its length; starts must rise."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(starts, starts[first] + STEP))
        base, top = starts[first], ends[first:last].max()
        powers = _powers(_FACTOR, int(top - base) + 1)
        total = np.zeros(top - base + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data[base:top]] * powers[:-1], out=total[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        inverse = _powers(pow(_FACTOR, -1, 1 << 64), int(a[-1]) + 1)
        out[first:last] = (total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64)
        first = last
    return mixed(out)


def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def byte_window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """`window_hashes` of bytes, made piece by piece to save memory."""
    count = max(0, len(data) - size + 1)
    out = np.empty(count, dtype=np.uint64)
    for at in range(0, count, STEP):
        part = window_hashes(BYTE_CODES[data[at : at + STEP + size - 1]], size)
        out[at : at + len(part)] = part
    return out


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every `size` neighbouring values."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
