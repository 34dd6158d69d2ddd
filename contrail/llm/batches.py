"""Helpers for operators that work on whole texts as byte arrays inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Multiplier of the polynomial hashes and its inverse modulo 2**64 (odd, so the inverse exists).
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_powers: dict[int, np.ndarray] = {}


def byte_slices(column: pa.Array, limit: int = 1 << 20, rows: int = 512) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive runs of whole texts of at most ``limit`` bytes (one longer text stands alone) and ``rows`` texts.

    Yields first row, one past the last row, the run's UTF-8 bytes and its texts' offsets in them.
    A null text counts as empty. Working arrays stay in proportion to ``limit``, not to the batch.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = min(lo + rows, max(lo + 1, int(np.searchsorted(ends, ends[lo] + limit, "right")) - 1), n)
        yield lo, hi, whole[ends[lo] : ends[hi]], ends[lo : hi + 1] - ends[lo]
        lo = hi


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers scrambled so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the capital letters of ASCII and Latin-1 in lower case; lengths don't change."""
    out = _LOWER[data]
    accent = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    out[accent] += 0x20
    return out


def unused(name: str, columns: list[str]) -> str:
    """``name``, made longer until no column is called so (in any case of letters)."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
