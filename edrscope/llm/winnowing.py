"""Document fingerprints by winnowing: the smallest k-gram hash of every window of hashes.

Two texts that share a passage of at least ``gram + window - 1`` characters share a fingerprint
hash, whatever stands around it; the kept position says where.

Null texts count as empty and have no hashes; a text shorter than a k-gram has the hash of all of
it, and one with fewer k-grams than a window has the smallest of them. All texts use one window, so
a passage is represented alike in short and long ones. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2**64, and those of its inverse."""
    return tuple(
        np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)])
        for b in (np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64)))
    )


def rolling_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """Hash of every run of ``gram`` codes: differences of one running polynomial sum."""
    up, down = _powers(max(1 << 17, 1 << len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    h = (sums[gram:] - sums[:-gram]) * down[: len(codes) - gram + 1]
    h ^= h >> np.uint64(31)
    h *= _MIX
    return h ^ (h >> np.uint64(29))


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of each window, the rightmost of equals, each once."""
    window = min(window, len(hashes))
    at, best, width = np.arange(len(hashes)), hashes, 1
    while width < window:  # windows of twice the width from two overlapping ones
        step = min(width, window - width)
        right = best[step:] <= best[:-step]
        at = np.where(right, at[step:], at[:-step])
        best = np.minimum(best[step:], best[:-step])
        width += step
    return at[np.r_[True, at[1:] != at[:-1]]]


def winnow(text: str | None, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (signed) and positions (code points) that represent one whole text."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = rolling_hashes(codes, min(gram, len(codes)))
    at = window_minima(hashes, window)
    return hashes[at].view(np.int64), at


def fingerprint(text: Column | str, gram: int = 12, window: int = 32) -> Column:
    """Column of struct(hashes, positions) for a column of whole texts."""

    @F.arrow_udf("hashes array<bigint>, positions array<bigint>")
    def winnowed(texts: pa.Array) -> pa.Array:
        found = [winnow(t, gram, window) for t in texts.to_pylist()]
        offsets = pa.array(np.cumsum([0, *(len(h) for h, _ in found)]), pa.int32())
        flat = [np.concatenate([np.zeros(0, np.int64), *part]) for part in ([f[0] for f in found], [f[1] for f in found])]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(v)) for v in flat], ["hashes", "positions"])

    return winnowed(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have; 1 if neither has any."""
    either = F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a["hashes"], b["hashes"])) / either)


def printed(fingerprint: Column) -> Column:
    """The hashes in order as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint["hashes"], lambda h: F.lpad(F.hex(h), 16, "0")), ""))
