"""Words, shingles and hashes of many texts at once, straight from Arrow buffers.

A word is a run of bytes without ASCII white space, so word boundaries in UTF-8 bytes
are those in characters. All functions work on a block of whole texts laid end to end:
``data`` holds their bytes, ``bounds`` the offset of each text plus the end of the last.
Blocks stay near one megabyte whatever the length of a batch; only a single text that is
longer than that makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.default_rng(20240917)
_BYTE_VALUES = _rng.integers(1 << 20, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_PLACE_VALUES = _rng.integers(1 << 20, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit of x."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if len(known) <= 2 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, data, bounds) for runs of whole texts. Null reads as empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of its first word, plus the total."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = ~gap[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
    after = np.concatenate((inside[1:], [False])) & ~cut[1:]
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, bounds)


def prefix_hash(data: np.ndarray, fold_case: bool) -> np.ndarray:
    """Running sums from which span_hash gets the hash of any span."""
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    values *= _power(_BASE, len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans' bytes, equal for equal bytes wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * _power(_INVERSE, len(prefix))[starts])


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the bounds of each text's words among them."""
    starts, ends, words = word_spans(data, bounds)
    return span_hash(prefix_hash(data, fold_case), starts, ends), words


def shingles(words: np.ndarray, bounds: np.ndarray, k: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every k consecutive words of a text, in order, and each text's bounds among them.

    With short, a text of fewer than k words gives its whole sequence as one; else nothing.
    """
    n = np.diff(bounds)
    count = np.maximum(n - k + 1, (n > 0) & short)
    out = np.concatenate(([0], np.cumsum(count)))
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], count)
    end = np.repeat(bounds[1:], count)
    total = np.zeros(out[-1], np.uint64)
    for j in range(k):
        there = at + j
        inside = there < end
        total += np.where(inside, words[np.minimum(there, len(words) - 1)] * _PLACE_VALUES[j], np.uint64(0))
    return mix(total), out


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted, without repeats, and their bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][bounds[:-1] < len(values)]] = True
    return values[new], np.concatenate(([0], np.cumsum(new)))[bounds]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values."""
    total = np.zeros(len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
