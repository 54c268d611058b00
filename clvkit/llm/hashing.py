"""Vectorised 64-bit hashes of words and word windows.

A word's hash is a polynomial over its bytes, read off a running sum, so a text
is hashed with a fixed number of array operations whatever its word count.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPAN = 1 << 20
_BLANKS = b" \t\n\v\f\r"


class Words(NamedTuple):
    """Hash of each word and the byte offsets where it starts and ends."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * _STEP
    return values ^ (values >> np.uint64(29))


def byte_codes(fold_case: bool = False, alphanumeric: bool = False) -> np.ndarray:
    """A code per byte, 0 for bytes that separate words.

    Words are runs of bytes other than ASCII white space, or, with
    ``alphanumeric``, of ASCII letters and digits and all non-ASCII bytes.
    ``fold_case`` gives A-Z the codes of a-z.
    """
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    if alphanumeric:
        codes[[b for b in range(128) if not chr(b).isalnum()]] = 0
    codes[list(_BLANKS)] = 0
    return codes


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_tables = {"size": 0}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if _tables["size"] < count:
        size = max(count, 2 * _tables["size"], 1 << 14)
        _tables.update(up=_powers(_BASE, size), down=_powers(pow(_BASE, -1, 1 << 64), size), size=size)
    return _tables["up"], _tables["down"]


def hash_words(data: bytes, codes: np.ndarray) -> Words:
    """Hash every word of UTF-8 ``data``; equal words have equal hashes."""
    buffer = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(codes[buffer] != 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # one pass for all but very long texts
        base = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, base + _SPAN, side="right")))
        stop = int(ends[last - 1])
        up, down = _power_tables(stop - base)
        total = np.zeros(stop - base + 1, np.uint64)
        np.cumsum(codes[buffer[base:stop]] * up[: stop - base], out=total[1:])
        at = starts[first:last] - base
        hashes[first:last] = (total[ends[first:last] - base] - total[at]) * down[at]
        first = last
    return Words(mix(hashes), starts, ends)


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words; a shorter text is one run of all its words."""
    width = min(width, len(words))
    if not width:
        return words[:0]
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * _STEP + words[k : k + count]
    return mix(total + np.uint64(width))


def running_hash(codes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """``before``, the running hash of earlier codes (at first one zero), continued over ``codes``."""
    up, _ = _power_tables(len(before) + len(codes))
    more = np.cumsum(codes * up[len(before) - 1 : len(before) - 1 + len(codes)], dtype=np.uint64)
    return np.concatenate([before, more + before[-1]])


def span_hashes(running: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the spans of ``width`` codes from ``starts`` on; equal spans have equal hashes."""
    _, down = _power_tables(len(running))
    return (running[starts + width] - running[starts]) * down[starts]
