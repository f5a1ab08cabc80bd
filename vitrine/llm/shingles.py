"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20260101)
_BYTES = _RNG.integers(1, 1 << 63, 256, np.uint64)
_BASE = np.uint64(0x5851F42D4C957F2D)
_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word. Words up to a byte are prefix sums of a
    polynomial, whose difference over a word is scaled back by its position."""
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    steps = np.full(int((ends - starts).max(initial=0)), _BASE)
    powers = np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(steps)])
    lengths = ends - starts
    first = np.repeat(starts, lengths)
    where = np.repeat(np.cumsum(lengths) - lengths, lengths)
    offset = np.arange(len(first)) - where
    terms = _BYTES[data[first + offset]] * powers[offset]
    return _mixed(np.add.reduceat(terms, np.cumsum(lengths) - lengths)) if len(starts) else terms, starts


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The distinct shingles of ``width`` words of each text, as sorted 64-bit
    hashes. A text with fewer words has one shingle, all its words; a text
    without words has none. A-Z are lower-cased; words end at white space."""
    encoded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    hashes, starts = _word_hashes(np.frombuffer(b" ".join(encoded), np.uint8))
    limits = np.searchsorted(starts, np.cumsum([len(e) + 1 for e in encoded]))
    found = hashes[:max(0, len(hashes) - width + 1)].copy()
    for i in range(1, width):
        found = _mixed(found * _BASE + hashes[i:i + len(found)])
    sets, first = [], 0
    for last in limits.tolist():
        if last - first >= width:
            sets.append(np.unique(found[first:last - width + 1]))
        else:
            whole = np.zeros(min(1, last - first), np.uint64)
            for h in hashes[first:last]:
                whole = _mixed(whole * _BASE + h + np.uint64(1))
            sets.append(whole)
        first = last
    return sets
