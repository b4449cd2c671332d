"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np

# Fixed random values for the 256 bytes, and an odd base with its inverse modulo 2**64.
_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
# Texts are hashed together up to this length, which bounds the arrays held at once.
GROUP_LENGTH = 500_000


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a number over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words are lower-cased (A-Z) and split at ASCII white space. A shingle is `width` words in a row,
    or the whole text where it has fewer; a text without words has none.
    """
    sets: list[np.ndarray] = []
    group: list[list[bytes]] = []
    held = 0
    for text in texts:
        group.append((text or "").encode().lower().split())
        held += len(text or "")
        if held > GROUP_LENGTH:
            sets += _sets(group, width)
            group, held = [], 0
    return sets + (_sets(group, width) if group else [])


def _sets(split: list[list[bytes]], width: int) -> list[np.ndarray]:
    data = np.frombuffer(b"".join(b" ".join(words) + b" " for words in split), np.uint8)
    # Hash of bytes s to e: the difference of running sums, shifted back to the start.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    back = _powers(_INVERSE, len(data) + 1)
    ends = np.flatnonzero(data == ord(" "))
    starts = np.concatenate([[0], ends[:-1] + 1])
    sets, word = [], 0
    for words in split:
        n = len(words)
        first = starts[word : word + max(1, n - width + 1)]
        last = ends[min(word + width, word + max(1, n)) - 1 : word + max(1, n)]
        hashes = _mixed((sums[last] - sums[first]) * back[first])
        sets.append(np.unique(hashes) if n else hashes[:0])
        word += max(1, n)
    return sets
