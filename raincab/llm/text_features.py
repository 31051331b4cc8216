"""Hashed word and character n-gram features of whole texts, computed on NumPy arrays.

A text is read as its UTF-8 bytes, with every run of ASCII white space as a
word boundary.  Its features are

- each word,
- each pair of neighbouring words,
- each run of ``n`` bytes inside a word, the boundary before and after it
  included, for every ``n`` in ``FeatureSpec.char_sizes``,

each hashed to one of ``2 ** bits`` buckets.  A pair is hashed from the
difference of its words' hashes, so every immediate repetition of a word falls
into the same bucket and is learned as one feature.

Texts are read in blocks of bounded size, so memory does not grow with the
length of a text.  Texts above the block size are cut at white space; only the
word pair across a cut is not counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SPACES = b"\t\n\x0b\x0c\r "
_TO_SPACE = bytes(32 if b in _SPACES else b for b in range(256))


@dataclass(frozen=True)
class FeatureSpec:
    """Which features are taken from a text; lower_case folds A-Z only."""

    bits: int = 18
    char_sizes: tuple[int, ...] = (3, 4)
    pairs: bool = True
    lower_case: bool = False


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, BLOCK_BYTES + 4096)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES + 4096)


def _bucket(h: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """Mix 64-bit hashes and keep ``bits`` of them."""
    h = (h + np.uint64(seed)) * _MIX
    h ^= h >> np.uint64(32)
    h *= _MIX
    return (h >> np.uint64(64 - bits)).astype(np.int64)


def block_features(block: bytes, spec: FeatureSpec) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start offset, bucket) arrays of a block's features, one pair of arrays per feature kind.

    The block must start and end with a space; offsets ascend.
    """
    x = np.frombuffer(block, np.uint8)
    gap = x == 32
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    start, end = edge[0::2], edge[1::2]
    if not len(start):
        return
    sums = np.zeros(len(x) + 1, np.uint64)
    np.cumsum(x * _UP[: len(x)], dtype=np.uint64, out=sums[1:])
    words = (sums[end] - sums[start]) * _DOWN[start]
    yield start, _bucket(words, spec.bits, 1)
    if spec.pairs:
        near = block_neighbours(x, start, end)
        yield start[:-1][near], _bucket((words[1:] - words[:-1])[near], spec.bits, 2)
    x32 = x.astype(np.uint32)
    blanks = np.zeros(len(x) + 1, np.int32)
    np.cumsum(gap, dtype=np.int32, out=blanks[1:])
    for n in spec.char_sizes:
        last = len(x) - n + 1
        if last <= 0:
            continue
        h = x32[:last] * np.uint32(0x01000193 + 2 * n)
        for k in range(1, n):
            h += x32[k : k + last]
            h *= np.uint32(0x85EBCA6B)
            h ^= h >> np.uint32(15)
        inside = blanks[n - 1 : n - 1 + last] == blanks[1 : 1 + last]
        at = np.flatnonzero(inside)
        yield at, ((h[at] * np.uint32(0xC2B2AE35)) >> np.uint32(32 - spec.bits)).astype(np.int64)


def block_neighbours(x: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """True where a word and the next belong to the same text (texts are set apart by a zero byte word)."""
    mark = (x[start] == 0) & (end - start == 1)
    return ~(mark[1:] | mark[:-1])


def blocks(
    texts: Iterable[str | None], lower_case: bool
) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Pack texts into blocks: (bytes, index of each text with a part in the block, starts, stops of the parts).

    Parts are set apart by a word of one zero byte, which belongs to no text.
    """
    parts: list[bytes] = []
    owner: list[int] = []
    at: list[int] = []
    to: list[int] = []
    size = 0

    def packed():
        return b"".join(parts), np.array(owner, np.int64), np.array(at, np.int64), np.array(to, np.int64)

    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace").translate(_TO_SPACE)
        if lower_case:
            raw = raw.lower()
        done = 0
        while done < len(raw):
            stop = len(raw)
            if stop - done > BLOCK_BYTES:
                stop = raw.rfind(b" ", done + 1, done + BLOCK_BYTES)
                stop = stop if stop > done else done + BLOCK_BYTES
            if size and size + stop - done > BLOCK_BYTES:
                yield packed()
                parts, owner, at, to, size = [], [], [], [], 0
            owner.append(i)
            at.append(size)
            to.append(size + 1 + stop - done)
            parts += [b" ", raw[done:stop], b" \0 "]
            size += stop - done + 4
            done = stop
    if parts:
        yield packed()


def linear_sums(texts: list[str | None], table: np.ndarray, spec: FeatureSpec) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the sum of ``table`` over its features, and the number of features."""
    total = np.zeros(len(texts))
    count = np.zeros(len(texts))
    for block, owner, at, to in blocks(texts, spec.lower_case):
        for where, bucket in block_features(block, spec):
            sums = np.zeros(len(bucket) + 1)
            np.cumsum(table[bucket], out=sums[1:])
            first, last = np.searchsorted(where, at), np.searchsorted(where, to)
            np.add.at(total, owner, sums[last] - sums[first])
            np.add.at(count, owner, last - first)
    return total, count


def text_counts(text: str | None, spec: FeatureSpec) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of one text with the number of features in each."""
    found = []
    for block, _, at, to in blocks([text], spec.lower_case):
        for where, bucket in block_features(block, spec):
            found += [bucket[a:b] for a, b in zip(np.searchsorted(where, at), np.searchsorted(where, to))]
    if not found:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    ids, n = np.unique(np.concatenate(found), return_counts=True)
    return ids.astype(np.int32), n.astype(np.float32)
