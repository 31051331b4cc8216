"""Best-fit packing of documents into training sequences of several permitted lengths.

Lengths are in tokens of a byte-level vocabulary: the UTF-8 bytes of a text and
one end mark.  Documents longer than the longest sequence are cut into pieces;
no token is dropped.

Documents are dealt by a hash into blocks of bounded expected size, and each
block is packed on its own: pieces in falling length, each into the open
sequence with the least room that still holds it.  Where none does, a sequence
is opened at the permitted length with the least cost per token that the pieces
left can fill it with: short sequences cost less attention, long ones leave less
room unused.  In the end each sequence is cut down to the shortest permitted length
that holds its contents.  Opening one length only is tried as well, and the
cheapest of these packings is taken.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (2048, 4096, 8192, 16384)
SEQUENCE_COST = 64  # tokens' worth of work that every sequence costs besides its length
ATTENTION_LENGTH = 24_576  # length at which attention costs as much as all other work on a sequence
BLOCK_DOCS = 20_000
PACKED_SCHEMA = "doc_id bigint, piece int, start bigint, length int, bin bigint, offset int, capacity int"


def sequence_cost(length: int) -> float:
    """What training on a sequence costs, in tokens' worth of work without attention."""
    return SEQUENCE_COST + length * (1 + length / ATTENTION_LENGTH)


def _fill(free: int, counts: Counter[int], present: int) -> int:
    """Tokens of the pieces left that go into ``free`` tokens, the longest first; bit n of ``present`` is set if n is left."""
    room = free
    while fitting := present & ((2 << room) - 1):
        size = fitting.bit_length() - 1
        room -= min(counts[size], room // size) * size
        present = fitting ^ (1 << size)
    return free - room


def _packed(sizes: Sequence[int], lengths: list[int], only: int | None) -> tuple[list[int], list[int], list[int]]:
    """Best-fit packing that opens sequences at the least cost, or at length ``only`` wherever a piece allows it."""
    counts = Counter(sizes)
    present = sum(1 << n for n in counts)
    room: dict[int, list[int]] = {}  # free tokens -> bins with so many
    rooms = 0  # bit r is set if some bin has r free tokens
    fill: list[int] = []
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        counts[size] -= 1
        if not counts[size]:
            present ^= 1 << size
        fitting = rooms >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            b = room[free].pop()
            if not room[free]:
                rooms ^= 1 << free
        else:
            permitted = lengths[bisect_left(lengths, size) :]
            if only:
                free = max(only, permitted[0])
            else:
                free = min(permitted, key=lambda n: (sequence_cost(n) / (size + _fill(n - size, counts, present)), n))
            b = len(fill)
            fill.append(0)
        bins[i], offsets[i] = b, fill[b]
        fill[b] += size
        free -= size
        if free:
            if not room.setdefault(free, []):
                rooms ^= 1 << free
            room[free].append(b)
    return bins, offsets, [lengths[bisect_left(lengths, n)] for n in fill]


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes`` (each up to the longest length): (bin of each, offset of each, capacity of each bin)."""
    lengths = sorted(lengths)
    packings = (_packed(sizes, lengths, only) for only in (None, *lengths))
    return min(packings, key=lambda packing: sum(map(sequence_cost, packing[2])))


def _pieces(docs: pd.DataFrame, longest: int) -> pd.DataFrame:
    """One row per piece of up to ``longest`` tokens."""
    parts = -(-docs["tokens"].to_numpy() // longest)
    row = np.repeat(np.arange(len(docs)), parts)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = piece * longest
    length = np.minimum(docs["tokens"].to_numpy()[row] - start, longest)
    return pd.DataFrame({"doc_id": docs["doc_id"].array[row], "piece": piece, "start": start, "length": length})


def pack(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, bin, offset, capacity.

    ``start`` and ``length`` say which tokens of the document the piece holds,
    ``bin``, ``offset`` and ``capacity`` where it lies in which sequence.  Null
    and empty texts hold their end mark only.  Equal rows are packed each; an
    empty table gives an empty result, and further columns are ignored.
    """
    tokens = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint")
    blocks = max(1, -(-docs.count() // BLOCK_DOCS))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))
    rows = docs.select(F.col("doc_id").cast("bigint"), tokens.alias("tokens"), block.alias("block"))

    def packed(key: tuple, block_rows: pd.DataFrame) -> pd.DataFrame:
        pieces = _pieces(block_rows.sort_values(["doc_id", "tokens"]), max(lengths))
        bins, offsets, capacity = best_fit(pieces["length"].tolist(), lengths)
        pieces["bin"] = (int(key[0]) << 32) + np.array(bins, np.int64)
        pieces["offset"] = offsets
        pieces["capacity"] = np.array(capacity, np.int64)[bins]
        return pieces

    return rows.groupBy("block").applyInPandas(packed, PACKED_SCHEMA)
