"""Conversations as training text with a token mask over what the assistant says.

A conversation is rendered whole and encoded once, with the offsets of every
token.  Each turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``.  The marks are
tokens of their own, so a token never lies across the edge of a text.  The spans of
the assistant's texts are matched with the sorted token offsets by binary search;
the tokens within them carry the loss.

All control strings begin with ``<|``.  Where a text holds ``<|``, a backslash is put
between the two characters, and one more where backslashes stand there already, so
that no text can end its turn or start another, and every text can be read back.

Rows are dealt out by conversation and by stretches of ``STRETCH`` turn numbers.  A
conversation with turns in several stretches gives one part for each, cut between
turns, where a mark separates the tokens anyway; so do more than ``PART_CHARS``
characters.  The parts joined are the whole conversation, and none needs a task or a
row that grows with it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

from raincab.llm.in_order import fold_parts

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
STRETCH = 8192
PART_CHARS = 4_000_000
PART_SCHEMA = (
    "conv_id bigint, stretch bigint, part int, formatted string, tokens array<int>, loss array<boolean>, "
    "loss_spans array<struct<start: int, end: int>>"
)


def escape(text: str) -> str:
    """``text`` without control strings."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    turns = formatted.split(START)[1:]
    halves = [turn.removesuffix(END).split(SEPARATOR) for turn in turns]
    return [(unescape(role), unescape(text)) for role, text in halves]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False, special=True) for mark in (START, SEPARATOR, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # offsets include the spaces of a token
    return tokenizer


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text of (role, text) turns and the sorted spans of the assistant's texts in it."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(pieces), spans


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for each token that has characters within one of the spans; both are sorted."""
    mask = np.zeros(len(offsets) + 1, np.int64)
    if spans and len(offsets):
        starts, ends = np.array(spans).T
        first = np.searchsorted(offsets[:, 1], starts, "right")
        last = np.maximum(np.searchsorted(offsets[:, 0], ends, "left"), first)
        np.add.at(mask, first, 1)
        np.add.at(mask, last, -1)
    return np.cumsum(mask[:-1]) > 0


def masked_spans(offsets: np.ndarray, mask: np.ndarray) -> list[dict]:
    """The stretches of characters that the masked tokens cover."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return [{"start": int(offsets[a, 0]), "end": int(offsets[b - 1, 1])} for a, b in edges.reshape(-1, 2)]


def _encoded(tokenizer: Tokenizer, turns: list[tuple[str, str]]) -> dict:
    formatted, spans = render(turns)
    encoding = tokenizer.encode(formatted, add_special_tokens=False)
    offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
    mask = loss_mask(offsets, spans)
    return {"formatted": formatted, "tokens": encoding.ids, "loss": mask.tolist(), "loss_spans": masked_spans(offsets, mask)}


def _parts(batches: Iterator[pd.DataFrame], tokenizer: Tokenizer) -> Iterator[dict]:
    """The parts of sorted rows, one after the other; no more than one part is held."""
    now, part, turns, size = None, 0, [], 0
    for batch in batches:
        for conv, stretch, role, text in zip(batch["conv_id"].tolist(), batch["stretch"].tolist(), batch["role"], batch["text"]):
            key = (conv, stretch)
            if turns and (key != now or size > PART_CHARS):
                yield {"conv_id": now[0], "stretch": now[1], "part": part, **_encoded(tokenizer, turns)}
                part, turns, size = part + 1, [], 0
            if key != now:
                now, part = key, 0
            turns.append((role, text))
            size += len(text)
    if turns:
        yield {"conv_id": now[0], "stretch": now[1], "part": part, **_encoded(tokenizer, turns)}


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per part of a conversation: its formatted text, tokens, loss mask and the characters under it.

    ``turns`` has conv_id, turn, role and text; ``tokenizer_file`` is a byte-level
    tokenizer's JSON definition on the machine that plans the job.  Parts of a
    conversation are ordered by (stretch, part).  Turns ascend by number, those
    without one first, then by role and text; a missing role or text is an empty one,
    and repeated rows are turns of their own.  Rows without a conv_id are left out.
    Further columns are ignored, and an empty table gives an empty result.
    """
    with open(os.fspath(tokenizer_file), encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, size = [], 0
        for row in _parts(batches, _tokenizer(definition)):
            chunk.append(row)
            size += len(row["formatted"])
            if size > PART_CHARS:
                yield pd.DataFrame(chunk)
                chunk, size = [], 0
        if chunk:
            yield pd.DataFrame(chunk)

    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))).cast("bigint").alias("stretch"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    dealt = rows.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")
    return dealt.select("conv_id", "stretch", "role", "text").mapInPandas(encode, PART_SCHEMA)


class _Reading:
    """What a formatted conversation says, read back part by part."""

    def __init__(self) -> None:
        self.turns, self.loss_chars = 0, 0
        self.said, self.under_loss = sha256(), sha256()
        self.formatted_chars = 0

    def add(self, row: tuple) -> None:
        for role, text in read_turns(row.formatted):
            self.turns += 1
            self.said.update(f"{role}\n{text}\n".encode())
        for span in row.loss_spans:
            text = unescape(row.formatted[span["start"] : span["end"]])
            self.loss_chars += len(text)
            self.under_loss.update(text.encode())
        self.formatted_chars += len(row.formatted)

    def result(self) -> tuple:
        return self.turns, self.said.hexdigest(), self.loss_chars, self.under_loss.hexdigest(), self.formatted_chars


def read_back(parts: DataFrame) -> DataFrame:
    """One row per conversation: digests of its turns and of the text under the loss mask, read from the formatted parts."""
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    rows = parts.select("conv_id", "stretch", "part", "formatted", "loss_spans")
    return fold_parts(rows, ["stretch", "part"], _Reading, schema)
