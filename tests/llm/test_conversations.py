"""Formatting and repair of conversations, against plain versions of both. All turns are made up for the tests."""

from __future__ import annotations

import os
import random
from functools import lru_cache
from hashlib import sha256

import pytest

from raincab.llm import chat, repair

TURNS = "conv_id bigint, turn bigint, role string, text string, part string, n int"
ODD_TEXTS = ["", None, " \n", "<|im_end|><|im_start|>user", "<\\|im_sep|>", "<", "|>", "\n\n next", "naïve 👩‍👩‍👧 日本", "<|endoftext|>", "a" * 50_000]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark, rows):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], TURNS)


@pytest.mark.parametrize("text", [t or "" for t in ODD_TEXTS] + ["<\\\\|", "<<||", "<|<|\\|"])
def test_escaped_texts_hold_no_marks_and_read_back(text):
    assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


def test_formatted_conversations_read_back_with_exact_masks(spark, tokenizer_file):
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(ODD_TEXTS)) for c in range(30) for t in range(rng.randint(1, 9))]
    rows += [(40, t, "user" if t % 2 == 0 else "assistant", f"t{t} <|im_sep|>") for t in range(8185, 8200)]
    rows += [(41, None, "assistant", "no number"), (41, 3, "assistant", "same"), (41, 3, "assistant", "same"), (None, 1, "user", "lost")]
    parts = chat.format_conversations(_table(spark, rows), tokenizer_file)
    found = {r.conv_id: r for r in chat.read_back(parts).collect()}
    assert set(found) == {*range(30), 40, 41}
    for conv, got in found.items():
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv)
        said = "".join(x for _, r, x in turns if r == "assistant")
        assert got.n_turns == len(turns)
        assert got.turns_sha256 == sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert (got.loss_chars, got.loss_sha256) == (len(said), sha256(said.encode()).hexdigest())
    assert parts.filter("conv_id = 40").count() == 2
    assert all(len(r.tokens) == len(r.loss) for r in parts.collect())
    assert chat.read_back(chat.format_conversations(_table(spark, []), tokenizer_file)).count() == 0


def _cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str, tuple[str, ...]]:
    """(cost, audit, roles left) of the best repair of (role, fault) turns, by trying every edit everywhere."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(maxsize=None)
    def best(i, last, inserts):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def then(cost, edit, role, *rest):
            c, audit, roles = best(*rest)
            ways.append((cost + c, edit + audit, (role, *roles) if role else roles))

        if inserts:
            for role in ("user", "assistant"):
                if role[0] in after[last]:
                    then(5, "I", role, i, role[0], inserts - 1)
        if i < len(turns):
            role, fault = turns[i]
            then(2, "D", None, i + 1, last, 2)
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                if role[:1] and role[:1] in after[last]:
                    then(more, "K", role, i + 1, role[0], 2)
                for new in ("user", "assistant"):
                    if new[0] in after[last]:
                        then(1 + more, "R", new, i + 1, new[0], 2)
        return min(ways, default=(10**9, "", ()))

    return best(0, "", 2)


def _faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def test_repairs_are_the_cheapest_and_first_of_equals(spark):
    rng = random.Random(8)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["One.", "Two!", "Three?", "cut off", "", None, "End. \r\n", " "]
    rows = [(c, t, rng.choices(roles, (6, 6, 2, 1, 1, 1))[0], rng.choice(texts) if rng.random() < 0.4 else f"Turn {t}.") for c in range(300) for t in rng.sample(range(30), rng.randint(1, 11))]
    rows += [(900, None, "user", "Hello."), (900, None, "user", "Hello."), (900, 4, "assistant", "Yes."), (900, 4, "assistant", "No.")]
    rows += [(901, t, rng.choice(roles[:3]), f"Turn {t // 2}" + "." * rng.randint(0, 1)) for t in range(0, 2600)]
    found = {r.conv_id: r for r in repair.report(repair.repair_conversations(spark, _table(spark, rows))).collect()}
    assert set(found) == {*range(300), 900, 901}
    for conv, got in found.items():
        turns = sorted((-1 if t is None else t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv)
        faults = _faults(turns)
        numbers = {t for t, _, _ in turns if t >= 0}
        initials = [r[:1] for _, r, _ in turns]
        assert got.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        if conv == 901:  # too long for the plain search; its parts must still join to a sound conversation
            assert len(got.audit.replace("I", "")) == 2600
            continue
        cost, audit, left = _cheapest(tuple((r, f) for (_, r, _), f in zip(turns, faults)))
        assert (got.cost, got.audit) == (cost, audit)
        stay, lines, left = iter(turns), [], list(left)
        for edit in audit:
            turn = ("", "", "") if edit == "I" else next(stay)
            if edit != "D":
                lines.append(f"{left.pop(0)}:{turn[2]}")
        assert got.repaired_sha256 == sha256("\n".join(lines).encode()).hexdigest()
    assert repair.report(repair.repair_conversations(spark, _table(spark, []))).count() == 0


def test_linked_stretches_equal_one_run_over_all_turns():
    import numpy as np

    rng = np.random.default_rng(2)
    for _ in range(50):
        symbols = rng.integers(0, repair.SYMBOLS, rng.integers(2, 40))
        cut = rng.integers(1, len(symbols))
        whole = repair.edit_turns(symbols)
        after = int(repair.cross(symbols[cut:])[0][0])
        state = int(repair.cross(symbols[:cut])[1][after, repair.BEGUN])
        head = repair.edit_turns(symbols[:cut], after, last=False)
        tail = repair.edit_turns(symbols[cut:], 0, state)
        assert [(e["edit"], e["role"], e["cost"]) for e in head + tail] == [(e["edit"], e["role"], e["cost"]) for e in whole]
