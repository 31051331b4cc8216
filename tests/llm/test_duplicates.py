"""Exact and near deduplication against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from raincab.llm import components, exact_dedup, simhash
from raincab.sources.stages import new_run_dir

SCHEMA = "doc_id bigint, text string, kept string, fp int"
ODD = [(9, None), (4, ""), (7, " "), (8, "\n\t "), (1, "a  b"), (2, "a b"), (3, "a\x0bb"), (5, "A b"), (6, "a b"), (6, "a b")]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)


def _equal_texts(rows):
    normal = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    groups = defaultdict(list)
    for i, t in normal:
        groups[t].append(i)
    return sorted((i, min(groups[t]), len(groups[t]), i == min(groups[t]), t) for i, t in normal)


def test_equal_texts_are_grouped(spark):
    want = [(*r[:4], hashlib.sha256(r[4].encode()).hexdigest()) for r in _equal_texts(ODD)]
    found = exact_dedup.deduplicate(spark, _docs(spark, ODD))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert exact_dedup.deduplicate(spark, _docs(spark, [])).count() == 0


def test_texts_that_share_a_digest_are_told_apart_by_their_bytes(spark):
    docs, store = _docs(spark, ODD[:-1]), new_run_dir(spark, "clash")

    def length(text):
        return F.length(text).cast("string")

    exact_dedup.record(docs, store, digest=length)
    exact_dedup.update_state(spark, store)
    found = exact_dedup.decide(spark, docs, store, digest=length).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(tuple(r) for r in found.collect()) == [r[:4] for r in _equal_texts(ODD[:-1])]


def test_later_deliveries_meet_the_state_of_earlier_ones(spark):
    store, rows = new_run_dir(spark, "deliveries"), ODD[:-1]
    for part in (rows[:4], rows[4:]):
        exact_dedup.record(_docs(spark, part), store)
        exact_dedup.update_state(spark, store, files_per_batch=1)
    state = {(r.keep_id, r.n) for r in exact_dedup.current_state(spark, store).collect()}
    assert state == {(r[1], r[2]) for r in _equal_texts(rows)}


def test_a_later_delivery_alone_is_compared_with_the_stored_texts(spark):
    store, folder = new_run_dir(spark, "alone"), new_run_dir(spark, "delivered texts")

    def length(text):
        return F.length(text).cast("string")

    parts = [[(1, "aa"), (2, "c c"), (3, "only")], [(4, "bb"), (5, "c \t c"), (6, "aa"), (7, "seven")]]
    for i, part in enumerate(parts):
        _docs(spark, part).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        exact_dedup.record(docs, store, digest=length)
        exact_dedup.update_state(spark, store)
        found = exact_dedup.decide(spark, docs, store, digest=length).select("doc_id", "keep_id", "group_size", "kept")
        assert sorted(tuple(r) for r in found.collect()) == [r[:4] for r in _equal_texts(sum(parts[: i + 1], []))]


def _components(prints, max_bits):
    """Smallest id reachable, by growing each group until nothing joins it."""
    found = {}
    for start in sorted(prints):
        if start not in found:
            edge = [start]
            while edge:
                x = edge.pop()
                found[x] = start
                edge += [y for y in prints if y not in found and (prints[x] ^ prints[y]).bit_count() <= max_bits and y not in edge]
    return found


def test_fingerprints_within_the_distance_are_linked_whatever_bits_differ(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for n in rng.integers(1, 7, 60)]
    prints = {i: int(x) for i, x in enumerate([*base, *(int(b) ^ f for b, f in zip(base, flips))])}
    rows = [(x - (1 << 64) if x >> 63 else x,) for x in prints.values()]
    for max_bits in (1, 3, 4):
        found = {tuple(v & ((1 << 64) - 1) for v in r) for r in simhash.links(spark.createDataFrame(rows, "fp bigint"), max_bits).collect()}
        values = list(prints.values())
        want = {frozenset((x, y)) for x in values for y in values if x != y and (x ^ y).bit_count() <= max_bits}
        assert {frozenset(p) for p in found} == want


def _signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_a_dense_cluster_needs_few_links(spark):
    centre, far = 0x9E3779B97F4A7C15, 0x0123456789ABCDEF
    flips = [1 << i | 1 << j for i in range(40) for j in range(i)]
    chain = [far ^ ((1 << 3 * i) - 1) for i in range(20)]  # each is linked to the next ones only
    prints = {x: x for x in [centre, *(centre ^ f for f in flips), *chain]}
    table = spark.createDataFrame([(_signed(x),) for x in prints], "fp bigint")
    nearby = simhash.nearby_links(table)
    assert len(flips) < nearby.count() < 10 * len(prints)
    roots = components.smallest_reachable(spark, nearby)
    grouped = table.join(roots, table.fp == roots.node, "left").selectExpr("fp", "coalesce(root, fp) AS part")
    assert simhash.links(grouped, group="part").count() < len(chain)
    found, want = defaultdict(set), defaultdict(set)
    for row in simhash.linked_groups(spark, table).collect():
        found[row.root].add(row.fp)
    for x, start in _components(prints, 4).items():
        want[start].add(_signed(x))
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, want.values())) and len(want) == 2


def test_near_duplicates_of_documents(spark):
    rng = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(500)])
    rows = [(i, " ".join(rng.choice(words, 300))) for i in range(10, 30)]
    rows += [(i + 100, t + " tail") for i, t in rows] + [(i + 200, t.upper()) for i, t in rows[:5]] + ODD
    prints = {i: simhash.fingerprint(t) for i, t in rows}
    want = _components(prints, 4)
    found = simhash.near_duplicates(spark, _docs(spark, rows)).collect()
    assert sorted(tuple(r) for r in found) == sorted((i, f"{prints[i]:016x}", want[i]) for i, _ in rows)
    assert prints[9] == prints[4] == prints[8] == 0
    assert simhash.near_duplicates(spark, _docs(spark, [])).count() == 0


def test_documents_without_an_id_link_others(spark, monkeypatch):
    prints = spark.createDataFrame([(3, 0), (None, 0b1111), (2, 0b11111111), (None, -1)], "doc_id bigint, fp bigint")
    monkeypatch.setattr(simhash, "with_fingerprints", lambda docs, words_each: docs)
    found = {(r.doc_id, r.fingerprint[-2:], r.component_id) for r in simhash.near_duplicates(spark, prints).collect()}
    assert found == {(3, "00", 2), (None, "0f", 2), (2, "ff", 2), (None, "ff", None)}


@pytest.mark.parametrize("length", [2, 40])
def test_a_chain_is_one_component(spark, length):
    links = spark.createDataFrame([(i, i + 1) for i in range(length)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {tuple(r) for r in components.smallest_reachable(spark, links).collect()}
    assert found == {(i, 0) for i in range(1, length + 1)} | {(101, 100)}


def test_documents_without_an_id_are_told_apart_by_text(spark):
    rows = [(None, "one text"), (None, "one  text"), (None, "another text"), (4, "a third text"), (None, "a third text"), (7, "a third text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    decided = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_dedup.deduplicate(spark, docs).collect())
    assert decided == [
        ("4", "4", 3, True), ("7", "4", 3, False), ("None", "4", 3, False),
        ("None", "None", 1, True), ("None", "None", 2, True), ("None", "None", 2, True),
    ]
    for keep in (exact_dedup.keep_first, simhash.keep_one):
        texts = sorted(" ".join(r.text.split()) for r in keep(spark, docs).collect())
        assert texts == ["a third text", "a third text", "another text", "one text"], keep


def test_a_copied_text_does_not_lend_its_digest_to_others_under_the_same_id(spark):
    rows = [(1, "one"), (1, "other"), (2, "one"), (None, "one"), (None, "a third")]
    found = exact_dedup.deduplicate(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    one, other, third = (hashlib.sha256(t.encode()).hexdigest() for t in ("one", "other", "a third"))
    want = {(1, 1, 3, True, one), (2, 1, 3, False, one), (None, 1, 3, False, one), (1, 1, 1, True, other), (None, None, 1, True, third)}
    assert len(found) == len(rows) and {tuple(r) for r in found} == want


def test_different_texts_under_one_id_are_not_lost(spark):
    rows = [(1, "a text about rain"), (5, "a text  about rain"), (5, "something else altogether, of another kind"), (5, "a text about rain")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted((r.doc_id, r.text[:9]) for r in exact_dedup.keep_first(spark, docs).collect()) == [(1, "a text ab"), (5, "something")]
    kept = {(r.doc_id, r.text[:9]) for r in simhash.keep_one(spark, docs).collect()}
    assert {(1, "a text ab"), (5, "something")} <= kept
