"""The Merkle manifest against a plain version that holds every tree in memory."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from raincab.llm import merkle

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, digest string, tree int"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes):
    """(top, siblings of every node up to it) of a row of digests."""
    proofs, at, row = [""] * len(nodes), list(range(len(nodes))), nodes
    while len(row) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            proofs[i] += "".join(row[run:place] + row[place + 1 : run + 16])
        at = [place // 16 for place in at]
        row = [_hash(*row[i : i + 16]) for i in range(0, len(row), 16)]
    return row[0], proofs


def _plain(rows):
    trees = {}
    for doc in rows:
        trees.setdefault(doc[1], []).append((doc[0] is not None, doc[0] or 0, _hash(*map(_field, doc))))
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: _tree([leaf for *_, leaf in sorted(trees[s])]) for s in sources}
    root, above = _tree([tops[s][0] for s in sources])
    return root, {
        (doc_id if known else None, leaf, tops[s][0], _hash(proof + up))
        for s, up in zip(sources, above)
        for (known, doc_id, leaf), proof in zip(sorted(trees[s]), tops[s][1])
    }


def _check(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
    docs = docs.withColumn("sent", merkle.leaf_digest(text=F.when(F.col("doc_id") % 7 == 3, "changed").otherwise(F.col("text"))))
    found = merkle.manifest(spark, docs, keep=["sent"]).select(
        "*", F.sha2(siblings, 256).alias("proof_digest"), merkle.folded_root(F.col("sent"), F.col("proof")).alias("folded")
    ).collect()
    root, plain = _plain(rows)
    assert len(found) == len(rows) and {r.root for r in found} == {root}
    assert {(r.doc_id, r.leaf, r.subroot, r.proof_digest) for r in found} == plain
    assert all((r.folded == root) == (r.doc_id is None or r.doc_id % 7 != 3) for r in found)


def test_manifest_with_a_large_source_and_odd_rows(spark):
    rows = [(i * 3, "hot", "en", i, f"text {i}") for i in range(2 * merkle.BLOCK + 1)]
    rows += [(i, f"s{i % 40}", None, None, None) for i in range(1, 300)]
    rows += [(None, None, "en", 0, ""), (None, None, "en", 0, "x"), (5000, "", "é", 3, "日本"), (1, "alone", "", 1, "A" * 100_000)]
    _check(spark, rows)


def test_manifest_of_few_documents(spark):
    _check(spark, [(1, "a", "en", 1, "one")])
    _check(spark, [(1, "a", "en", 1, "one"), (2, None, "en", 1, "two"), (4, "b", "en", 1, "two")])
    assert merkle.manifest(spark, spark.createDataFrame([], SCHEMA)).count() == 0
