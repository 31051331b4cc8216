"""Licences, code search, mixing, page text, sharding and packing on small rows built here."""

from __future__ import annotations

import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from raincab.llm import code_search, html_text, licences, mixing, packing, sharding

SCHEMA = "doc_id bigint, text string, source string, lang string, rank string, weight int"


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)


def _many(n=400):
    return [(i, "word " * (i % 37), "hot" if i % 3 else f"s{i % 5}", "en" if i % 4 else None) for i in range(n)]


def test_licence_notices_on_one_line_or_wrapped(spark):
    wrapped = "/*\n * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except in\n * compliance with the License.\n * You may obtain a copy of the License at\n *\n"
    texts = ["Some text.\nReleased under the MIT License.\nMore", "Licensed under CC BY-NC 4.0.", wrapped, "A licence is needed.", "", None]
    found = licences.scan_licences(spark, _docs(spark, [(i, t, "s", "en") for i, t in enumerate(texts)])).collect()
    assert [r.licences for r in sorted(found)][:2] == [["MIT"], ["CC-BY-NC-4.0"]]
    assert [r.licences for r in sorted(found)][2:] == [["Apache-2.0"], [], [], []]
    assert all(any(k in s.lower() for k in licences.KEY_WORDS) for known in licences.SENTENCES.values() for s in known)


def test_standard_notices_with_free_parts(spark):
    gnu = "/* {} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {} General Public License as published\n * by the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version.\n */"
    bsd = [s for i in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names") for s in licences.SENTENCES[i][:1]]
    named = f"{bsd[0]}:\n\n1. {bsd[1]}.\n2. {bsd[2]}.\n3. {bsd[3]}.\n".replace("the copyright holder nor", "Example Inc. nor")
    cases = [
        (named, ["BSD-3-Clause"]),
        (gnu.format("This library", "Lesser", "2.1"), ["LGPL-2.1-or-later"]),
        (gnu.format("Mill", "Affero", "3").replace("Affero General", "Affero\n * General"), ["AGPL-3.0-or-later"]),
        ("<!-- SPDX-License-Identifier: MIT -->\ntext", ["MIT"]),
        ("// SPDX-License-Identifier: (GPL-2.0+ OR Zlib) AND Apache-2.0 WITH LLVM-exception", ["GPL-2.0-or-later", "Zlib", "Apache-2.0"]),
    ]
    found = licences.scan_licences(spark, _docs(spark, [(i, t, "s", "en") for i, (t, _) in enumerate(cases)])).collect()
    assert [r.licences for r in sorted(found)] == [want for _, want in cases]


def test_short_notices_and_prose_about_licences(spark):
    cases = [
        ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
        ("It works. This project is licensed under the terms of the MIT license.", ["MIT"]),
        ("Licensed under the BSD 3-Clause License.", ["BSD-3-Clause"]),
        ("# Mill\n\nLicense: MIT\n", ["MIT"]), (" * License: Apache-2.0", ["Apache-2.0"]),
        ("Text is available under the Creative Commons Attribution-ShareAlike 4.0 License; additional terms may apply.", ["CC-BY-SA-4.0"]),
        ("The source code is released under the GNU General Public License v3.0.", ["GPL-3.0-only"]),
        ("Software licensed under the MIT License can be reused in most products.", []),
        ("The driver's license: MIT students may renew it here.", []), ("Is it available under the MIT program?", []),
        ("We compared the MIT license with the BSD 3-Clause License.", []),
    ]
    found = licences.scan_licences(spark, _docs(spark, [(i, t, "s", "en") for i, (t, _) in enumerate(cases)])).collect()
    assert [r.licences for r in sorted(found)] == [want for _, want in cases]


def test_longer_rules_use_up_their_sentences(spark):
    ids = spark.createDataFrame([(["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "mit-short"],)], "ids array<string>")
    assert ids.select(licences.match_rules(F.col("ids"))).first()[0] == ["MIT", "BSD-3-Clause"]


@pytest.mark.parametrize("k", [3, 500])
def test_nearest_codes_equal_brute_force(spark, k):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(size=64).tolist()) for i in range(120)] + [(i, [1.0] * 64) for i in range(200, 240)] + [(300, None), (301, [])]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    codes = {i: sum(1 << b for b, x in enumerate(v) if x > 0) for i, v in vectors if v}
    want = set()
    for q in (x for x in codes if x % 50 == 0):
        near = sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:k]
        want |= {(q, rank + 1, i, d) for rank, (d, i) in enumerate(near)}
    found = code_search.nearest_codes(spark, table, F.col("vec_id") % 50 == 0, k)
    assert {tuple(r) for r in found.collect()} == want
    assert code_search.nearest_codes(spark, table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_segments_follow_the_number_of_codes_and_long_vectors_are_refused(spark):
    widths = {n: {width for _, width in code_search.segment_cuts(n)} for n in (0, 3000, 10**6, 10**9)}
    assert widths == {0: {8}, 3000: {12, 13}, 10**6: {21, 22}, 10**9: {32}}
    long = spark.createDataFrame([(0, [1.0] * 65)], "vec_id bigint, embedding array<float>")
    with pytest.raises(Exception, match="more than 64 dimensions"):
        code_search.nearest_codes(spark, long, F.col("vec_id") % 50 == 0)


def test_raked_cells_meet_their_targets_within_supply(spark):
    cells = spark.createDataFrame(
        [(s, lang, t, 100 * (1 + i)) for i, (s, lang, t) in enumerate((s, g, t) for s in "ab" for g in "xy" for t in "pq")],
        "_source string, _lang string, _topic string, words bigint",
    )
    shares = {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.4, "y": 0.6}, "topic": {"p": 0.5, "q": 0.5}}
    targets = {m: spark.createDataFrame(list(v.items()), "value string, share double") for m, v in shares.items()}
    rows = mixing.rake(spark, cells, targets, kept_words=0.3).collect()
    total = sum(r.weight for r in rows)
    assert total == pytest.approx(0.3 * 3600) and all(0 <= r.weight <= r.words for r in rows)
    for m, wanted in shares.items():
        for value, share in wanted.items():
            assert sum(r.weight for r in rows if r[f"_{m}"] == value) == pytest.approx(share * total, rel=1e-3)


def test_only_words_beyond_the_targets_are_dropped(spark):
    docs = _docs(spark, [(i, "word " * 9, "a" if i % 10 else "b", "en") for i in range(200)])
    assert {r.probability for r in mixing.mixture(spark, docs.filter("source = 'a'")).collect()} == {1.0}
    for share, want in ((0.9, 1.0), (0.5, 1 / 9)):
        target = spark.createDataFrame([("a", share), ("b", 1 - share)], "value string, share double")
        found = {r.source: r.probability for r in mixing.mixture(spark, docs, {"source": target}).collect()}
        assert found == pytest.approx({"a": want, "b": 1.0})


def test_all_marginals_reach_their_targets(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "word " * int(rng.integers(1, 2000)), f"s{min(rng.geometric(0.3), 8)}", rng.choice(["en", "de", "es"], p=[0.8, 0.15, 0.05])) for i in range(600)]
    docs = _docs(spark, [(i, t, s, str(g)) for i, t, s, g in rows])
    found = mixing.mixture(spark, docs).toPandas()
    words = (found["doc_id"].map({i: len(t.split()) + 1 for i, t, *_ in rows}) * found["probability"])
    assert words.sum() > 0.7 * sum(len(t.split()) + 1 for _, t, *_ in rows) and found["probability"].max() == pytest.approx(1)
    for m in mixing.MARGINALS:
        share = words.groupby(found[m]).sum() / words.sum()
        stated = found.groupby(m)[[f"{m}_target", f"{m}_reached"]].first()
        assert stated[f"{m}_target"].to_numpy() == pytest.approx(share.to_numpy(), rel=0.01)
        assert stated[f"{m}_reached"].to_numpy() == pytest.approx(share.to_numpy(), rel=1e-6)


def test_copies_let_rare_values_gain_without_dropping_the_rest(spark):
    docs = _docs(spark, [(i, "word " * 99, "a" if i % 50 else "b", "en") for i in range(5000)])
    found = mixing.mixture(spark, docs, most_copies=4).groupBy("source").agg(F.sum("copies").alias("n"), F.first("source_target").alias("target"), F.max("copies").alias("most")).collect()
    n = {r.source: r.n for r in found}
    assert sum(n.values()) == pytest.approx(5000, rel=0.02) and max(r.most for r in found) <= 4
    even = 0.02**0.8 / (0.02**0.8 + 0.98**0.8)
    assert {r.source: r.target for r in found} == pytest.approx({"a": 1 - even, "b": even})
    assert n["b"] / sum(n.values()) == pytest.approx(even, rel=0.1)


def test_targets_without_supply_are_reported(spark):
    docs = _docs(spark, [(i, "word " * 9, "a", "en") for i in range(50)])
    target = spark.createDataFrame([("a", 0.9), ("b", 0.1)], "value string, share double")
    _, shares = mixing.sampling_rates(spark, docs, {"source": target})
    found = {r.value: (r.target, r.reached) for r in shares.filter("marginal = 'source'").collect()}
    assert found == {"a": (0.9, 1.0), "b": (0.1, 0.0)}
    assert {r.probability for r in mixing.mixture(spark, docs, {"source": target}).collect()} == {1.0}


def test_mixture_has_a_row_per_document(spark):
    docs = _docs(spark, [*_many(), (1000, None, None, None), (1000, None, None, None)])
    found = mixing.mixture(spark, docs).collect()
    assert len(found) == 402 and all(0 <= r.probability <= 1 for r in found)
    assert mixing.draw_mixture(spark, docs).count() == sum(r.kept for r in found)
    assert mixing.mixture(spark, docs.limit(0)).count() == 0


# Page made up for this test.
PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar"><header><h2>Site</h2></header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p><b>First
  line<br>goes on.<p>Short.</p><aside>Also read</aside><ul><li>One</li></ul></article><section id="comments"><p>Nice post,
thank you for writing all of this down for us</p></section><form><label>Mail</label></form><footer>&copy;</footer></body></html>"""


def test_page_text_is_the_article_alone(spark):
    rows = [(1, "u", PAGE, 1), (2, "u", None, 1), (3, "u", "", 1), (4, None, "plain < text", 1), (5, "u", "<p>" * 3000 + "deep", 1)]
    found = html_text.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts == {1: "Title & more\nFirst line goes on.\nShort.\nOne", 2: "", 3: "", 4: "plain < text", 5: "deep"}
    assert all(r.n_chars == len(r.text) for r in found)


def test_page_without_an_article_element():
    body = "".join(f"<p>{'A long sentence of running text. ' * 5}{i}</p>" for i in range(5))
    page = f"<body><div><a>Home</a> <a>News</a></div><div class='x'>{body}</div><div class='footer'>(c)</div></body>"
    assert html_text.main_text(page).split("\n")[-1].endswith("4") and "Home" not in html_text.main_text(page)


def test_a_name_around_the_whole_page_does_not_hide_the_article():
    text = [f"{'A long sentence of running text. ' * 5}{i}" for i in range(4)]
    body = "".join(f"<p>{t}</p>" for t in text)
    aside = "<div class='sidebar'><p>Some words about the writer.</p></div>"
    thread = f"<div id='comments'><article>{'I agree with all of this. ' * 100}</article></div>"
    for inner in (f"<article>{body}</article>{thread}", f"<div>{body}</div>"):
        found = html_text.main_text(f"<body><div class='page has-sidebar'>{aside}{inner}</div></body>")
        assert found.split("\n") == [t.strip() for t in text]


def test_text_in_several_elements_is_whole():
    text = [f"{'A long sentence of running text. ' * 5}{i}" for i in range(8)]
    first, second = ("".join(f"<p>{t}</p>" for t in part) for part in (text[:7], text[7:]))
    links = "<p><a href='/'>All about the river and the mill</a></p>"
    menu = "".join(f"<div><a href='/{i}'>Part {i}</a></div>" for i in range(9))
    page = f"<div>{menu}</div><h1>Title</h1><div><div>{first}{links}</div><div>{second}</div></div><div>{menu}</div><div>A short legal note.</div>"
    want = ["Title", *text[:7], "All about the river and the mill", text[7]]
    assert html_text.main_text(f"<body>{page}</body>").split("\n") == want


def test_open_paragraphs_and_items_end_where_the_next_one_starts():
    page = "<article><p class='notice'>Old.<p>First.<ul><li class='promo'>Buy.<li>One<ul><li>Inner</ul><li>Two</ul><p>Last of the text.</article>"
    assert html_text.main_text(page) == "First.\nOne\nInner\nTwo\nLast of the text."


def test_headings_and_sections_stay_whatever_their_ids_say():
    sentence = "A long sentence of running text. " * 3
    parts = [("h2", "social-policy"), ("section", "share-of-market"), ("h3", "notice"), ("section", "related"), ("div", "newsletter-history")]
    inner = "".join(f"<{tag} id='{name}'>{name}. {sentence}</{tag}><p>{sentence}</p>" for tag, name in parts)
    left_out = "".join(f"<div class='{name}'><p>Not for {name} readers.</p></div>" for name in ("ad", "cookie-notice", "share-buttons", "advertBox"))
    comments = "<section id='comments'><p>I like it.</p></section>"
    page = f"<body>{left_out}<article><p>{sentence}</p>{left_out}{inner}{comments}</article>{left_out}</body>"
    want = [sentence.strip()] + [t for _, name in parts for t in (f"{name}. {sentence}".strip(), sentence.strip())]
    assert html_text.main_text(page).split("\n") == want


@pytest.mark.parametrize("piece", ["<div>x", "<td>word</td>", "<a ", "<!-- x", "<p><button><div>", "<li class='related'>x", "<![if IE]>", "<a href='"])
def test_time_grows_with_the_page(piece):
    def seconds(n):
        start = time.process_time()
        html_text.main_text(f"<p>Text.</p>{piece * n}")
        html_text.main_text(f"{piece * n}<p>Text.</p>")
        return time.process_time() - start

    seconds(100)
    assert seconds(20_000) < 8 * seconds(5_000) + 0.5


def test_unfinished_markup_hides_no_text():
    assert html_text.main_text("<p>One.</p><!-- open <p>Two.</p>") == "One.\nopen\nTwo."
    assert html_text.main_text("<p>One.</p>1 < 2 & a <b") == "One.\n1 < 2 & a <b"
    assert html_text.main_text("<![if !IE]><p>One.</p><![endif]><!-- cut off") == "One."


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_have_equal_counts_and_the_mixture(spark, shards):
    rows = [*_many(), (5000, None, None, None), (5000, None, None, None)]
    found = sharding.assign_shards(_docs(spark, rows), shards).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == 402 and len(sizes) == shards and sizes.max() - sizes.min() <= 1
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in found.groupby("shard"))
    source = {i: s for i, _, s, _ in rows}
    hot = (found.doc_id.map(source) == "hot").groupby(found.shard).sum()
    assert hot.max() - hot.min() <= 2
    texts = {i: (t or "").encode() for i, t, _, _ in rows}
    for i, size, crc in zip(found["doc_id"], found["size"], found["text_crc32"]):
        assert size == len(texts[i]) + 8 and crc == zlib.crc32(texts[i])
    assert sharding.assign_shards(_docs(spark, [])).count() == 0


def test_packing_places_every_token_once(spark):
    rows = [*_many(), (1000, "x" * 40_000, "s", "en"), (1001, None, "s", "en"), (1001, None, "s", "en")]
    found = packing.pack(_docs(spark, rows)).toPandas()
    want = {i: len(t or "") + 1 for i, t, _, _ in rows} | {1001: 2}
    assert found.groupby("doc_id").length.sum().to_dict() == want
    for _, inside in found.groupby("bin"):
        spans = sorted(zip(inside.offset, inside.offset + inside.length))
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        fitting = [n for n in packing.LENGTHS if n >= spans[-1][1]]
        assert inside.capacity.iloc[0] == min(fitting)
    assert packing.pack(_docs(spark, [])).count() == 0


def test_best_fit_takes_the_tightest_open_sequence():
    bins, offsets, capacity = packing.best_fit([90, 80, 20, 10], lengths=(50, 100))
    assert (bins, offsets, capacity) == ([0, 1, 1, 0], [0, 0, 80, 90], [100, 100])
    assert packing.best_fit([30], lengths=(50, 100))[2] == [50]


@pytest.mark.parametrize("longest", [300, 1500, 16_384])
def test_packing_costs_no_more_than_with_one_length(longest):
    rng = np.random.default_rng(longest)
    sizes = rng.integers(1, longest, 3000, endpoint=True).tolist()
    bins, _, capacity = packing.best_fit(sizes)
    assert np.all(np.bincount(bins, sizes) <= capacity)
    cost = sum(map(packing.sequence_cost, capacity))
    for only in packing.LENGTHS:
        if only >= longest:
            assert cost <= sum(map(packing.sequence_cost, packing.best_fit(sizes, (only,))[2]))
    assert cost < 1.1 * sum(sizes) * packing.sequence_cost(2048) / 2048 or longest == 16_384


def test_several_lengths_are_opened_where_each_is_cheaper():
    short, middle = [1000, 1048] * 50, [3000, 1096] * 50
    _, _, capacity = packing.best_fit(short + middle)
    assert sorted(capacity) == [2048] * 50 + [4096] * 50


def test_best_fit_is_close_to_the_best_of_all_packings():
    def best(sizes, open_bins):
        if not sizes:
            return sum(packing.sequence_cost(min(n for n in (50, 100) if n >= b)) for b in open_bins)
        ways = [best(sizes[1:], (*open_bins[:i], b + sizes[0], *open_bins[i + 1 :])) for i, b in enumerate(open_bins) if b + sizes[0] <= 100]
        return min([*ways, best(sizes[1:], (*open_bins, sizes[0]))])

    rng = np.random.default_rng(1)
    ratios = []
    for _ in range(40):
        sizes = rng.integers(5, 100, 6).tolist()
        found = sum(map(packing.sequence_cost, packing.best_fit(sizes, (50, 100))[2]))
        ratios.append(found / best(tuple(sizes), ()))
    assert min(ratios) >= 1 - 1e-12 and np.mean(ratios) < 1.03
