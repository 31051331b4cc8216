"""Licence recognition by sentence rules.

Sentences are normalised and looked up in a table of known licence sentences,
each with an identifier.  Parts that differ from notice to notice, such as the
holder's name, are replaced by fixed words first.  The identifiers of a document, in order, are matched
against ordered rules: a rule names the identifiers that must follow each other,
and the first rules are the most specific.  Parts that a rule has used are not
matched again, so the sentences of a longer notice don't also count as those of
a shorter one.

Every known sentence contains one of ``KEY_WORDS``; only documents that contain
one too are cut into sentences.  A notice may stand on a line of its own or be
wrapped over several, so texts are read both ways.  SPDX lines name their
licences themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_WORDS = ("licen", "permission", "redistribution", "warrant", "public domain", "liable", "copyright holder")



def _gnu(name: str, version: str) -> str:
    """The notice at the head of files under a GNU licence."""
    terms = f"under the terms of the GNU {name} Public License as published by the Free Software Foundation"
    return f"This program is free software: you can redistribute it and/or modify it {terms}, {version}"


def _or_later(name: str, version: str) -> list[str]:
    return [_gnu(name, f"either version {version} of the License, or (at your option) any later version")]


def _only(name: str, version: str) -> list[str]:
    return [_gnu(name, f"version {version}"), _gnu(name, f"version {version} of the License")]


# Identifier -> known sentences, as they read in the licences and their usual notices.
SENTENCES = {
    "apache-2": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
        "This project is licensed under the Apache License 2.0",
    ],
    "apache-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "as-is-unless": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ],
    "mit-short": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "This project is licensed under the MIT License",
        "Distributed under the MIT License",
    ],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ],
    "keep-notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    ],
    "bsd-names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "gpl-2": [*_only("General", "2"), "This work is licensed under the GNU General Public License, version 2", "Licensed under the GNU General Public License v2.0"],
    "gpl-3": [*_only("General", "3"), "This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License v3.0"],
    "gpl-2-later": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    ],
    "gpl-3-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "lgpl-2-later": _or_later("Library General", "2"),
    "lgpl-2.1-later": _or_later("Lesser General", "2.1"),
    "lgpl-3-later": _or_later("Lesser General", "3"),
    "agpl-3-later": _or_later("Affero General", "3"),
    "lgpl-2.1": _only("Lesser General", "2.1"),
    "lgpl-3": [*_only("Lesser General", "3"), "This work is licensed under the GNU Lesser General Public License, version 3"],
    "agpl-3": [*_only("Affero General", "3"), "This work is licensed under the GNU Affero General Public License, version 3"],
    "mpl-2": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v",  # ends there: v. 2.0
        "Licensed under the Mozilla Public License, Version 2.0",
    ],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "cc0": ["Licensed under CC0 1.0", "This work is released into the public domain under CC0 1.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "spdx": ["SPDX-License-Identifier"],  # ends there: the licences follow a colon
}

# Identifier -> names by which short notices such as "Licensed under the MIT License" call a licence, in normalised form.
SHORT_NAMES = {
    "mit-short": ["mit", "expat"],
    "apache-2": ["apache 2 0", "apache license 2 0", "apache license version 2 0", "apache v2", "apache v2 0"],
    "bsd-3-short": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"],
    "bsd-2-short": ["bsd 2 clause", "2 clause bsd", "simplified bsd"],
    "isc-short": ["isc"],
    "gpl-2": ["gplv2", "gpl v2", "gpl 2 0", "gnu gpl v2", "gnu general public license v2 0", "gnu general public license version 2"],
    "gpl-3": ["gplv3", "gpl v3", "gpl 3 0", "gnu gpl v3", "gnu general public license v3 0", "gnu general public license version 3"],
    "lgpl-3": ["lgplv3", "lgpl v3", "gnu lesser general public license v3 0", "gnu lesser general public license version 3"],
    "agpl-3": ["agplv3", "agpl v3", "gnu affero general public license v3 0", "gnu affero general public license version 3"],
    "mpl-2": ["mpl 2 0", "mozilla public license 2 0", "mozilla public license version 2 0"],
    "cc-by": ["cc by 4 0", "creative commons attribution 4 0"],
    "cc-by-sa": ["cc by sa 4 0", "creative commons attribution sharealike 4 0", "creative commons attribution share alike 4 0"],
    "cc-by-nc": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0"],
    "cc-by-nd": ["cc by nd 4 0", "creative commons attribution noderivatives 4 0"],
    "cc0": ["cc0", "cc0 1 0", "creative commons zero 1 0"],
    "unlicense": ["unlicense"],
}

# Ordered rules: licence (SPDX identifier) and the sentence identifiers that must follow each other.
RULES = [
    ("Apache-2.0", ["apache-2", "apache-copy", "as-is-unless"]),
    ("Apache-2.0", ["apache-2", "as-is-unless"]),
    ("Apache-2.0", ["apache-2"]),
    ("MIT", ["mit-short", "mit-grant", "keep-notice"]),
    ("MIT", ["mit-grant", "keep-notice"]),
    ("MIT", ["mit-short"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-3-short"]),
    ("BSD-2-Clause", ["bsd-2-short"]),
    ("ISC", ["isc-short"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("GPL-2.0-only", ["gpl-2"]),
    ("GPL-3.0-only", ["gpl-3"]),
    ("LGPL-2.0-or-later", ["lgpl-2-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-later"]),
    ("LGPL-2.1-only", ["lgpl-2.1"]),
    ("LGPL-3.0-only", ["lgpl-3"]),
    ("AGPL-3.0-only", ["agpl-3"]),
    ("MPL-2.0", ["mpl-2"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-ND-4.0", ["cc-by-nd"]),
    ("CC0-1.0", ["cc0"]),
    ("Unlicense", ["unlicense"]),
]

# The holder's name may hold full stops, so it is replaced before sentences are cut.
HOLDER = r"(?i)\bneither the names? of .{1,300}? nor (?:the )?names? of (?:its|the|any|other|their) contributors"
# "License: MIT" on a line of its own, before sentences are cut at the colon.
LABEL = r"(?im)^([^\p{L}\n]*)licen[sc]e:[ \t]+(?=[\p{L}\p{N}])"
_NAMES = "|".join(sorted((name for names in SHORT_NAMES.values() for name in names), key=len, reverse=True))
SHORT_NOTICE = (
    r"^(?:(?:(?:this|the|our|all) (?:\S+ ){1,4}?|text |content |code )(?:is |are ))?(?:made )?"
    r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?"
    rf"({_NAMES})(?: international| universal)?(?: licen[sc]e)?(?: (?:see|additional|as found in|which can be found) .*)?$"
)
SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"


def normalised_sentence(sentence: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space.

    The program's name before "is free software" becomes "this program", and a
    short notice keeps the licence's name only.
    """
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    words = F.regexp_replace(words, r"^.{1,100}? is free software you can", "this program is free software you can")
    return F.when(F.contains(words, F.lit(" under ")), F.regexp_replace(words, SHORT_NOTICE, "licensed under $1")).otherwise(words)


def spdx_licences(text: Column) -> Column:
    """The identifiers in a text's SPDX lines, without exceptions; the older GNU ones in their present form."""
    plain = F.transform(F.regexp_extract_all(text, F.lit(SPDX)), lambda e: F.regexp_replace(e, r"\s+WITH\s+[\w.+-]+|[()]", ""))
    named = F.flatten(F.transform(plain, lambda e: F.split(e, r"\s+(?:AND|OR)\s+")))
    named = F.transform(named, lambda i: F.regexp_replace(i, r"[.-]+$", ""))
    named = F.transform(named, lambda i: F.regexp_replace(i, r"^([AL]?GPL-[\d.]+)$", "$1-only"))
    named = F.transform(named, lambda i: F.regexp_replace(i, r"^([AL]?GPL-[\d.]+)\+$", "$1-or-later"))
    return F.filter(named, lambda i: ~i.isin("", "NONE", "NOASSERTION"))


def _cut(passages: Column) -> Column:
    """The normalised sentences of an array of passages.

    They end at ``.``, ``!`` or ``?`` before white space, and at a colon before
    anything but a small letter, such as a list.
    """
    end = r"(?<=[.!?])\s+|(?<=:)\s+(?![a-z])"
    holder = "Neither the name of the copyright holder nor the names of its contributors"
    passages = F.transform(passages, lambda p: F.regexp_replace(F.regexp_replace(p, HOLDER, holder), LABEL, "Licensed under "))
    return F.flatten(F.transform(passages, lambda p: F.transform(F.split(p, end), normalised_sentence)))


def line_sentences(text: Column) -> Column:
    """Normalised sentences of a text whose lines are passages of their own."""
    return _cut(F.split(text, r"\n"))


def wrapped_sentences(text: Column) -> Column:
    """Normalised sentences of a text wrapped over lines, comment marks at their start left out."""
    paragraphs = F.split(text, r"\n[ \t#*/;-]*\n")
    return _cut(F.transform(paragraphs, lambda p: F.regexp_replace(p, r"\n[ \t]*(?:[#*/;-]+[ \t]+)?", " ")))


def known_sentences(spark: SparkSession) -> DataFrame:
    """(sentence, id): the table of known sentences, normalised."""
    listed = [(s, i) for i, found in SENTENCES.items() for s in found]
    listed += [(f"licensed under {name}", i) for i, names in SHORT_NAMES.items() for name in names]
    table = spark.createDataFrame(listed, "sentence STRING, id STRING")
    return table.select(normalised_sentence(F.col("sentence")).alias("sentence"), "id").distinct()


def match_rules(ids: Column) -> Column:
    """Licences whose rules match a sequence of sentence identifiers, in the order of the rules."""
    rest = F.concat(F.lit("|"), F.array_join(ids, "||"), F.lit("|"))
    found = []
    for licence, sequence in RULES:
        part = "||".join(sequence).join("||")
        found.append(F.when(F.contains(rest, F.lit(part)), F.lit(licence)))
        rest = F.replace(rest, F.lit(part), F.lit("/"))
    return F.array_distinct(F.array_compact(F.array(*found)))


def scan_licences(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, licences (SPDX identifiers), sentence_ids in order of occurrence.

    Both lists are empty for documents without a licence, null and empty texts
    included.  Repeated rows each get their row; an empty table gives an empty
    result, and further columns are ignored.
    """
    known = {r.sentence: r.id for r in known_sentences(spark).collect()}  # the fixed table above
    lookup = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    text = F.coalesce(F.col("text"), F.lit(""))
    hinted = F.lower(text).rlike("|".join(KEY_WORDS))
    none = F.array().cast("array<string>")

    def ids(found: Column) -> Column:
        return F.when(hinted, F.array_compact(F.transform(found, lambda s: F.try_element_at(lookup, s)))).otherwise(none)

    spdx = F.when(F.contains(text, F.lit("SPDX-License-Identifier:")), spdx_licences(text)).otherwise(none)
    read = docs.select(
        "doc_id", ids(line_sentences(text)).alias("lined"), ids(wrapped_sentences(text)).alias("wrapped"), spdx.alias("spdx")
    )
    both = F.concat("lined", F.array(F.lit("/")), "wrapped")
    return read.select(
        "doc_id",
        F.array_union(F.when(F.size(both) > 1, match_rules(both)).otherwise(none), "spdx").alias("licences"),
        F.when(F.size("wrapped") > F.size("lined"), F.col("wrapped")).otherwise(F.col("lined")).alias("sentence_ids"),
    )
