"""Licence recognition by sentence rules.

Known licence sentences become identifiers wherever their words follow each other in a text: line
breaks, comment marks, punctuation and unpunctuated headings around them do not matter.  A licence is
recognised where its identifiers follow each other in the order of its rule; ordinary sentences
between them do not matter, since notices are often mixed with other text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Licence sentences by identifier.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-condition-2": "the above copyright notice and this permission notice including the next paragraph shall be included in all copies or substantial portions of the software",
    "apache-title": "apache license version 2 0 january 2004",
    "apache-header": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-style": "use of this source code is governed by a bsd style license",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-2": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "mpl1-header": "the contents of this file are subject to the mozilla public license version 1 1",
    "mpl2-title": "mozilla public license version 2 0 1 definitions",
    "mpl2-header": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "epl1-header": "this program and the accompanying materials are made available under the terms of the eclipse public license v1 0",
    "epl2-header": "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0",
    "epl2-header-2": "this program and the accompanying materials are made available under the terms of the eclipse public license v 2 0",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "lgpl2-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "reserved": "all rights reserved",
}

#: Rules: licence, and the sentence identifiers that must follow each other.  Longer rules win.
RULES = (
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-grant", "mit-condition-2")),
    ("Apache-2.0", ("apache-title",)),
    ("Apache-2.0", ("apache-header", "apache-copy")),
    ("Apache-2.0", ("apache-header",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-style",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-2",)),
    ("0BSD", ("0bsd-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("MPL-1.1", ("mpl1-header",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("MPL-2.0", ("mpl2-header",)),
    ("EPL-1.0", ("epl1-header",)),
    ("EPL-2.0", ("epl2-header",)),
    ("EPL-2.0", ("epl2-header-2",)),
    ("GPL-2.0", ("gpl2-title",)),
    ("GPL-3.0", ("gpl3-title",)),
    ("LGPL-2.1", ("lgpl2-title",)),
    ("LGPL-3.0", ("lgpl3-title",)),
    ("AGPL-3.0", ("agpl3-title",)),
    ("Proprietary", ("reserved",)),
)

#: Names by which one-line notices such as "Released under the MIT License" call a licence.
NAMES = {
    "MIT": ("mit license", "mit x11 license", "expat license"),
    "Apache-2.0": ("apache license version 2 0", "apache license v2 0", "apache license 2 0", "apache 2 0"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd license", "simplified bsd license"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd license", "new bsd license", "modified bsd license", "revised bsd license"),
    "ISC": ("isc license",),
    "Zlib": ("zlib license", "zlib libpng license"),
    "BSL-1.0": ("boost software license version 1 0", "boost software license 1 0"),
    "Unlicense": ("unlicense",),
    "MPL-1.1": ("mozilla public license version 1 1", "mozilla public license 1 1", "mpl 1 1"),
    "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0", "mpl 2 0"),
    "EPL-1.0": ("eclipse public license version 1 0", "eclipse public license v1 0", "eclipse public license 1 0"),
    "EPL-2.0": ("eclipse public license version 2 0", "eclipse public license v2 0", "eclipse public license 2 0"),
    "CC0-1.0": ("cc0 1 0", "creative commons zero v1 0", "creative commons cc0 1 0"),
}

#: GNU licences: identifier, kind in the full name, and versions.
GNU = (("GPL", "", ("2.0", "3.0")), ("LGPL", "library ", ("2.0",)), ("LGPL", "lesser ", ("2.1", "3.0")), ("AGPL", "affero ", ("3.0",)))

#: Creative Commons licences by the conditions in their identifiers.
CREATIVE_COMMONS = {
    "BY": "attribution",
    "BY-SA": "attribution sharealike",
    "BY-NC": "attribution noncommercial",
    "BY-ND": "attribution noderivatives",
    "BY-NC-SA": "attribution noncommercial sharealike",
    "BY-NC-ND": "attribution noncommercial noderivatives",
}

#: Characters after "under either of ..." within which another licence's name is a second choice.
CHOICE_CHARACTERS = 200

LICENSES = "array<struct<license:string,start:int,end:int>>"

_WORDS = re.compile(r"[^\W_]+")


def normalise(text: str) -> str:
    """Lower-case words joined by single spaces, without punctuation."""
    return " ".join(_WORDS.findall(text)).lower().replace("licence", "license")


def _notices() -> dict[str, str]:
    """Sentences that name a licence, each with the licence.

    "either:" marks the first licence of a choice and "name:" a bare name, which counts only within a choice.
    """
    named = [(name, license) for license, names in NAMES.items() for name in names]
    notices = {}
    for short, kind, versions in GNU:
        full = f"gnu {kind}general public license"
        for version in versions:
            license = f"{short}-{version}"
            for number in {normalise(version), normalise(version.removesuffix(".0"))}:
                calls = product((full, f"gnu {short.lower()}", short.lower()), (" version ", " v", " "))
                named += [(f"{name}{mark}{number}", license) for name, mark in calls]
                named += [(f"{short.lower()}v{number}", license), (f"version {number} of the {full}", license)]
                terms = f"you can redistribute it and or modify it under the terms of the {full}"
                published = "as published by the free software foundation"
                for subject in ("", "this program is free software ", "this library is free software "):
                    one = f"{subject}{terms} {published} either version {number} of the license"
                    notices |= dict.fromkeys((one, f"{one} or at your option any later version"), license)
                    notices |= dict.fromkeys((f"{subject}{terms} version {number} {published}", f"{subject}{terms} {published} version {number}"), license)
    for (conditions, full), version in product(CREATIVE_COMMONS.items(), ("2.0", "2.5", "3.0", "4.0")):
        license, number = f"CC-{conditions}-{version}", normalise(version)
        spaced = full.replace("sharealike", "share alike").replace("noncommercial", "non commercial").replace("noderivatives", "no derivatives")
        named.append((f"{normalise(f'CC {conditions}')} {number}", license))
        for name, ending in product({full, spaced}, ("", " license", " international license", " unported license")):
            named.append((f"creative commons {name} {number}{ending}", license))
        notices[f"creative commons {full} {number} international public license"] = license
    for (name, license), verb, article in product(named, ("licensed", "released", "distributed", "available"), ("", "the ", "a ", "the terms of the ")):
        notice = f"{verb} under {article}{name}"
        notices |= {notice: license, f"this work is {notice}": license, f"not {notice}": "denied"}
        notices |= {f"{verb} under either of {article}{name}": f"either:{license}", f"{verb} under either {article}{name}": f"either:{license}"}
    for name, license in named:
        notices |= {f"under the terms of the {name}": license, f"not under the terms of the {name}": "denied", name: f"name:{license}"}
    for license in {license for _, license in named}:
        tag = normalise(license)
        notices |= {f"or {tag}": f"name:{license}", f"{tag} licensed": license, f"not {tag} licensed": "denied"}
        for label, ending in product(("spdx license identifier", "license"), ("", " only", " or later")):
            notices[f"{label} {tag}{ending}"] = license
    return notices


@lru_cache(maxsize=1)
def _known() -> ahocorasick.Automaton:
    """Finds known sentences, between spaces, with their identifiers; a notice's is its licence."""
    automaton = ahocorasick.Automaton()
    for sentence, identifier in (_notices() | {text: identifier for identifier, text in SENTENCES.items()}).items():
        automaton.add_word(f" {sentence} ", (len(sentence) + 1, sentence.count(" "), identifier))
    automaton.make_automaton()
    return automaton


@lru_cache(maxsize=1)
def _rules() -> dict[tuple[str, ...], str]:
    return {(license,): license for license in _notices().values() if license != "denied" and ":" not in license} | {rule: license for license, rule in RULES}


def sentences_in_text(text: str) -> list[tuple[str, int, int]]:
    """Known licence sentences with their offsets, in order; of overlapping ones the first, then longest."""
    words = f" {normalise(text)} "
    hits = sorted((end - length, -length, more, identifier) for end, (length, more, identifier) in _known().iter(words))
    if not hits:
        return []
    places = [match.span() for match in _WORDS.finditer(text)]
    found: list[tuple[str, int, int]] = []
    free = counted = word = 0
    for start, length, more, identifier in hits:
        if start >= free:
            word += words.count(" ", counted, start)
            free, counted = start - length, start
            end = places[word + more][1]
            found.append((identifier, places[word][0], end + (text[end : end + 1] in tuple(".!?:"))))
    return found


def licenses_in_text(text: str) -> list[tuple[str, int, int]]:
    """Licences recognised in a text, with the extent of their sentences, in order.

    A sentence serves one licence only; at each sentence the longest rule that fits is taken.  Of a
    choice ("under either of") every licence is returned.
    Reserved rights are proprietary only where no licence follows that grants some of them.
    """
    sentences, rules = sentences_in_text(text), _rules()
    found: list[tuple[str, int, int]] = []
    at = choice_end = 0
    while at < len(sentences):
        kind, _, license = sentences[at][0].partition(":")
        if kind == "either" or kind == "name" and sentences[at][1] < choice_end:
            found.append((license, *sentences[at][1:]))
            choice_end = sentences[at][2] + CHOICE_CHARACTERS
            at += 1
            continue
        names = tuple(identifier for identifier, _, _ in sentences[at : at + 8])
        length = next((n for n in range(len(names), 0, -1) if names[:n] in rules), 0)
        if length:
            found.append((rules[names[:length]], sentences[at][1], sentences[at + length - 1][2]))
        at += max(length, 1)
    granted = max((start for license, start, _ in found if license != "Proprietary"), default=-1)
    return [one for one in found if one[0] != "Proprietary" or one[1] > granted]


def find_licenses(text: Column) -> Column:
    """Licences of a text as an array of (license, start, end); none for a NULL or empty text."""

    @arrow_udf(LICENSES)
    def found(texts: pa.Array) -> pa.Array:
        rows = (licenses_in_text(text.as_py() or "") for text in texts)
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(([dict(zip(("license", "start", "end"), x)) for x in row] for row in rows), kind)

    return found(text)
