"""Corpus operators on small rows built here, odd ones included, against plain versions.

Texts, credentials, personal data and chat turns below are made up for the tests.
"""

from __future__ import annotations

import glob
import gzip
import hashlib
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from slicewise.llm import decontamination, similarity_join
from slicewise.llm.bpe import SPLIT_PATTERN, BytePairEncoder, Tokenizer, read_ranks
from slicewise.llm.components import components
from slicewise.llm.conversations import format_conversations
from slicewise.llm.decontamination import find_leaks
from slicewise.llm.fingerprints import fingerprint, followers, likeness
from slicewise.llm.licenses import licenses_in_text
from slicewise.llm.personal_data import find_in_text as find_personal
from slicewise.llm.personal_data import find_personal_data, redact
from slicewise.llm.quality import fit, statistics
from slicewise.llm.secret_scan import BlobLedger, scan_versions
from slicewise.llm.web_archive import CaptureIndex, read_records, url_key, write_archives
from slicewise.llm.workspace import new_folder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def words(seed: int, count: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(count)]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_encoding_equals_the_merge_rule_and_decodes_back():
    with open(VOCABULARY, "rb") as file:
        ranks = read_ranks(file.read())
    ours = BytePairEncoder(ranks)
    theirs = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(5)
    bits = ["a", "the", "ing", " ", "  ", "\n", "'s", "=", "中文", "é", "1", " ", "\t", "😀", "."]
    texts = ["", " ", "a" * 3001, "=-" * 900, "xyz" * 500, *("".join(rnd.choices(bits, k=rnd.randint(1, 90))) for _ in range(400))]
    for text in texts:
        ids = ours.encode(text)
        assert ids == theirs.encode_ordinary(text)
        assert ours.decode(ids).decode() == text


def test_tokenizer_columns_take_null_and_empty_texts(spark):
    tokenizer = Tokenizer(spark, VOCABULARY)
    rows = documents(spark, [None, "", "The end."]).withColumn("ids", tokenizer.encode(F.col("text")))
    got = rows.withColumn("back", tokenizer.decode(F.col("ids")).cast("string")).orderBy("doc_id").collect()
    assert [r.back for r in got] == ["", "", "The end."] and got[0].ids == []


def test_quality_separates_prose_from_junk(spark):
    texts = [" ".join(words(i, 60)) for i in range(40)] + ["buy!! ### " * (5 + i) for i in range(40)]
    measured = documents(spark, texts).select("doc_id", statistics(F.col("text")).alias("statistics"))
    model = fit(measured.withColumn("label", (F.col("doc_id") < 40).cast("int")))
    scores = [r.s for r in measured.orderBy("doc_id").select(model.score(F.col("statistics")).alias("s")).collect()]
    assert min(scores[:40]) > 0.9 and max(scores[40:]) < 0.1
    empty = documents(spark, ["", None]).select(model.score(statistics(F.col("text"))).alias("s")).collect()
    assert empty[0].s == empty[1].s and 0 <= empty[0].s <= 1
    with pytest.raises(ValueError):
        fit(measured.withColumn("label", F.lit(1)))


@pytest.mark.parametrize("labels, score", [([], 1.0), ([1, 1, None], 1.0), ([0, None], 0.0)])
def test_quality_without_examples_of_a_class(spark, labels, score):
    texts = spark.createDataFrame([(i, "some words", label) for i, label in enumerate(labels)], "id int, text string, label int")
    measured = texts.withColumn("statistics", statistics(F.col("text")))
    model = fit(measured, allow_missing=True)
    assert {row[0] for row in measured.select(model.score(F.col("statistics"))).collect()} <= {score}
    assert spark.range(1).select(model.score(F.array())).first()[0] == score


def test_fingerprints_estimate_similarity(spark):
    base = words(1, 400)
    texts = [" ".join(base), " ".join(base[:300] + words(2, 100)), " ".join(words(3, 400)), "", None, "one", "two"]
    prints = documents(spark, texts).select("doc_id", fingerprint(F.col("text")).alias("print"))
    pairs = prints.alias("a").crossJoin(prints.alias("b")).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), likeness(F.col("a.print"), F.col("b.print")).alias("near"))
    near = {(r.a, r.b): r.near for r in pairs.collect()}
    assert near[0, 0] == 1 and abs(near[0, 1] - 296 / 496) < 0.12 and near[0, 2] < 0.1
    assert near[3, 4] == 1 and near[0, 3] == 0 and near[5, 6] < 0.3


def test_followers_cross_gaps(spark):
    ids = [3, 3, None, -5, 10_000, 10_001, 90_000_000_000]
    got = followers(spark.createDataFrame([(i,) for i in ids], "id long"), "id", "next").collect()
    assert {r.id: r.next for r in got} == {90_000_000_000: 10_001, 10_001: 10_000, 10_000: 3, 3: -5, -5: 90_000_000_000}


def test_secrets_are_scanned_once_per_blob(spark):
    secret = 'x token = "0123456789abcdef0123"'
    versions = documents(spark, [secret, secret, "clean", None]).withColumn("blob", F.lit("old"))
    ledger = BlobLedger(spark, new_folder(spark, "ledger"))
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in scan_versions(versions, ledger).collect()}
    assert found == {0: (both := [("assign", 2, 31), ("hex", 11, 31)]), 1: both, 2: [], 3: []}
    assert ledger.read().count() == 3
    scan_versions(versions, ledger)
    assert ledger.read().count() == 3


def test_personal_data_is_expanded_and_validated():
    text = "a@b@c.example.org, 1.2.3.4.5.6.7.8 and 1.2.3.999; 4539 1488 0343 6467, +1 (555) 010-9999 @ x"
    assert [(k, text[a:b]) for k, a, b in find_personal(text)] == [
        ("email", "b@c.example.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999"),
    ]
    assert find_personal("") == [] and find_personal("@" * 5000 + "1" * 5000) == []


@pytest.mark.parametrize("after", ["", ".", " BIC: COBADEFFXXX", " 500 EUR", " AND 12 MORE WORDS", " Bank"])
@pytest.mark.parametrize("account", ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"])
def test_accounts_end_before_the_words_after_them(account, after):
    # The usual example accounts, which belong to nobody.
    text = f"IBAN: {account}{after}"
    assert [text[a:b] for kind, a, b in find_personal(text) if kind == "iban"] == [account]
    wrong = text.replace("9", "8", 1)
    assert not [kind for kind, _, _ in find_personal(wrong) if kind == "iban"]


def test_redaction_names_what_it_removes(spark):
    rows = documents(spark, ["write to é.a@b.org now", None, "nothing"])
    got = rows.select(redact(F.col("text"), find_personal_data(F.col("text"))).alias("t"), "doc_id").orderBy("doc_id").collect()
    assert [r.t for r in got] == ["write to é<EMAIL> now", None, "nothing"]


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [" ".join(words(i, 30)) + ". " + " ".join(words(i + 50, 6)) + "." for i in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, ""), (99, None)], "item_id long, text string")
    texts = [" ".join(words(200, 500)) + " " + items[7].upper() + " " + " ".join(words(201, 90)), " ".join(words(202, 900)), "", None, items[3]]
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), benchmark).collect()} == {(0, 7), (4, 3)}
    assert find_leaks(documents(spark, texts), benchmark.where("item_id > 97")).count() == 0


def test_a_long_item_does_not_make_scattered_words_a_leak(spark):
    short = "the house of the river is in the old town. it is by the sea."
    benchmark = spark.createDataFrame([(0, short), (1, " ".join(words(300, 2000)) + ".")], "item_id long, text string")
    scattered = words(301, 3000)
    for at, word in enumerate(re.findall(r"\w+", short)):
        scattered[at * 200] = word
    texts = [" ".join(scattered), " ".join([*scattered, short, *words(302, 500)]), "so " + short.replace("old", "very old")]
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), benchmark).collect()} == {(1, 0), (2, 0)}


def test_leaks_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    items = [" ".join(["common"] * (i % 3) + words(i, 10 + 4 * i)) + ". " + " ".join(words(i + 50, 6)) + "." for i in range(12)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, ""), (99, None)], "item_id long, text string")
    texts = [" ".join([*words(400 + i, 90), *item.split()[2:], *words(500 + i, 50)]) for i, item in enumerate(items)]

    def found():
        return {(r.doc_id, r.item_id): (r.score, r.question_overlap, r.answer_overlap) for r in find_leaks(documents(spark, texts), benchmark).collect()}

    whole = found()
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 5)
    shared = found()
    assert len(whole) >= 10 and shared.keys() == whole.keys()
    assert all(shared[key] == pytest.approx(whole[key]) for key in whole)


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.mark.parametrize("frequent", [64, 2])
def test_similar_groups_equal_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(similarity_join, "FREQUENT", frequent)
    rnd, base, boilerplate = random.Random(4), words(9, 120), " ".join(words(8, 12))
    texts = ["", None, " ", "one two", "ONE two", "x"]
    for i in range(40):
        copy = list(base)
        for _ in range(rnd.randint(0, 5)):
            copy[rnd.randrange(120)] = f"new{rnd.random()}"
        texts += [" ".join(copy), boilerplate + " " + " ".join(words(100 + i, 30))]
    sets = [shingle_set(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_groups(documents(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in components(links, "a", "b").collect()} == {0}


def test_snapshots_collapse_into_the_longest_conversation(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    rows = [(c, i, *turns[i]) for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for i in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "bye"), (2, 0, "user", "hi"), (None, 0, "user", "lost"), (6, None, None, None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in format_conversations(chats).collect()}
    assert got.keys() == {2, 5, 6}
    assert got[2] == (3, "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n")


def test_licences_follow_their_rules():
    text = "Some words\nReleased under the MIT License.\nMore. Licensed under the Apache\nLicense, Version 2.0. A license for cats."
    assert [(name, text[a:b]) for name, a, b in licenses_in_text(text)] == [
        ("MIT", "Released under the MIT License."), ("Apache-2.0", "Licensed under the Apache\nLicense, Version 2.0."),
    ]
    assert licenses_in_text("") == []


MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at"""

GNU_HEADER = """{} is free software: you can redistribute it and/or modify
it under the terms of the GNU {} as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""

BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""

BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


# The copyright holders are made up for the test.
@pytest.mark.parametrize(
    ("heading", "notice", "license"),
    [
        ("MIT License\n\nCopyright (c) 2020 Jane Doe\n\n", MIT_GRANT, "MIT"),
        ("Copyright 2020 Jane Doe\n", MIT_GRANT, "MIT"),
        ("# Copyright 2020 Jane Doe\n#\n# ", APACHE_HEADER, "Apache-2.0"),
        ("Copyright (C) 2020 Jane Doe\n\n", GNU_HEADER.format("This program", "General Public License", 3), "GPL-3.0"),
    ],
)
def test_standard_headers_are_found_below_their_copyright_lines(heading, notice, license):
    text = f"{heading}{notice}\n\nTHE SOFTWARE IS PROVIDED \"AS IS\""
    assert licenses_in_text(text) == [(license, len(heading), len(heading + notice))]


ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("# SPDX-License-Identifier: MIT", ["MIT"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
        ("License: Apache-2.0", ["Apache-2.0"]),
        ("You may use it under the terms of the MIT License.", ["MIT"]),
        ("The code is MIT licensed.", ["MIT"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("Licensed under either of\n * Apache-2.0\n * MIT License", ["Apache-2.0", "MIT"]),
        ("We discussed the MIT License and the Apache License, Version 2.0.", []),
    ],
)
def test_tags_notices_and_choices(text, licenses):
    assert [name for name, _, _ in licenses_in_text(text)] == licenses


@pytest.mark.parametrize(
    ("text", "license"),
    [
        (BSD_2, "BSD-2-Clause"),
        (BSD_3, "BSD-3-Clause"),
        (ISC, "ISC"),
        (GNU_HEADER.format("This program", "General Public License", 2), "GPL-2.0"),
        (GNU_HEADER.format("This library", "Lesser General Public License", 2.1), "LGPL-2.1"),
        (GNU_HEADER.format("Example", "Affero General Public License", 3), "AGPL-3.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.", "MPL-2.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("Distributed under the terms of the GNU GPL v3.", "GPL-3.0"),
    ],
)
def test_common_licences_are_told_apart_and_override_reserved_rights(text, license):
    found = licenses_in_text(f"Copyright (c) 2020, Jane Doe\nAll rights reserved.\n\n{text}\n\nTHIS SOFTWARE")
    assert [name for name, _, _ in found] == [license]


def test_reserved_rights_and_denied_licences():
    assert [name for name, _, _ in licenses_in_text("Not released under the MIT License. All rights reserved.")] == ["Proprietary"]


def test_archives_give_every_page_back(spark):
    long = "é" * 700
    pages = [(1, "http://a.example.org/x", long), (2, "http://b.example.org/", long), (3, None, None), (4, "bad url", "same"), (5, "bad url", "same"), (9, "http://a.example.org/x", long)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = new_folder(spark, "archive")
    index = CaptureIndex(f"{folder}/index")
    index.build(write_archives(frame, f"{folder}/records"))
    wanted = frame.select("page_id", url_key(F.col("url")).alias("url_key")).union(spark.sql("select 77L, 'org,none)/'"))
    got = {r.page_id: r for r in read_records(index.find(wanted)).collect()}
    assert got.keys() == {page for page, _, _ in pages}
    for page, _, html in pages:
        assert got[page].payload_digest == hashlib.sha1((html or "").encode()).hexdigest()
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 9) if page in (1, 2) else ("response", None))
        assert bytes(got[page].payload) == (b"" if page in (1, 2) else (html or "").encode())
    for path in glob.glob(f"{folder.removeprefix('file:')}/records/*.warc.gz"):
        with gzip.open(path) as file:
            heads = [part.partition(b"\r\n\r\n")[0] for part in file.read().split(b"WARC/1.1\r\n")[1:]]
        for head in heads:
            assert all(name in head for name in (b"WARC-Record-ID: ", b"WARC-Date: ", b"WARC-Type: ", b"Content-Length: "))
            assert (b"WARC-Profile: " in head) == (b"WARC-Type: revisit" in head)
