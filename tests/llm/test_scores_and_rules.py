"""Language-model scores, quality rules and licence scans against plain Python on small made-up texts."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from touchline.llm import language_model, licenses, quality

random.seed(7)
WORDS = ["ab", "é", "c,", "the", "of", "x|y", "##", "日本"]
TEXTS = [" ".join(random.choices(WORDS, k=random.randint(0, 40))).replace("of", "of\n") for _ in range(60)]
ROWS = list(enumerate([*TEXTS, TEXTS[3] + "\n" + TEXTS[3], None, "", " \n\t", "one"]))


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in ROWS], "doc_id long, text string, score string")


def test_backoff_scores_match_a_direct_count(documents):
    words = {i: re.findall(r"[^ \t-\r]+", t or "") for i, t in ROWS}
    single = Counter(w for x in words.values() for w in x)
    pairs = {i: Counter(zip(x, x[1:])) for i, x in words.items()}
    every = sum(pairs.values(), Counter())
    got = {r.doc_id: r for r in language_model.score_documents(documents).collect()}
    assert len(got) == len(ROWS)
    for i, x in words.items():
        logs = [math.log((every[p] - pairs[i][p]) / single[p[0]] if every[p] > pairs[i][p]
                         else language_model.BACKOFF * single[p[1]] / single.total()) for p in zip(x, x[1:])]
        assert got[i].n_pairs == len(logs)
        assert got[i].score == (pytest.approx(sum(logs) / len(logs)) if logs else None)


def test_every_word_has_its_own_count(spark):
    rows = [(i, " ".join(f"word{i}x{k}" for k in range(1000))) for i in range(30)]
    got = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.score for r in got] == pytest.approx([math.log(language_model.BACKOFF / 30_000)] * 30, rel=1e-6)


def test_scores_do_not_depend_on_how_documents_are_dealt(documents, monkeypatch):
    whole = sorted(tuple(r) for r in language_model.score_documents(documents).collect())
    monkeypatch.setattr(language_model, "BYTES_PER_CHUNK", 500)
    monkeypatch.setattr(language_model, "BYTES_PER_BUCKET", 700)
    dealt = sorted(tuple(r) for r in language_model.score_documents(documents).collect())
    assert [r[:2] for r in dealt] == [r[:2] for r in whole]
    assert [r[2] for r in dealt if r[1]] == pytest.approx([r[2] for r in whole if r[1]])


def test_a_chunk_sends_each_word_and_pair_once():
    keys, counts = language_model.key_counts(pa.array(["a b a b", None, "a b", "b"]))
    assert counts[0] == 7  # of all words
    assert sorted(counts[1:]) == [1, 3, 3, 4]  # b a, a b, a and b
    assert len(set(keys.tolist())) == 5


def test_quality_measurements_match_a_direct_count(documents):
    judged = quality.quality_rules(documents, quality.ratio_table(documents, documents.select("doc_id").limit(5)))
    for r in judged.collect():
        text = dict(ROWS)[r.doc_id] or ""
        words = re.findall(r"[^ \t-\r]+", text)
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_licence_rules_need_their_sentences_in_order(spark):
    grant, condition = licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-condition"]
    rows = [(1, f"Hi.\n{grant}\n\n{condition} more"), (2, f"{condition} {grant}"), (3, "x\nReleased under the MIT License.\ny"),
            (4, None), (5, ""), (6, grant.replace(" of ", "\nof ") + "\n" + condition)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(1, "MIT"), (3, "MIT"), (6, "MIT")]


MIT = """MIT License

Copyright (c) 2020 Jane Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED."""
BSD = """Copyright (c) 2020, Jane Doe

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
APACHE = """Copyright 2020 Jane Doe

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
GPL = """Copyright (C) 2020  Jane Doe

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY."""


def test_published_notices_in_their_usual_layouts(spark):
    """As they stand, as a comment with a mark on each line, and right below the copyright line (its holder is made up)."""
    notices = {"MIT": MIT, "BSD-3-Clause": BSD, "Apache-2.0": APACHE, "GPL-3.0-or-later": GPL}
    layouts = [lambda t: t, lambda t: "/*\n * " + t.replace("\n", "\n * ") + "\n */\ncode", lambda t: t.replace("Jane Doe\n\n", "Jane Doe\n")]
    rows = [(f"{name} {i}", layout(text)) for name, text in notices.items() for i, layout in enumerate(layouts)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted(tuple(r) for r in found) == sorted((key, key.split()[0]) for key, _ in rows)
