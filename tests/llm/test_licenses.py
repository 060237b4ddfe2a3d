"""Licence templates: common notices, mere mentions, and a brute-force search."""

from __future__ import annotations

import random

from orderlens.llm import licenses


def scan(spark, rows):
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    return [(r.labels, r.score) for r in licenses.find_licenses(docs).orderBy("doc_id").collect()]


def test_common_notices_have_their_labels(spark):
    want = {
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: Apache-2.0\nimport os": "apache-2.0",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)": "boost",
        "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE": "epl",
        "Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software and associated": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license": "boost",
        "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0.": "mpl-2.0",
        "modify it under the terms of the GNU Lesser General Public License": "gpl,lgpl",
        "Released under the MIT License. Parts are licensed under the Apache License, Version 2.0.": "apache-2.0,mit",
        "We never use the Apache License here": "",
        "the mozilla foundation has a public license": "",
    }
    assert [labels for labels, _ in scan(spark, want)] == list(want.values())


def brute_force(text):
    """Every template at every place of the text."""
    words = licenses.split_words(text or "")
    base = {label for phrase, label in licenses.PHRASES.items() if f" {phrase} " in f" {' '.join(words)} "}
    found = {}
    for wording in licenses.WORDINGS:
        own, key = licenses.split_words(wording.text), licenses.split_words(wording.key)
        before = " ".join(own).split(" ".join(key))[0].count(" ")
        for s in range(len(words)):
            if words[s : s + len(key)] == key:
                around = words[max(0, s - before - licenses.SHIFT) : s - before + len(own) + licenses.SHIFT]
                share = len(set(own) & set(around)) / len(set(own))
                if share >= licenses.LEAST_SHARE:
                    found[wording.label] = max(share, found.get(wording.label, 0))
    return ",".join(sorted(base | set(found))), 1.0 if base else max(found.values(), default=0.0)


def test_labels_and_scores_equal_a_brute_force_search(spark):
    rnd = random.Random(5)
    rows = [None, "", "license", "mit license"]
    for _ in range(300):
        words = []
        for wording in rnd.choices(licenses.WORDINGS, k=rnd.randrange(1, 4)):
            # Words of templates are left out, replaced and added at random.
            for word in licenses.split_words(wording.text):
                chance = rnd.random()
                words += [] if chance < 0.05 else ["other"] if chance < 0.1 else [word, "more"] if chance < 0.15 else [word]
            words += ["filler"] * rnd.randrange(3)
        rows.append(" ".join(words))
    got = scan(spark, rows)
    assert got == [brute_force(row) for row in rows]
    assert len({labels for labels, _ in got}) > 20
