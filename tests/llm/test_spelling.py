"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from orderlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    found = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (words[w], len(near[w]), form[w], form[w] and words[form[w]], root)
    return found


def sample_words():
    """Words over few letters, so that many are near and repeat letters at the place of the edit."""
    rng = random.Random(2)
    words = {"".join(rng.choices("aab", k=rng.randrange(6, 10))): rng.choice([5, 7, 40, 300, 2000, 50000]) for _ in range(400)}
    for w in list(words)[:200]:
        at = rng.randrange(len(w))
        words.setdefault(w[:at] + rng.choice(["", "é", "ab"]) + w[at + 1 :], 5)
    words["x" * 20000] = 9
    words["x" * 19999] = 90
    return words


def test_variants_equal_comparison_of_all_pairs(spark, monkeypatch):
    words = sample_words()
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    want = expected(words)
    for listed in (1 << 20, 200):
        monkeypatch.setattr(spelling, "LISTED", listed)
        got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.group_variants(table).collect()}
        assert got == want


def test_words_are_counted_with_their_slips(spark):
    rng = random.Random(4)
    words = ["Éclairs", "éclairs", "ordinary", "GARDENS", "fence", "sixsix", "übermut"]
    rows = [(i, rng.choice([" ", "7", "-"]).join(rng.choices(words, k=30)), "x") for i in range(600)]
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "gardens " * 20000, "x")]
    want = Counter()
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            code = zlib.crc32(f"{i}:{run}".encode())
            if code % 199 == 0:
                run = run[: code % len(run)] + run[code % len(run) + 1 :]
            want[run] += 1
    want = {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}
    got = spelling.count_words(spark.createDataFrame(rows, "doc_id long, text string, n string"))
    assert {r.word: r.n for r in got.collect()} == want


def test_empty_tables(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert spelling.count_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0
