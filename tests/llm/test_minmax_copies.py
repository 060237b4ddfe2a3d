"""Linked texts against pairwise comparison of their whole shingle sets."""

from __future__ import annotations

import random

from orderlens.llm import minmax_copies

WORDS = [f"w{i}" for i in range(300)]
ODD = [None, "", " \n\t ", "one", "ONE", "one two three", "One  two\tthree", "é ß 漢字 ▁", "é ß 漢字 ▁ end", "again " * 9000]


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def sample_texts():
    """Texts with one to twenty words changed, so that similarities lie on both sides of the limit."""
    rng = random.Random(5)
    rows = list(ODD)
    for _ in range(12):
        base = rng.choices(WORDS, k=rng.choice([8, 30, 120, 400]))
        rows += [" ".join(base)] + [edited(rng, base, rng.randrange(1, 1 + len(base) // 20 + 1)) for _ in range(12)]
    rng.shuffle(rows)
    return rows + rows[:5]


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))}


def expected_groups(texts):
    sets = {i: shingle_set(t) for i, t in texts}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_groups_equal_pairwise_comparison(spark):
    rows = [(i * 3, t, "x", 7) for i, t in enumerate(sample_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bands string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minmax_copies.link_copies(docs).collect()}
    want = expected_groups([r[:2] for r in rows])
    assert got == want
    kept = {r.doc_id for r in minmax_copies.drop_copies(docs).collect()}
    assert kept == {i for i, (_, least) in want.items() if i == least}


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (9, "A b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in minmax_copies.link_copies(docs).collect())
    assert got == [(0, 0), (4, 4), (4, 4), (9, 4)]
    assert sorted(r.doc_id or 0 for r in minmax_copies.drop_copies(docs).collect()) == [0, 4, 4]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert minmax_copies.link_copies(docs).count() == 0
