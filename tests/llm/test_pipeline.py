"""All stages of the corpus pipeline on odd documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from orderlens.session import shared_dir

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "po", "ra", "se", "ti", "vo") for b in ("d", "fen", "g", "lt", "n", "rk", "st", "v", "ma", "")]


@pytest.fixture
def folder(spark, scratch_dir):
    rng = random.Random(8)
    text = lambda n: "\n".join(" ".join(rng.choices(WORDS, k=12)) for _ in range(n))
    item = " ".join(rng.choices(WORDS, k=40))
    good = [text(8) for _ in range(40)]
    odd = [None, "", " \n ", "short", good[0], good[0], f"{text(4)}\n{item}\n{text(4)}", good[1] + " end"]
    rows = [(i, t, rng.choice(["en", None]), None, len(t or "")) for i, t in enumerate(good + odd)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_stages_keep_clean_documents_and_drop_their_tables(spark, folder):
    before = set(os.listdir(shared_dir(spark)))
    result = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in result}
    # Document 44 repeats every line of the first, so an empty text is left of it, which stands for its copy too.
    assert kept <= {*range(40), 44} and len(kept) > 30
    assert [r.text for r in result if r.doc_id == 44] == [""]
    assert all(r.decoded == r.text for r in result)
    left = set(os.listdir(shared_dir(spark))) - before
    assert {name.rsplit("-", 1)[0] for name in left} <= {"benchmark-items", "encoding"}


def test_first_stage_drops_texts_in_random_word_order(spark, scratch_dir):
    rng = random.Random(9)
    # Made-up prose: each word is mostly followed by one of six others.
    after = {w: rng.sample(WORDS, 6) for w in WORDS}
    prose = []
    for _ in range(200):
        words = [rng.choice(WORDS)]
        while len(words) < 80:
            words.append(rng.choice(after[words[-1]] if rng.random() < 0.9 else WORDS))
        prose.append(words)
    rows = [(i, " ".join(words), "en") for i, words in enumerate(prose + [rng.sample(words, 80) for words in prose[:10]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_poor_texts(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(200))
