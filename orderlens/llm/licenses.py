"""Finding licence wordings in texts through a positional index of their rare words.

Titles, notices and first sentences of common licences are the templates. Each
has a key phrase that must stand word for word. The index enters a template under
the two words of its key phrase that the fewest documents contain, with their
positions. For each text, the licence words that it has select the templates;
each place of the rarest word proposes a start, which stays if the second one
stands at its own distance from there. Then the key phrase is verified, and the
score is the share of the template's different words that stand around it, at
least ``LEAST_SHARE``. Three short phrases are also counted wherever they stand.

Words are runs of letters, digits and characters beyond ASCII, in lower case. A
NULL or empty text has no words and no labels. All work is done by built-in
functions inside each row: nothing is shuffled, and repeated rows or a text with
many licences cost no more than their length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: How many words more than the template's own length count as around it, on either side.
SHIFT = 2
#: The least share of a template's words that must stand around its key phrase.
LEAST_SHARE = 0.6

#: Phrases counted at every place, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


@dataclass(frozen=True)
class Wording:
    """A licence's usual words, and the phrase among them that must not differ."""

    label: str
    text: str
    key: str


#: What the licences' own texts and the usual notices say.
NOTICES = (
    Wording("agpl", "licensed under the GNU Affero General Public License", "GNU Affero General Public License"),
    Wording("apache-2.0", "licensed under the Apache License, Version 2.0", "Apache License"),
    Wording("apache-2.0", "Apache License Version 2.0, January 2004", "Apache License Version 2.0"),
    Wording("boost", "distributed under the Boost Software License, Version 1.0", "Boost Software License"),
    Wording("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation", "any person or organization obtaining a copy"),
    Wording("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "source and binary forms"),
    Wording("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", "Creative Commons Attribution"),
    Wording("cc-by-nc", "licensed under CC BY-NC 4.0", "CC BY-NC"),
    Wording("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial"),
    Wording("cc-by-sa", "licensed under CC BY-SA 4.0", "CC BY-SA"),
    Wording("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-ShareAlike"),
    Wording("cc0", "CC0 1.0 Universal", "CC0 1.0 Universal"),
    Wording("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License", "Eclipse Public License"),
    Wording("epl", "licensed under the Eclipse Public License", "Eclipse Public License"),
    Wording("gpl", "licensed under the GNU General Public License", "GNU General Public License"),
    Wording("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose", "copy, modify, and/or distribute"),
    Wording("lgpl", "licensed under the GNU Lesser General Public License", "Lesser General Public License"),
    Wording("mit", "released under the MIT License", "MIT License"),
    Wording("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "any person obtaining a copy of this software"),
    Wording("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License"),
    Wording("mpl-2.0", "Mozilla Public License Version 2.0", "Mozilla Public License Version 2.0"),
    Wording("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered software"),
    Wording("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable", "provided 'as-is', without any express or implied warranty"),
)

#: How SPDX identifiers begin.
IDENTIFIERS = {
    "AGPL": "agpl", "Apache-2.0": "apache-2.0", "BSD": "bsd", "BSL-1.0": "boost", "CC0-1.0": "cc0", "EPL": "epl", "GPL": "gpl",
    "ISC": "isc", "LGPL": "lgpl", "MIT": "mit", "MPL-2.0": "mpl-2.0", "Unlicense": "unlicense", "Zlib": "zlib",
}

WORDINGS = NOTICES + tuple(
    Wording(label, f"SPDX-License-Identifier: {name}", f"SPDX-License-Identifier: {name}") for name, label in IDENTIFIERS.items()
)


def split_words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(0))


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def document_frequencies(docs: DataFrame, wordings: tuple[Wording, ...] = WORDINGS, text: str = "text") -> dict[str, int]:
    """In how many documents each word of the phrases occurs; one entry for each word that does."""
    known = sorted({w for phrase in (*PHRASES, *(x.key for x in wordings)) for w in split_words(phrase)})
    found = docs.select(F.explode(F.array_intersect(_words(text), _strings(known))).alias("word"))
    return {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}


def _places(words: Column, first: str) -> Column:
    """The positions, from 0, at which a word stands."""
    return F.filter(F.transform(words, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull())


def _stands(words: Column, phrase: list[str], start: Column) -> Column:
    return reduce(lambda a, b: a & b, [F.coalesce(F.get(words, start + n) == w, F.lit(False)) for n, w in enumerate(phrase)])


def _phrase_places(words: Column, phrase: str) -> Column:
    return F.filter(_places(words, phrase.split()[0]), lambda i: _stands(words, phrase.split(), i))


def _index(wordings: tuple[Wording, ...], frequency: dict[str, int]) -> Column:
    """The templates, each with the two rarest words of its key phrase and their positions in it."""

    def entry(wording: Wording) -> Column:
        own, key = split_words(wording.text), split_words(wording.key)
        before = next(i for i in range(len(own)) if own[i : i + len(key)] == key)
        rare = sorted(range(len(key)), key=lambda i: (frequency.get(key[i], 0), -len(key[i]), i))[:2]
        return F.struct(
            F.lit(wording.label).alias("label"),
            _strings(list(dict.fromkeys(own))).alias("words"),
            _strings(key).alias("key"),
            F.lit(before + SHIFT).alias("before"),
            F.lit(len(own) - before + SHIFT).alias("after"),
            _strings([key[i] for i in rare]).alias("rare"),
            F.array(*map(F.lit, rare)).alias("at"),
        )

    return F.array(*map(entry, wordings))


def _shares(words: Column, index: Column, key_words: list[str]) -> Column:
    """For each template whose key phrase stands in the text, its label and the largest share of its words there."""
    has = F.array_intersect(words, _strings(key_words))

    def starts(t: Column) -> Column:
        proposed = F.transform(words, lambda w, i: F.when(w == t["rare"][0], i - t["at"][0]))
        in_line = F.filter(proposed, lambda s: (s >= 0) & (F.get(words, s + F.get(t["at"], F.lit(1))) == F.get(t["rare"], F.lit(1))))
        return F.filter(in_line, lambda s: F.slice(words, s + 1, F.size(t["key"])) == t["key"])

    def share(t: Column, s: Column) -> Column:
        first = F.greatest(s - t["before"], F.lit(0))
        around = F.slice(words, first + 1, s + t["after"] - first)
        return F.size(F.array_intersect(t["words"], around)) / F.size(t["words"])

    # The text's key words are found once; most texts have few, which leaves few templates.
    chosen = F.transform(F.array(has), lambda h: F.filter(index, lambda t: F.size(F.array_except(t["key"], h)) == 0))[0]
    found = F.transform(chosen, lambda t: F.struct(t["label"].alias("label"), F.array_max(F.transform(starts(t), lambda s: share(t, s))).alias("share")))
    return F.filter(found, lambda x: x["share"] >= LEAST_SHARE)


def find_licenses(
    docs: DataFrame, wordings: tuple[Wording, ...] = WORDINGS, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Adds the number of words, the phrases' places, and the ``labels`` found with their ``score``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    short phrases only; ``labels`` also has those of the wordings.
    """
    frequency = document_frequencies(docs, wordings, text)
    new = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kept = [F.col(c) for c in (docs.columns if keep is None else keep) if c not in new]
    words, none = F.col("_words"), F.array().cast("array<int>")
    # A text with none of the phrases' rarest words holds no phrase and no wording.
    keys = [split_words(p) for p in (*PHRASES, *(x.key for x in wordings))]
    telling = {min(key, key=lambda w: frequency.get(w, 0)) for key in keys}
    split = docs.select(*kept, _words(text).alias("_words")).withColumn("_any", F.arrays_overlap("_words", _strings(sorted(telling))))

    found = F.struct(*[_phrase_places(words, phrase).alias(label) for phrase, label in PHRASES.items()])
    shares = _shares(words, _index(wordings, frequency), sorted({w for key in keys for w in key}))
    marked = split.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.when(F.col("_any"), found).alias("_found"),
        F.when(F.col("_any"), shares).alias("_shares"),
    )
    each = {label: F.coalesce(F.col("_found")[label], none) for label in PHRASES.values()}
    starts = F.concat(*each.values())
    base = F.array_compact(F.array(*[F.when(F.size(p) > 0, F.lit(label)) for label, p in each.items()]))
    more = F.coalesce(F.transform("_shares", lambda s: s["label"]), F.array().cast("array<string>"))
    return marked.select(
        *kept,
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("_shares", lambda s: s["share"])), F.lit(0.0))).alias("score"),
    )
