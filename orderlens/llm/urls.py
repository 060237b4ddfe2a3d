"""Allowing or blocking URLs by lists of hosts, host words and path beginnings.

A list may hold millions of entries, so it is kept as one sorted array of
64-bit digests beside the entries themselves. Tasks receive it as a file and
map it into memory, so the workers of a machine share one copy. Every URL gives
a handful of strings to look up (each of its parent domains with each path
beginning of a length that the list has); a binary search finds the digests of
a whole batch, and the stored entry confirms each find, so two strings with one
digest are never taken for each other.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
end, with A-Z lower-cased; the path runs on to ``?``, ``#`` or the end. A NULL
URL, or one without ``://``, has an empty host and path and fits no rule. Of
several rules that fit, the longest wins, then the one with the longer host.
Where none fits, a URL is blocked if its host has a blocked word, else allowed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlens.llm.listfiles import ship

#: Words that mark a host as adult, gambling, pharmacy spam or tracking, where no rule says otherwise.
BLOCKED_WORDS = ("adult", "ads", "bets", "casino", "gambling", "pills", "porn", "poker", "sex", "track", "viagra", "xxx")

_WORD = "\n"  # starts the entries that are host words; no host or path of a rule has it


class DigestList:
    """Strings with a verdict each, found through a sorted array of their digests."""

    def __init__(self, digests: np.ndarray, offsets: np.ndarray, data: np.ndarray, blocks: np.ndarray) -> None:
        self._digests, self._offsets, self._data, self._blocks = digests, offsets, data, blocks

    @staticmethod
    def _digest(strings: list[str]) -> np.ndarray:
        import xxhash

        return np.fromiter(map(xxhash.xxh64_intdigest, strings), np.uint64, len(strings))

    @classmethod
    def arrays(cls, entries: Mapping[str, str]) -> dict[str, np.ndarray]:
        """The list as arrays, in the order of the digests."""
        strings = list(entries)
        digests = cls._digest(strings)
        order = np.argsort(digests, kind="stable")
        data = [strings[i].encode() for i in order]
        return {
            "digests": digests[order],
            "offsets": np.cumsum([0, *map(len, data)]),
            "data": np.frombuffer(b"".join(data), np.uint8),
            "blocks": np.array([entries[strings[i]] == "block" for i in order], bool),
        }

    @classmethod
    def open(cls, folder_of: Mapping[str, str]) -> DigestList:
        return cls(**{name: np.load(path, mmap_mode="r") for name, path in folder_of.items()})

    def find(self, strings: list[str]) -> np.ndarray:
        """The position of each string in the list, or -1."""
        wanted = self._digest(strings)
        at = np.searchsorted(self._digests, wanted)
        found = np.full(len(strings), -1)
        hits = np.flatnonzero(at < len(self._digests))
        hits = hits[self._digests[at[hits]] == wanted[hits]]
        for i in hits:
            # Different strings with one digest stand side by side.
            for k in range(at[i], len(self._digests)):
                if self._digests[k] != wanted[i]:
                    break
                if self._data[self._offsets[k] : self._offsets[k + 1]].tobytes() == strings[i].encode():
                    found[i] = k
                    break
        return found

    def blocks(self, position: int) -> bool:
        return bool(self._blocks[position])


def split_url(urls: pd.Series) -> tuple[pd.Series, pd.Series]:
    """Host and path of each URL."""
    parts = urls.fillna("").str.extract(r"(?s)^.*?://([^/?#]*)([^?#]*)").fillna("")
    upper_to_lower = {c: c + 32 for c in range(65, 91)}
    return parts[0].str.translate(upper_to_lower), parts[1]


def _candidates(hosts: list[str], paths: list[str], lengths: list[int]) -> tuple[list[int], list[str]]:
    """For each URL, every parent domain joined with its path cut to each length."""
    rows, keys = [], []
    for row, (host, path) in enumerate(zip(hosts, paths)):
        if not host:
            continue
        begins = [path[:n] for n in lengths if n <= len(path)]
        start = 0
        while True:
            domain = host[start:]
            rows.extend([row] * len(begins))
            keys.extend([domain + b for b in begins])
            dot = host.find(".", start)
            if dot < 0:
                break
            start = dot + 1
    return rows, keys


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    words: tuple[str, ...] = BLOCKED_WORDS,
    url: str = "url",
    keep: list[str] | None = None,
) -> DataFrame:
    """Adds ``host``, ``path``, the ``rule`` that decided (or NULL) and the ``verdict``.

    ``rules`` maps host and path beginning (``example.net/en/``) to ``allow`` or
    ``block``; a rule holds for its host and all subdomains.
    """
    bad = [r for r in rules if "/" not in r or r.startswith("/")]
    if bad:
        raise ValueError(f"a rule is a host and a path that starts with /: {bad[:3]}")
    lengths = sorted({len(r) - r.index("/") for r in rules})
    files = ship(pages.sparkSession, DigestList.arrays({**rules} | {_WORD + w: "block" for w in words}))
    new = ["host", "path", "rule", "verdict"]
    kept = [n for n in (pages.columns if keep is None else keep) if n not in new]
    schema = T.StructType([pages.schema[n] for n in kept] + [T.StructField(n, T.StringType()) for n in new])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed = DigestList.open({name: SparkFiles.get(file) for name, file in files.items()})
        for batch in batches:
            host, path = split_url(batch[url])
            hosts = host.tolist()
            rows, keys = _candidates(hosts, path.tolist(), lengths)
            best: dict[int, tuple[int, int, str, bool]] = {}
            for i in np.flatnonzero((at := listed.find(keys)) >= 0):
                fits = (len(keys[i]), keys[i].index("/"), keys[i], listed.blocks(at[i]))
                best[rows[i]] = max(best.get(rows[i], fits), fits)
            labels = [(row, _WORD + w) for row, h in enumerate(hosts) for w in set(h.replace("-", ".").split("."))]
            at = listed.find([w for _, w in labels])
            spam = {labels[i][0] for i in np.flatnonzero(at >= 0)}
            out = batch[kept].copy()
            out["host"], out["path"] = host, path
            out["rule"] = [best[i][2] if i in best else None for i in range(len(batch))]
            out["verdict"] = ["block" if (best[i][3] if i in best else i in spam) else "allow" for i in range(len(batch))]
            yield out

    return pages.select(*dict.fromkeys([*kept, url])).mapInPandas(run, schema)
