"""Periodic runs against a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from slopekit.llm.periodic import collapse_runs, find_runs

PERIODS = [1, 2, 3, 5, 9, 16, 17, 20, 31, 32, 33, 40, 64, 65, 70, 130]


def _runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by trying all periods."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            first = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - first + period
            if length >= max(6, 4 * period):
                found.setdefault((first, length), period)
            at = at if at > first else at + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _looping_words(rng: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(rng.randrange(7)):
        period, kinds = rng.choice(PERIODS), rng.choice([1, 2, 3, 50])
        unit = [rng.randrange(kinds) for _ in range(period)]
        words += (unit * rng.choice([1, 4, 5, 6]))[: rng.randrange(1, 6 * period + 1)]
    return words


@pytest.mark.parametrize("seed", range(40))
def test_finds_the_runs_of_each_text(seed):
    rng = random.Random(seed)
    texts = [_looping_words(rng) for _ in range(5)]
    bounds = np.cumsum([0, *map(len, texts)])
    hashes = np.array([w for t in texts for w in t], np.uint64) * np.uint64(7919) + np.uint64(11)
    assert find_runs(hashes, bounds).tolist() == [[i, *run] for i, t in enumerate(texts) for run in _runs(t)]


def test_collapses_whole_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{w}" for w in _looping_words(rng)) for _ in range(30)]
    texts += [None, "", " \n ", "so so\tso so\nso so", "a b a b a b a b c", "a b " * 9, "one", "one"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "so " * 7, None)]
    df = spark.createDataFrame(rows, "key bigint, said string, text string").repartition(3)
    got = {r["key"]: r for r in collapse_runs(df, "said", keep=["key", "text"]).collect()}
    assert len(got) == len(rows)
    for key, said, text in rows:
        words = (said or "").encode().split()
        runs = _runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        row = got[key]
        assert (row["n_words"], [tuple(r) for r in row["runs"]], row["text"]) == (len(words), runs, text)
        assert row["kept_text"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "key bigint, text string"), "text", keep=["key"]).collect() == []
