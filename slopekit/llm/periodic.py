"""Stretches of text that repeat themselves with a fixed period, such as loops of generated text.

Short periods are found by comparing the words with themselves at each distance.
Longer ones are found scale by scale: at the scale of k words, for periods of
more than k / 2 and at most k, every position gets the hash of the k words from
there on, and the smallest hash in each window of k / 2 positions is marked.
Inside a run the same positions are marked in every period, and a passage of at
least a period's length recurs after exactly one period. So each pair of
neighbouring equal marks whose distance fits the scale is a seed; comparing the
words around it gives the run's ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopekit.llm.words import Alphabet, column_bytes, mix, slices, text_words

#: Periods up to this are looked for at their own distance.
SHORT_PERIOD = 16
_ODD = np.uint64(0xD6E8FEB86659FD93)
_GAP = np.uint64(0x9E3779B97F4A7C15)

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _stretches(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each stretch of consecutive numbers in an ascending array."""
    first = np.flatnonzero(np.r_[True, np.diff(hits) != 1]) if len(hits) else np.empty(0, np.int64)
    return hits[first], np.diff(np.r_[first, len(hits)])


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two arrays have in common from their beginning."""
    size, at, step = min(len(a), len(b)), 0, 64
    while at < size:
        differ = a[at : min(size, at + step)] != b[at : min(size, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return size


def _slide(values: np.ndarray, width: int, smaller: np.ufunc) -> np.ndarray:
    """The smallest (or greatest) of each ``width`` consecutive values; the width is a power of two."""
    step = 1
    while step < width:
        values = smaller(values[:-step], values[step:])
        step *= 2
    return values


def _marks(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions whose value is the smallest of some window of ``width`` values."""
    if len(grams) < width:
        return np.empty(0, np.int64)
    pad = np.zeros(width - 1, np.uint64)
    highest = _slide(np.concatenate([pad, _slide(grams, width, np.minimum), pad]), width, np.maximum)
    return np.flatnonzero(highest == grams)


def _seeded(words: np.ndarray, marks: np.ndarray, values: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """Extend each pair of neighbouring equal marks at this scale's distances: start, length, period."""
    order = np.argsort(values, kind="stable")
    marks, values = marks[order], values[order]
    apart = np.diff(marks)
    pairs = np.flatnonzero((values[1:] == values[:-1]) & (apart > scale // 2) & (apart <= scale))
    seeds = sorted(zip(apart[pairs].tolist(), marks[pairs].tolist(), strict=True))
    done, last = 0, 0
    for period, at in seeds:
        if period == last and at < done:
            continue
        ahead = _equal_ahead(words[at:], words[at + period :])
        back = _equal_ahead(words[at - 1 :: -1], words[at + period - 1 :: -1]) if at else 0
        done, last = at + ahead, period
        yield at - back, back + ahead + period, period


def find_runs(words: np.ndarray, bounds: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """All runs of some texts as rows of text number, start, length and period.

    Text i has the word hashes ``words[bounds[i]:bounds[i + 1]]``.
    """
    sizes = np.diff(bounds)
    texts = np.arange(len(sizes))
    # A word that occurs nowhere else ends each text, so nothing matches across texts.
    padded = np.insert(words, bounds[1:], mix((texts.astype(np.uint64) + np.uint64(1)) * _GAP))
    starts = bounds[:-1] + texts
    found = [np.empty((0, 3), np.int64)]
    for period in range(1, SHORT_PERIOD + 1):
        at, same = _stretches(np.flatnonzero(padded[period:] == padded[:-period]))
        long = same + period >= max(least, times * period)
        found.append(np.stack([at[long], same[long] + period, np.full(long.sum(), period)], axis=1))

    scale, grams, width = 2 * SHORT_PERIOD, padded, 1
    places = np.arange(len(padded))
    while True:
        fits = sizes > times * (scale // 2)
        if not fits.any():
            break
        kept = np.repeat(fits, sizes + 1)
        padded, grams, places = padded[kept], grams[kept], places[kept]
        texts, sizes = texts[fits], sizes[fits]
        while width < scale:
            longer = grams * _ODD
            longer[:-width] += grams[width:]
            grams, width = mix(longer), 2 * width
        marks = _marks(grams, scale // 2)
        runs = [
            (places[start], length, period)
            for start, length, period in _seeded(padded, marks, grams[marks], scale)
            if length >= max(least, times * period)
        ]
        found.append(np.array(runs, np.int64).reshape(-1, 3))
        scale *= 2

    start, length, period = np.concatenate(found).T
    order = np.lexsort((period, length, start))  # a stretch found at several periods has the smallest
    start, length, period = start[order], length[order], period[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])] if len(start) else np.empty(0, bool)
    start, length, period = start[new], length[new], period[new]
    text = np.searchsorted(starts, start, side="right") - 1
    order = np.lexsort((period, start))
    return np.stack([text, start - starts[text], length, period], axis=1)[order]


def _collapsed(texts: pa.Array, least: int, times: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs, and the text without repetitions, for each text."""
    words = text_words(texts, Alphabet.of())
    runs = find_runs(words.hashes, words.bounds, least, times)
    text, start, length, period = runs.T
    depth = np.zeros(len(words.hashes) + 1, np.int32)
    np.add.at(depth, words.bounds[text] + start + period, 1)
    np.add.at(depth, words.bounds[text] + start + length, -1)
    stays = np.cumsum(depth[:-1]) == 0
    data, bounds = column_bytes(texts)
    raw = memoryview(data)
    kept = []
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        said = bytes(raw[a:b]).split()
        left = stays[words.bounds[i] : words.bounds[i + 1]]
        kept.append(b" ".join(said if left.all() else compress(said, left.tolist())).decode())
    cuts = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    found = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in (start, length, period)], fields=list(_RUNS.value_type))
    return pa.array(words.counts), pa.ListArray.from_arrays(cuts, found), pa.array(kept, pa.string())


def collapse_runs(df: DataFrame, text: str, keep: list[str], least: int = 6, times: int = 4) -> DataFrame:
    """Find every run of each whole text and drop all but the first period of it.

    A run is a stretch of consecutive words in which words one period apart are
    equal, that no neighbouring word extends, and that has at least ``least``
    words and ``times`` times its smallest period. Words lie between ASCII white
    space. A word is dropped if any run has it after that run's first period. A
    null text has no words. Rows stand for themselves, however often they occur.

    Returns the columns ``keep`` (others don't come through), and ``n_words, runs,
    kept_text``: the runs by start, then period, as ``start`` (a word's number
    from 0), ``length`` and ``period``; and the kept words joined by single spaces.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part["kept"], *_collapsed(part["text"], least, times)], names=["kept", "n_words", "runs", "kept_text"]
                )

    source = df.select(F.struct(*keep, F.lit(None).cast("int").alias("_")).alias("kept"), F.col(text).alias("text"))
    kept = source.schema["kept"].dataType.simpleString()
    schema = f"kept {kept}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, kept_text string"
    found = source.mapInArrow(collapse, schema)
    return found.select(*[F.col("kept")[k].alias(k) for k in keep], "n_words", "runs", "kept_text")
