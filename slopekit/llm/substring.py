"""Removal of passages that an earlier document already has.

Passages are found level by level: only windows that repeat at one length are
extended to twice that length, until the wanted length is reached or none is
left. To keep the first levels small, each window of the next length is
represented by one of the shorter windows in it, the one with the smallest
hash; equal passages choose equal representatives, so none is missed.

Documents are dealt to shards, windows to buckets of their hash range. A shard
sends each bucket its distinct windows once, however often it holds them, and
gets back one bit for each. All that crosses the cluster twice is those bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopekit.llm.words import Alphabet, Words, text_words

SHARD_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
SHORTEST = 5
LAST = np.iinfo(np.int64).max

_SENT = "bucket int, shard int, windows binary, docs binary, sizes binary, again binary"
_ANSWER = "shard int, level int, bucket int, bits binary"


def level_lengths(length: int) -> list[int]:
    """Window lengths from the first level to the last, each at most twice the one before."""
    levels = [length]
    while levels[0] > 2 * SHORTEST:
        levels.insert(0, math.ceil(levels[0] / 2))
    return levels


class Shard:
    """The candidate windows of some documents at every level answered so far."""

    def __init__(self, ids: pa.ChunkedArray, texts: pa.ChunkedArray, length: int, buckets: int) -> None:
        self.ids = ids.fill_null(LAST).to_numpy()
        self.levels, self.buckets = level_lengths(length), buckets
        self.words: Words = text_words(texts, Alphabet.of())
        self.level = 0
        self.starts, self.hashes = self._candidates(None)

    def _hashes_at(self, k: int) -> np.ndarray:
        starts, hashes = self.words.windows(k)
        at = np.full(len(self.words.hashes), np.iinfo(np.uint64).max, np.uint64)
        at[starts] = hashes
        return at

    def _candidates(self, alive: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Windows to ask about at this level; ``alive`` marks where the level below repeats."""
        k = self.levels[self.level]
        starts, hashes = self.words.windows(k)
        if alive is not None:
            keep = alive[self._representatives(self.level - 1, starts)]
            starts, hashes = starts[keep], hashes[keep]
        if self.level + 1 < len(self.levels):  # only those that represent a longer window matter
            longer, _ = self.words.windows(self.levels[self.level + 1])
            chosen = np.zeros(len(self.words.hashes) + 1, bool)
            chosen[self._representatives(self.level, longer)] = True
            keep = chosen[starts]
            starts, hashes = starts[keep], hashes[keep]
        return starts, hashes

    def _representatives(self, level: int, longer: np.ndarray) -> np.ndarray:
        """For each window of the next length, where its smallest window of this length starts."""
        if not len(longer):
            return longer
        span = self.levels[level + 1] - self.levels[level] + 1
        views = np.lib.stride_tricks.sliding_window_view(self._hashes_at(self.levels[level]), span)
        return longer + views[longer].argmin(axis=1)

    def sent(self) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each bucket its distinct windows, ordered by the smallest document that has them."""
        owner = self.ids[self.words.owner[self.starts]]
        order = np.lexsort((owner, self.hashes))
        hashes, owner = self.hashes[order], owner[order]
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.empty(0, np.int64)
        again = np.diff(np.r_[first, len(hashes)]) > 1
        hashes, owner = hashes[first], owner[first]
        bucket = ((hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((hashes, owner, bucket))
        hashes, owner, again, bucket = hashes[order], owner[order], again[order], bucket[order]
        cuts = np.searchsorted(bucket, np.arange(self.buckets + 1))
        parts = []
        for b in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[b], cuts[b + 1])
            docs, sizes = np.unique(owner[part], return_counts=True)
            parts.append((int(b), hashes[part], docs, sizes.astype(np.uint32), again[part]))
        return parts

    def answer(self, bits: dict[tuple[int, int], bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Windows of this level whose bit is set, with their smallest document in this shard."""
        parts = self.sent()
        if not parts:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool)
        found = [np.unpackbits(np.frombuffer(bits[self.level, b], np.uint8), count=len(h)) for b, h, *_ in parts]
        hashes = np.concatenate([p[1] for p in parts])
        docs = np.concatenate([np.repeat(p[2], p[3]) for p in parts])
        order = np.argsort(hashes)
        return hashes[order], docs[order], np.concatenate(found).astype(bool)[order]

    def rise(self, bits: dict[tuple[int, int], bytes]) -> None:
        """Go on to the next level with the answers to this one."""
        hashes, _, shared = self.answer(bits)
        alive = np.zeros(len(self.words.hashes) + 1, bool)
        if len(hashes):
            alive[self.starts] = shared[np.searchsorted(hashes, self.hashes)]
        self.level += 1
        self.starts, self.hashes = self._candidates(alive)

    def removed(self, bits: dict[tuple[int, int], bytes]) -> np.ndarray:
        """Marks every word covered by a window that a smaller document has too."""
        hashes, docs, earlier = self.answer(bits)
        depth = np.zeros(len(self.words.hashes) + 1, np.int32)
        if len(hashes):
            at = np.searchsorted(hashes, self.hashes)
            own = self.ids[self.words.owner[self.starts]]
            starts = self.starts[earlier[at] | (docs[at] < own)]
            np.add.at(depth, starts, 1)
            np.add.at(depth, starts + self.levels[-1], -1)
        return np.cumsum(depth[:-1]) > 0


def _bits(answers: pa.Table) -> dict[tuple[int, int], bytes]:
    return {(r["level"], r["bucket"]): r["bits"] for r in answers.to_pylist()}


def _ask(length: int, buckets: int, level: int) -> Callable:
    """Send the windows of one level to their buckets."""

    def windows(docs: pa.Table, answers: pa.Table | None) -> pa.Table:
        shard = Shard(docs["id"], docs["text"], length, buckets)
        for _ in range(level):
            shard.rise(_bits(answers))
        number = docs["shard"][0].as_py() if len(docs) else 0
        rows = [
            {"bucket": b, "shard": number, "windows": h.tobytes(), "docs": d.tobytes(), "sizes": n.tobytes(),
             "again": np.packbits(a).tobytes()}
            for b, h, d, n, a in shard.sent()
        ]
        return pa.Table.from_pylist(rows, _schema(_SENT))

    if level:
        return lambda docs, answers: windows(docs, answers)
    return lambda docs: windows(docs, None)


def _schema(fields: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}
    return pa.schema([(n, kinds[k]) for n, k in (f.split() for f in fields.split(", "))])


def _reply(level: int, last: bool) -> Callable:
    """Tell each shard which of its windows repeat, or at the last level start in a smaller document."""

    def reply(sent: pa.Table) -> pa.Table:
        rows = sent.to_pylist()
        windows = [np.frombuffer(r["windows"], np.uint64) for r in rows]
        hashes = np.concatenate(windows)
        docs = np.concatenate([np.repeat(np.frombuffer(r["docs"], np.int64), np.frombuffer(r["sizes"], np.uint32)) for r in rows])
        order = np.lexsort((docs, hashes)) if last else np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        found = np.zeros(len(hashes), bool)
        if last:
            group = np.cumsum(np.r_[0, ~same])
            least = docs[order][np.r_[True, ~same]]
            found[order] = docs[order] > least[group]
        else:
            found[order] = np.r_[False, same] | np.r_[same, False]
            found |= np.concatenate(
                [np.unpackbits(np.frombuffer(r["again"], np.uint8), count=len(w)) for r, w in zip(rows, windows, strict=True)]
            ).astype(bool)
        cuts = np.cumsum([0, *map(len, windows)])
        return pa.Table.from_pylist(
            [{"shard": r["shard"], "level": level, "bucket": r["bucket"], "bits": np.packbits(found[a:b]).tobytes()}
             for r, a, b in zip(rows, cuts, cuts[1:], strict=False)],
            _schema(_ANSWER),
        )

    return reply


def _keep(length: int, buckets: int) -> Callable:
    def kept(docs: pa.Table, answers: pa.Table) -> pa.Table:
        shard = Shard(docs["id"], docs["text"], length, buckets)
        bits = _bits(answers)
        for _ in shard.levels[1:]:
            shard.rise(bits)
        removed = shard.removed(bits)
        rows = []
        for i, text in enumerate(docs["text"]):
            words = (text.as_py() or "").encode().split()
            gone = removed[shard.words.bounds[i] : shard.words.bounds[i + 1]]
            left = compress(words, (~gone).tolist()) if gone.any() else words
            rows.append((len(words), int(gone.sum()), b" ".join(left).decode()))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.Table.from_arrays([docs["id"], *map(pa.array, columns)], names=["id", "n_words", "n_removed", "kept"]).cast(
            _schema("id bigint, n_words bigint, n_removed bigint, kept string")
        )

    return kept


def remove_repeated_passages(df: DataFrame, text: str, key: str, length: int = 13) -> DataFrame:
    """Remove each word in a run of ``length`` words that also starts in a document with a smaller key.

    All windows are judged on the texts as given, so what is removed does not
    depend on the order of work. Repeats within one document stay. Words lie
    between ASCII white space. A null text has no words; a null key counts as
    the largest; rows with equal keys never take words from each other.

    Returns ``key, n_words, n_removed, kept_text``, the kept words joined by
    single spaces.
    """
    source = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    size = source.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    shards, buckets = (max(1, math.ceil(size / n)) for n in (SHARD_BYTES, BUCKET_BYTES))
    dealt = source.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).groupBy("shard")
    answers = None
    levels = level_lengths(length)
    for level in range(len(levels)):
        if level:
            sent = dealt.cogroup(answers.groupBy("shard")).applyInArrow(_ask(length, buckets, level), _SENT)
        else:
            sent = dealt.applyInArrow(_ask(length, buckets, level), _SENT)
        reply = sent.groupBy("bucket").applyInArrow(_reply(level, level + 1 == len(levels)), _ANSWER)
        answers = reply if answers is None else answers.unionByName(reply)
    kept = dealt.cogroup(answers.groupBy("shard")).applyInArrow(
        _keep(length, buckets), "id bigint, n_words bigint, n_removed bigint, kept string"
    )
    return kept.select(F.col("id").alias(key), "n_words", "n_removed", F.col("kept").alias("kept_text"))
