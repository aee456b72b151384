"""Main text of web pages, without what a host repeats on its pages.

All that pages say, their articles included, is laid out as one stream of words for
each shard of pages, and a suffix array of it is built by doubling: sorted by its first
word, then two, then four, until the order covers the length from which a repeat
counts. Neighbours in that order that agree on the whole length are repeats. Blocks
covered by repeats are boilerplate; runs that only one page has are kept if the markup
allows it.

A shard holds whole hosts; one with too many pages is spread over several shards, which
ask each other for their passages in two steps. Equal passages have the same anchor, the
smallest hash of a few words in them, and neighbours mostly share theirs. So the shards
first compare short hashes of anchors, which rules out most passages, and then the
full hashes of the passages that are left. The text itself moves once, compressed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopekit.llm.markup import ARTICLE, PLAIN, page_blocks
from slopekit.llm.words import Alphabet, Words, mix, text_words
from slopekit.session import settled, small_side

SHARD_BYTES = 32 << 20
BUCKET_BYTES = 256 << 20
_U = np.uint64
_GAP = _U(0x9E3779B97F4A7C15)

_STREAM = "shard int, host bigint, page bigint, places binary, size int, said binary"
_SENT = pa.schema({"bucket": pa.int32(), "shard": pa.int32(), "n": pa.int32(), "hashes": pa.binary()})
_ANSWER = pa.schema({"shard": pa.int32(), "step": pa.int32(), "bucket": pa.int32(), "n": pa.int32(), "bits": pa.binary()})
_SENT_ROW = "bucket int, shard int, n int, hashes binary"
_ANSWER_ROW = "shard int, step int, bucket int, n int, bits binary"


def suffix_order(tokens: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array by the first ``length`` tokens, and each suffix's rank; equal beginnings share a rank."""
    n = len(tokens)
    order, rank = np.arange(n), np.zeros(n, np.int64)
    tied, keys, known = np.arange(n), tokens, 0  # places in the order whose suffixes are not told apart yet
    while len(tied):
        sorting = np.argsort(keys)
        order[tied] = order[tied][sorting]
        keys = keys[sorting]
        first = np.r_[True, keys[1:] != keys[:-1]]
        rank[order[tied]] = np.maximum.accumulate(np.where(first, tied, 0))
        tied = tied[~(first & np.r_[first[1:], True])]
        known = 2 * known or 1
        if known >= length:
            break
        step = min(known, length - known)
        later = order[tied] + step
        keys = rank[order[tied]] * (n + 1) + np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0)
    return order, rank


def pack_sorted(values: np.ndarray, width: int) -> bytes:
    """Distinct ascending numbers of ``width`` bits, in about two bits each more than their mean distance has."""
    n = len(values)
    low = max(0, width - n.bit_length())
    planes = [np.packbits((values >> _U(i) & _U(1)).astype(bool)) for i in range(low)]
    high = (values >> _U(low)).astype(np.int64) + np.arange(n)  # ascending without ties, so one bit marks each
    marks = np.zeros(int(high[-1]) + 1 if n else 0, bool)
    marks[high] = True
    return np.concatenate([*planes, np.packbits(marks)]).tobytes()


def unpack_sorted(packed: bytes, n: int, width: int) -> np.ndarray:
    """The ``n`` numbers that ``pack_sorted`` packed."""
    low, plane = max(0, width - n.bit_length()), (n + 7) // 8
    data = np.frombuffer(packed, np.uint8)
    values = (np.flatnonzero(np.unpackbits(data[low * plane :])) - np.arange(n)).astype(np.uint64) << _U(low)
    for i in range(low):
        values |= np.unpackbits(data[i * plane : (i + 1) * plane], count=n).astype(np.uint64) << _U(i)
    return values


@dataclass(frozen=True)
class Exchange:
    """How shards compare passages: hashes of ``widths`` bits in the two steps, dealt to 2**``bits`` buckets."""

    length: int
    whole_hosts: int  # shards below this number hold whole hosts and ask nothing
    widths: tuple[int, int]
    bits: int

    def sent(self, shard: int, hashes: np.ndarray, step: int) -> pa.Table:
        """The ascending ``hashes`` of a shard, packed for each bucket."""
        width = self.widths[step] - self.bits
        starts = np.arange(1 << self.bits, dtype=np.uint64) << _U(width % 64)
        parts = np.split(hashes, np.searchsorted(hashes, starts[1:]))
        rows = [(b, shard, len(p), pack_sorted(p - starts[b], width)) for b, p in enumerate(parts) if len(p)]
        return pa.Table.from_pylist([dict(zip(_SENT.names, row, strict=True)) for row in rows], _SENT)

    def reply(self, step: int) -> Callable[[pa.Table], pa.Table]:
        """Tell each shard which of the hashes it sent to a bucket some other shard has too."""

        def reply(sent: pa.Table) -> pa.Table:
            counts = sent["n"].to_pylist()
            packed = zip(sent["hashes"].to_pylist(), counts, strict=True)
            hashes = np.concatenate([unpack_sorted(p, n, self.widths[step] - self.bits) for p, n in packed])
            _, which, shards = np.unique(hashes, return_inverse=True, return_counts=True)
            parts = np.split(shards[which] > 1, np.cumsum(counts)[:-1])
            bits = pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())
            steps = pa.array([step] * len(sent), pa.int32())
            return pa.table([sent["shard"], steps, sent["bucket"], sent["n"], bits], schema=_ANSWER)

        return reply


def _answered(answers: pa.Table, step: int) -> np.ndarray:
    """Whether other shards have the hashes sent in a step, in ascending order of these."""
    rows = sorted((r["bucket"], r["n"], r["bits"]) for r in answers.to_pylist() if r["step"] == step)
    return np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for _, n, b in rows)])


class Shard:
    """What the pages of a shard say; pages of a host that say the same count once."""

    def __init__(self, streams: pa.Table, exchange: Exchange) -> None:
        self.exchange, self.number = exchange, streams["shard"][0].as_py()
        hosts = streams["host"].to_numpy().astype(np.uint64) * _GAP
        _, first, self.page = np.unique(mix(hosts) ^ streams["page"].to_numpy().astype(np.uint64), return_index=True, return_inverse=True)
        codec, once = pa.Codec("zstd"), streams.select(["size", "said"]).take(first)
        said = (codec.decompress(s, n, asbytes=True) for s, n in zip(once["said"].to_pylist(), once["size"].to_pylist(), strict=True))
        self.said = pa.array(said, pa.binary()).cast(pa.string())
        words = text_words(self.said, Alphabet.of())
        self.words = Words(mix(words.hashes ^ hosts[first][words.owner]), words.bounds)  # hosts share no words

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The short hashes of all anchors, ascending, and which of them each passage has."""
        length, width = self.exchange.length, self.exchange.widths[0]
        few = max(1, length - 3)
        at = np.zeros(len(self.words.hashes), np.uint64)
        starts, hashes = self.words.windows(few)
        at[starts] = hashes
        starts, _ = self.words.windows(length)
        smallest = at[starts]
        for i in range(1, length - few + 1):
            np.minimum(smallest, at[starts + i], out=smallest)
        return np.unique(mix(smallest) >> _U(64 - width), return_inverse=True)

    def open(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The passages whose anchors other shards have: their hashes, ascending, their starts and which hash each has."""
        _, which = self.anchors()
        shared = _answered(answers, 0)[which]
        starts, hashes = self.words.windows(self.exchange.length)
        hashes, which = np.unique(hashes[shared], return_inverse=True)
        return hashes, starts[shared], which

    def covered(self, answers: pa.Table | None) -> np.ndarray:
        """Marks every word that lies in a passage that several pages have."""
        length, n = self.exchange.length, len(self.words.hashes)
        elsewhere = np.zeros(n, bool)
        if answers is not None:
            _, starts, which = self.open(answers)
            elsewhere[starts] = _answered(answers, 1)[which]
        inside = np.zeros(n, bool)
        inside[self.words.windows(length)[0]] = True
        if not inside.any():
            return inside
        order, rank = suffix_order(self.words.hashes, length)
        order = order[inside[order]]
        first = np.flatnonzero(np.r_[True, np.diff(rank[order]) != 0])
        pages = self.words.owner[order]
        repeated = elsewhere[order[first]] | (np.minimum.reduceat(pages, first) != np.maximum.reduceat(pages, first))
        starts = order[np.repeat(repeated, np.diff(np.r_[first, len(order)]))]
        depth = np.zeros(n + 1, np.int32)
        depth[starts] += 1
        depth[starts + length] -= 1  # no position occurs twice in starts
        return np.cumsum(depth[:-1]) > 0


def _streams(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All that each page says, block after block, and the shard it belongs to."""

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            blocks = [page_blocks(html or "") for html in batch["html"].to_pylist()]
            said = ["\n".join(text for _, text in page).encode() for page in blocks]
            page = np.frombuffer(b"".join(blake2b(text, digest_size=8).digest() for text in said), np.uint64)
            host, parts = (batch[c].to_numpy(zero_copy_only=False).astype(np.uint64) for c in ("host", "parts"))
            # The parts of a large host follow each other; equal pages are in the same one.
            shard = np.where(parts > 0, shards + (host % _U(shards) + page % np.maximum(parts, _U(1))) % _U(shards), host % _U(shards))
            silent = np.array([not text for text in said], bool)  # these need no others of their host
            shard = np.where(silent, batch["address"].to_numpy().astype(np.uint64) % _U(shards), shard)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shard.astype(np.int32)), batch["host"], pa.array(page.astype(np.int64)),
                    pa.array([bytes(place for place, _ in page) for page in blocks], pa.binary()), pa.array(map(len, said), pa.int32()),
                    pa.array([codec.compress(text, asbytes=True) for text in said], pa.binary()), batch["kept"],
                ],
                names=["shard", "host", "page", "places", "size", "said", "kept"],
            )

    return streams


def _ask_anchors(exchange: Exchange) -> Callable[[pa.Table], pa.Table]:
    def ask(streams: pa.Table) -> pa.Table:
        if streams["shard"][0].as_py() < exchange.whole_hosts:
            return _SENT.empty_table()
        shard = Shard(streams, exchange)
        return exchange.sent(shard.number, shard.anchors()[0], 0)

    return ask


def _ask_passages(exchange: Exchange) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def ask(streams: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(answers):
            return _SENT.empty_table()
        shard = Shard(streams, exchange)
        return exchange.sent(shard.number, shard.open(answers)[0], 1)

    return ask


def _extract(exchange: Exchange) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The main texts of a shard's pages, with what other shards answered if it asked them."""

    def extract(streams: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        shard = Shard(streams, exchange)
        covered, bounds = shard.covered(answers if answers is not None and len(answers) else None), shard.words.bounds
        found = [
            main_text(list(zip(places, shard.said[page].as_py().split("\n"), strict=False)), covered[bounds[page] : bounds[page + 1]])
            for places, page in zip(streams["places"].to_pylist(), shard.page.tolist(), strict=True)
        ]
        texts, outside, again = zip(*found, strict=True)
        return pa.table(
            [streams["kept"], pa.array(texts, pa.string()), pa.array(outside, pa.int64()), pa.array(again, pa.int64())],
            names=["kept", "main_text", "n_outside", "n_repeated"],
        )

    return extract


def main_text(blocks: list[tuple[int, str]], covered: np.ndarray) -> tuple[str, int, int]:
    """A page's main text, the number of words outside its article, and how many of those its host repeats."""
    at, outside, again = 0, 0, 0
    article, own, copied = [], [], []
    for place, said in blocks:
        words = len(said.encode().split())
        known = int(covered[at : at + words].sum())
        at += words
        if place == ARTICLE:
            article.append(said)
            continue
        outside, again = outside + words, again + known
        if place == PLAIN:
            copied.append(said)
            if 2 * known < words:
                own.append(said)
    # A page whose every block is said elsewhere is a copy; its text is no boilerplate.
    return "\n".join(article or own or copied), outside, again


def extract_main_text(df: DataFrame, html: str, url: str, keep: list[str], length: int = 8) -> DataFrame:
    """Extract each page's article, without menus, notices and whatever else its host repeats.

    A block outside the article is boilerplate when passages of ``length`` words or
    more that other pages of the host have cover at least half of it, or when the
    markup sets it apart (navigation, footers, forms, adverts, comments). What is
    left outside the article counts as main text only on pages whose markup names
    no article; where other pages have all of it, the page is a copy and keeps it.
    Text inside an article element stays, also where copies of the article repeat
    it. Pages that say the same count as one page. A null page is empty; pages with a null or unreadable address share one host.

    Returns the columns ``keep`` (others don't come through), and ``main_text``
    (blocks joined by line feeds), ``n_outside`` and ``n_repeated`` (words outside
    the article, and those of them in repeated passages).
    """
    host = F.xxhash64(F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1)))
    kept = F.struct(*keep, F.lit(None).cast("int").alias("_"))
    pages = df.select(kept.alias("kept"), host.alias("host"), F.xxhash64(url).alias("address"), F.col(html).alias("html"))
    hosts = settled(pages.groupBy("host").agg(F.sum(F.octet_length("html")).alias("size")))
    size = hosts.agg(F.sum("size")).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))
    large = hosts.where(F.col("size") > SHARD_BYTES).select("host", F.ceil(F.col("size") / SHARD_BYTES).alias("parts"))
    dealt = pages.join(small_side(large), "host", "left").withColumn("parts", F.coalesce("parts", F.lit(0)))
    kind = pages.schema["kept"].dataType.simpleString()
    streams = dealt.mapInArrow(_streams(shards), f"{_STREAM}, kept {kind}").groupBy("shard")  # shuffled once for all steps

    # Words are longer than a byte and few are anchors, so short hashes seldom agree by chance.
    widths = (min(64, size.bit_length() + 1), 64)
    exchange = Exchange(length, shards, widths, bits=max(0, math.ceil(size / BUCKET_BYTES) - 1).bit_length())
    row = f"kept {kind}, main_text string, n_outside bigint, n_repeated bigint"
    if large.isEmpty():
        found = streams.applyInArrow(lambda pages: _extract(exchange)(pages), row)
    else:
        asked = streams.applyInArrow(_ask_anchors(exchange), _SENT_ROW)
        anchors = asked.groupBy("bucket").applyInArrow(exchange.reply(0), _ANSWER_ROW)
        asked = streams.cogroup(anchors.groupBy("shard")).applyInArrow(_ask_passages(exchange), _SENT_ROW)
        passages = asked.groupBy("bucket").applyInArrow(exchange.reply(1), _ANSWER_ROW)
        found = streams.cogroup(anchors.unionByName(passages).groupBy("shard")).applyInArrow(_extract(exchange), row)
    return found.select(*[F.col("kept")[k].alias(k) for k in keep], "main_text", "n_outside", "n_repeated")
