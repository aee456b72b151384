"""Find benchmark items inside documents.

A document is read through windows as long as the benchmark's items, placed
wherever it shares a shingle with one. Each window gets a SimHash fingerprint
of its words. Fingerprints that differ in at most RADIUS bits agree in at least
one of RADIUS + 1 blocks, so looking up every block of a window finds all items
within the radius; those are then compared shingle by shingle.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopekit.llm.tables import groups_for
from slopekit.llm.words import WHITE_SPACE, Alphabet, slices, text_words

SHINGLE = 5
RADIUS = 12
SIMILARITY = 0.8
#: Benchmark text sent to every task at once; a larger benchmark is searched block by block.
BLOCK_BYTES = 8 << 20

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()


def simhash(words: np.ndarray) -> np.uint64:
    """64 bits, each the majority of that bit over the words' hashes."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(words)).view(np.uint64)[0]


def shingle_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles both have, weighted by how often, as a share of the mean of all."""
    values, times = np.unique(np.concatenate([a, b]), return_counts=True)
    both = values[times > 1]
    if not len(both):
        return 0.0
    a, b = np.sort(a), np.sort(b)
    in_a, in_b = (np.searchsorted(x, both, "right") - np.searchsorted(x, both) for x in (a, b))
    return float(2 * np.minimum(in_a, in_b).sum() / (len(a) + len(b)))


class ItemIndex:
    """Benchmark items by shingle and by the blocks of their fingerprints."""

    def __init__(self, ids: pa.ChunkedArray, texts: pa.ChunkedArray) -> None:
        self.alphabet = Alphabet.of(_SEPARATORS, lower=True)
        words = text_words(texts, self.alphabet)
        starts, shingles = words.windows(SHINGLE)
        item = words.owner[starts]
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.item = shingles[order], item[order]
        self.offset = (starts - words.bounds[item])[order]
        self.lengths = words.counts
        cuts = np.searchsorted(item, np.arange(len(words.counts) + 1))
        self.items = [shingles[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        self.ids = ids.to_pylist()
        self.prints = np.array(
            [simhash(words.hashes[a:b]) if b > a else 0 for a, b in zip(words.bounds, words.bounds[1:], strict=False)], np.uint64
        )
        edges = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:], strict=False)]
        self.tables: list[dict[int, list[int]]] = []
        for shift, mask in self.blocks:
            table: dict[int, list[int]] = {}
            for i, value in enumerate(((self.prints >> shift) & mask).tolist()):
                if len(self.items[i]):
                    table.setdefault(value, []).append(i)
            self.tables.append(table)

    def within_radius(self, fingerprint: np.uint64) -> np.ndarray:
        found: set[int] = set()
        for (shift, mask), table in zip(self.blocks, self.tables, strict=True):
            found.update(table.get(int((fingerprint >> shift) & mask), ()))
        items = np.fromiter(found, np.int64, len(found))
        return items[np.bitwise_count(self.prints[items] ^ fingerprint) <= RADIUS]

    def matches(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, int]]:
        """Best similarity, and the word where that window starts, for each text and item found in it."""
        words = text_words(texts, self.alphabet)
        starts, shingles = words.windows(SHINGLE)
        if not len(self.shingles) or not len(starts):
            return {}
        first = np.searchsorted(self.shingles, shingles)
        known = self.shingles[np.minimum(first, len(self.shingles) - 1)] == shingles
        starts, shingles, first = starts[known], shingles[known], first[known]
        times = np.searchsorted(self.shingles, shingles, "right") - first
        entry = np.repeat(first - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum()) if len(times) else first
        owner = words.owner[np.repeat(starts, times)]
        begin = np.maximum(np.repeat(starts, times) - self.offset[entry], words.bounds[owner])
        end = np.minimum(begin + self.lengths[self.item[entry]], words.bounds[owner + 1])
        best: dict[tuple[int, int], tuple[float, int]] = {}
        at = np.full(len(words.hashes), 0, np.uint64)
        every, hashes = words.windows(SHINGLE)
        at[every] = hashes
        for text, a, b in np.unique(np.column_stack([owner, begin, end]), axis=0).tolist():
            for item in self.within_radius(simhash(words.hashes[a:b])).tolist():
                alike = shingle_similarity(at[a : b - SHINGLE + 1], self.items[item])
                if alike >= SIMILARITY and alike > best.get((text, item), (0.0, 0))[0]:
                    best[text, item] = (alike, a - int(words.bounds[text]))
        return best


def _search(items: pa.Table) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items["id"], items["text"])
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                found = index.matches(batch["text"][lo:hi])
                rows = [(lo + text, index.ids[item], alike, at) for (text, item), (alike, at) in sorted(found.items())]
                at, *columns = zip(*rows, strict=True) if rows else ([], [], [], [])
                keys = batch["id"].take(pa.array(at, pa.int64()))
                kinds = (items["id"].type, pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [keys, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["id", "item", "similarity", "word"]
                )

    return search


def find_benchmark_items(df: DataFrame, text: str, key: str, benchmark: DataFrame, item_text: str, item_key: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, exactly or nearly.

    Words are runs of letters, digits and other characters than ASCII
    punctuation and white space, without regard to the case of A to Z. An item
    is found where a window of its length is similar to it by 0.8 or more of
    their 5-word shingles. Items of fewer than five words, null items and null
    texts match nothing. The documents are read once for each 8 MB of benchmark
    text, and never shuffled.

    Returns ``key, item_key, similarity, word``; ``word`` counts the words
    before the best window.
    """
    source = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_key).alias("id"), F.col(item_text).alias("text"))
    blocks = groups_for(items, "text", BLOCK_BYTES)
    fields = (
        f"id {df.schema[key].dataType.simpleString()}, item {benchmark.schema[item_key].dataType.simpleString()}, "
        "similarity double, word bigint"
    )
    parts = [
        source.mapInArrow(_search(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).toArrow()), fields)
        for b in range(blocks)
    ]
    found = reduce(DataFrame.unionByName, parts)
    return found.select(F.col("id").alias(key), F.col("item").alias(item_key), "similarity", "word")
