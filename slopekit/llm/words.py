"""Words of whole Arrow text columns as numpy arrays of 64-bit hashes.

A word is a run of bytes outside a separator set (by default the ASCII white
space characters). Everything works on the UTF-8 bytes of a column, block by
block, so memory follows the block size and not the length of a text. Two
different words or windows share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ODD = 0xD6E8FEB86659FD93
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    up, down = np.full(n, _ODD, np.uint64), np.full(n, pow(_ODD, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@dataclass(frozen=True)
class Alphabet:
    """What each byte counts as: ``codes`` is 0 for a separator, else a random number."""

    codes: np.ndarray

    @staticmethod
    def of(separators: bytes = WHITE_SPACE, lower: bool = False) -> Alphabet:
        codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP) | _U(1)
        if lower:
            codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
        codes[list(separators)] = 0
        return Alphabet(codes)


@dataclass(frozen=True)
class Words:
    """Word hashes of consecutive texts; text i has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of k words that lies within one text."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for i in range(k):
            total *= _U(_ODD)
            total += self.hashes[i : i + n]
        inside = np.repeat(self.bounds[1:], self.counts)[:n] >= np.arange(n) + k
        starts = np.flatnonzero(inside)
        return starts, mix(total[starts] + _U(k))

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Text index and hash of every k-word shingle; a shorter text is one shingle as a whole."""
        starts, hashes = self.windows(k)
        owner = self.owner[starts]
        short = np.flatnonzero((self.counts > 0) & (self.counts < k))
        if len(short):
            whole = np.zeros(len(short), np.uint64)
            for i in range(k - 1):
                more = self.counts[short] > i
                at = self.bounds[short[more]] + i
                whole[more] = whole[more] * _U(_ODD) + self.hashes[at]
            hashes = np.concatenate([hashes, mix(whole + self.counts[short].astype(np.uint64))])
            owner = np.concatenate([owner, short])
            order = np.argsort(owner, kind="stable")
            owner, hashes = owner[order], hashes[order]
        return owner, hashes


def _block(
    data: np.ndarray, cuts: np.ndarray, alphabet: Alphabet, powers: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the words in data; a word also ends where a text ends (cuts)."""
    codes = alphabet.codes[data]
    gap = codes == 0
    first = np.empty(len(data) + 1, bool)
    first[0] = True
    first[1:] = gap
    first[cuts] = True  # position i: nothing of the same word stands before byte i
    starts = np.flatnonzero(first[:-1] & ~gap)
    last = first[1:].copy()
    last[-1] = True
    last[:-1] |= gap[1:]
    ends = np.flatnonzero(last & ~gap)
    up, down = powers if len(powers[0]) >= len(data) else _powers(len(data))
    codes *= up[: len(data)]
    sums = np.cumsum(codes, dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], _U(0))
    return starts, mix((sums[ends] - before) * down[starts] + (ends - starts).astype(np.uint64))


def column_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's bounds in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_words(texts: pa.Array | pa.ChunkedArray, alphabet: Alphabet) -> Words:
    """Hash every word of a text column."""
    data, bounds = column_bytes(texts)
    starts, hashes, at = [], [], 0
    powers = _powers(min(SLICE_BYTES, len(data)) or 1)
    while at < len(data):
        end = min(len(data), at + SLICE_BYTES)
        while end < len(data):  # a block ends where a word ends
            gaps = np.flatnonzero(alphabet.codes[data[at if end - at == SLICE_BYTES else end - SLICE_BYTES : end]] == 0)
            if len(gaps):
                end = (at if end - at == SLICE_BYTES else end - SLICE_BYTES) + int(gaps[-1]) + 1
                break
            end = min(len(data), end + SLICE_BYTES)
        cuts = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)] - at
        s, h = _block(data[at:end], cuts, alphabet, powers)
        starts.append(s + at)
        hashes.append(h)
        at = end
    where = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return Words(np.concatenate(hashes) if hashes else np.empty(0, np.uint64), np.searchsorted(where, bounds))


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = 4 * SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``limit`` bytes of text; a longer text stands alone."""
    _, bounds = column_bytes(texts)
    at = 0
    while at < len(bounds) - 1:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        yield at, end
        at = end
