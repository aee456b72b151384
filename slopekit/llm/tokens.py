"""Exact token counts of whole texts, huge ones in overlapping chunks.

A byte-pair model never joins two neighbouring characters that no piece of its
vocabulary holds side by side, so no token crosses such a place: it is a stable
boundary. Two encodings of overlapping chunks that both start a token there
agree from there on, and can be spliced without changing a single token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 16
OVERLAP = 256
_KEPT = 1 << 20


class TokenCounter:
    """Counts what a SentencePiece model makes of a text, without special tokens."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.processor.id_to_piece(i).replace("▁", " ") for i in range(self.processor.vocab_size()))
        self.joined = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        # Places in a text only match places in the pieces if nothing is rewritten before the encoding.
        self.literal = self.processor.normalize("ﬁ①  a") == "▁ﬁ①▁▁a"
        self.by_word = self.literal and not any(p[1] == " " != p[0] for p in self.joined)
        self.known: dict[str, int] = {}

    def _stable(self, text: str, first: int, last: int) -> Iterator[int]:
        return (i for i in range(first, last) if text[i - 1 : i + 1] not in self.joined)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.literal:
            text = text.replace("▁", " ")  # the model writes a space as this character
        if len(text) > self.chunk + self.overlap and self.literal:
            return self._spliced(text)
        return self._words(text) if self.by_word else len(self.processor.encode(text))

    def _words(self, text: str) -> int:
        """Each word's tokens are the same everywhere, so each distinct word is encoded once."""
        words = text.split(" ")
        if "" in words:  # further spaces belong to the word that follows them
            if not words[0] or not words[-1]:
                return len(self.processor.encode(text))
            joined, spaces = [], 0
            for word in words:
                if word:
                    joined.append(" " * spaces + word)
                    spaces = 0
                else:
                    spaces += 1
            words = joined
        known = self.known
        fresh = [w for w in set(words) if w not in known]
        if fresh:
            if len(known) > _KEPT:
                known.clear()
                fresh = list(set(words))
            known.update(zip(fresh, map(len, self.processor.encode(fresh, num_threads=1)), strict=True))
        return sum(map(known.__getitem__, words))

    def _starts(self, text: str, begin: int, end: int) -> list[int]:
        """Where the tokens of text[begin:end] start."""
        return [begin + a for a, _ in self.processor.encode_as_offset_mapping(text[begin:end])["offsets"]]

    def _spliced(self, text: str) -> int:
        total, counted, begin = 0, 0, 0  # the tokens that start before ``counted`` are in the total
        end = self.chunk
        starts = self._starts(text, begin, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                back = max(counted, end - overlap)
                after = min(len(text), end + self.chunk)
                following = self._starts(text, back, after)
                common = set(starts) & set(following)
                cut = next((i for i in self._stable(text, back + 1, end) if i in common), None)
                if cut is not None:
                    break
                if back == counted:  # nothing stable in the whole chunk: take both as one
                    cut = counted
                    following = self._starts(text, begin, after)
                    break
                overlap *= 2
            total += sum(counted <= i < cut for i in starts)
            if cut > counted:
                begin = back
            starts, counted, end = following, cut, after
        return total + sum(i >= counted for i in starts)


def token_counter(model: bytes) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model)
        for batch in batches:
            counts = pa.array([counter.count(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], counts], names=["id", "n_bytes", "n_tokens"])

    return count


def count_tokens(df: DataFrame, text: str, key: str, model_path: str) -> DataFrame:
    """``key, n_bytes, n_tokens`` of every whole text, as the model's library gives them.

    ``model_path`` names a SentencePiece model that the driver can read. A null
    text counts as empty, with no token. Rows are counted where they are read.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    source = df.select(
        F.col(key).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.col(text).alias("text")
    )
    kind = df.schema[key].dataType.simpleString()
    counted = source.mapInArrow(token_counter(model), f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(key), "n_bytes", "n_tokens")
