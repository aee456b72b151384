"""Language identification with string kernels.

Two texts are as similar as the character n-grams they share: the blended
spectrum presence kernel counts the distinct 1- to 4-grams both contain and
divides by the geometric mean of how many each contains. A set of landmark
texts spans the kernel's space (Nystroem approximation), and one ridge
regression for each language learns to tell it from the rest there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST_GRAM = 4
SPACE = 1 << 15
_ROWS = 128
_PIECE = 1 << 17


class GramReader:
    """Writes which n-grams each text holds into the rows of a presence matrix."""

    def __init__(self) -> None:
        self.letters = np.frombuffer(bytes(chr(i).isalpha() for i in range(0x30000)), bool)
        self.matrix = np.zeros((_ROWS, SPACE), np.float32)

    def _mark(self, pieces: list[str], rows: list[int]) -> np.ndarray:
        """Mark the n-grams of the pieces; returns which rows hold a letter."""
        sizes = np.array([len(p) for p in pieces])
        code = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
        row = np.repeat(np.array(rows), sizes)
        letter = (code < len(self.letters)) & self.letters[np.minimum(code, len(self.letters) - 1)]
        code = np.where(letter, code, 0)
        keep = np.ones(len(code), bool)  # a run of other characters counts as one gap
        keep[1:] = (code[1:] != 0) | (code[:-1] != 0) | (row[1:] != row[:-1])
        code, row = code[keep].astype(np.uint64), row[keep]
        gram = np.zeros(len(code), np.uint64)
        for n in range(1, LONGEST_GRAM + 1):
            m = len(code) - n + 1
            if m <= 0:
                break
            gram = gram[:m] * np.uint64(0x100000001B3) + code[n - 1 :] + np.uint64(1)
            slot = ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)
            inside = row[:m] == row[n - 1 :]
            if n == 1:
                inside &= code != 0
            self.matrix[row[:m][inside], slot[inside]] = 1
        return np.unique(row[code != 0])

    def blocks(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For blocks of texts in order: their presence rows and which of them hold a letter."""
        for at in range(0, len(texts), _ROWS):
            block = texts[at : at + _ROWS].to_pylist()  # only a block of texts is copied at once
            self.matrix[: len(block)] = 0
            lettered = np.zeros(len(block), bool)
            pieces: list[str] = []
            rows: list[int] = []
            held = 0
            for i, text in enumerate(block):
                text = text or ""
                for cut in range(0, len(text), _PIECE):  # pieces overlap, so no n-gram is lost
                    piece = text[cut : cut + _PIECE + LONGEST_GRAM - 1].lower()
                    pieces.append((" " if cut == 0 else "") + piece + (" " if cut + _PIECE >= len(text) else ""))
                    rows.append(i)
                    held += len(piece)
                    if held >= _PIECE:
                        lettered[self._mark(pieces, rows)] = True
                        pieces, rows, held = [], [], 0
            if pieces:
                lettered[self._mark(pieces, rows)] = True
            yield self.matrix[: len(block)], lettered


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each n-gram slot and a column for each language."""

    languages: list[str]
    weights: np.ndarray


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = GramReader()
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            for rows, lettered in reader.blocks(part["text"]):
                packed = [np.packbits(r > 0).tobytes() for r in rows[lettered]]
                langs = part["lang"].filter(pa.array(lettered))
                yield pa.RecordBatch.from_arrays([langs, pa.array(packed, pa.binary())], names=["lang", "grams"])


def fit_languages(
    labelled: DataFrame, text: str, lang: str, key: str, sample: int = 2000, landmarks: int = 400, ridge: float = 0.1
) -> LanguageModel:
    """Learn a language model from a bounded sample of labelled rows.

    About ``sample`` rows in all are used, as many of each language as there
    are up to an equal share, chosen by a hash of ``key``; only their n-gram
    bits (4 kB a row) reach the driver. ``landmarks`` of them span the
    kernel's space. Rows without text, letters or label teach nothing; with
    no usable row the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(key).alias("h"))
    rows = rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((SPACE, 0), np.float32))
    share = max(1, sample // len(sizes))
    rate = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, share / n))])
    chosen = rows.where(F.pmod("h", F.lit(1_000_003)) < F.element_at(rate, F.col("lang")) * 1_000_003)
    taught = chosen.mapInArrow(_presence, "lang string, grams binary").toArrow()
    # Whatever order the tasks end in, the rows are learned in the same one.
    seen = sorted(zip(taught["lang"].to_pylist(), taught["grams"].to_pylist(), strict=True))
    if not seen:
        return LanguageModel([], np.zeros((SPACE, 0), np.float32))
    names = np.array([name for name, _ in seen], dtype=object)
    languages = sorted(set(names))

    def points(rows: np.ndarray) -> np.ndarray:
        bits = np.array([np.unpackbits(np.frombuffer(seen[i][1], np.uint8)) for i in rows.tolist()], np.float32)
        return bits / np.sqrt(bits.sum(axis=1, keepdims=True))

    marks = points(np.linspace(0, len(seen) - 1, min(landmarks, len(seen))).astype(int))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    spread = vectors[:, kept] / np.sqrt(values[kept])
    blocks = np.array_split(np.arange(len(seen)), -(-len(seen) // _ROWS))  # only a block of rows is unpacked at once
    features = np.concatenate([points(rows) @ marks.T for rows in blocks]).astype(np.float64) @ spread
    targets = (names[:, None] == np.array(languages, dtype=object)[None, :]).astype(np.float64)
    weigh = len(names) / (targets.sum(axis=0) * len(languages))
    row_weight = targets @ weigh  # languages with few rows count as much as the others
    gram = (features * row_weight[:, None]).T @ features + ridge * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, (features * row_weight[:, None]).T @ targets)
    # All after the presence bits is linear, so landmarks and regressions fold into one matrix.
    return LanguageModel(languages, marks.T @ (spread @ solved).astype(np.float32))


def language_scorer(model: LanguageModel) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = GramReader()
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, scores = [], []
            for rows, lettered in reader.blocks(batch[batch.num_columns - 1]):
                if model.languages:
                    out = rows @ model.weights / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
                    out = np.clip(np.round(out.astype(np.float64), 4), 0, 1)
                    best.append(np.where(lettered, out.argmax(axis=1), len(model.languages)))
                    scores.append(np.where(lettered, out.max(axis=1), 0.0))
                else:
                    best.append(np.zeros(len(rows), int))
                    scores.append(np.zeros(len(rows)))
            pred = names[np.concatenate(best)] if best else []
            columns = [*batch.columns[:-1], pa.array(pred, pa.string()), pa.array(np.concatenate(scores) if scores else [])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "pred", "score"])

    return score


def identify_languages(
    df: DataFrame, text: str, model: LanguageModel, keep: list[str], pred: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """Add each whole text's language and a score from 0 to 1 to the columns ``keep``.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text when the model knows no language. Equal scores go to the language
    that sorts first. Rows are scored where they are read, without a shuffle.
    """
    fields = [f"`c{i}` {df.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)]
    source = df.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(keep)], F.col(text).alias("text"))
    scored = source.mapInArrow(
        language_scorer(model), ", ".join([*fields, "`pred` string", "`score` double"])
    )
    return scored.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(keep)], F.col("pred").alias(pred), F.col("score").alias(score)
    )
