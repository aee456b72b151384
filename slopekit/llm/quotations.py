"""Conversations from messages that quote each other.

A reply carries what it answers behind ``>`` marks, and what that one quoted
behind two of them. It may quote a message in whole or in part, and several at
once. Every quoted line and sentence is normalised and hashed, matched with the
messages that said it before, and left out of the conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopekit.llm.tables import settled
from slopekit.operators.running import running_max

_MARKS = re.compile(r"(?:[ \t]?>)*")
_NOISE = re.compile(r"[\W_]+")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])|\n\s*\n")

#: The plain text said, quoted and quoted in what is quoted; and the marks of the first two and of their runs.
_TEXTS = ("own", "first", "second")
_MARKED = ("spoken", "spoken_runs", "quoted", "quoted_runs")


def passages(text: str) -> list[tuple[int, str]]:
    """Runs of lines with the same number of quote marks, without the marks."""
    runs: list[tuple[int, list[str]]] = []
    for line in text.splitlines():
        marks = _MARKS.match(line)[0]
        level, said = marks.count(">"), line[len(marks) :]
        if runs and runs[-1][0] == level:
            runs[-1][1].append(said.removeprefix(" ") if level else said)
        else:
            runs.append((level, [said.removeprefix(" ") if level else said]))
    return [(level, "\n".join(lines).strip()) for level, lines in runs]


def _hashed(words: str) -> int:
    return int.from_bytes(blake2b(words.encode(), digest_size=8).digest(), "little")


def _plain(text: str) -> str:
    return _NOISE.sub(" ", text).strip().lower()


def text_marks(runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's lines and sentences, and of its runs of 2, 4, 8 and more of them.

    Both lines and sentences count, as a quote may be wrapped anew or cut at a line.
    """
    lines = [_plain(line) for run in runs for line in run.splitlines()]
    sentences = [_plain(part) for run in runs for part in _SENTENCE_END.split(run)]
    single, longer = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for way in [lines] if lines == sentences else [lines, sentences]:
        marks = np.array([_hashed(words) for words in way if words], np.uint64)
        single.append(marks)
        size = 1
        while len(marks) > size:
            marks = (marks[:-size] * np.uint64(0x9E3779B97F4A7C15)) ^ (marks[size:] * np.uint64(0xD6E8FEB86659FD93) + np.uint64(size))
            longer.append(marks)
            size *= 2
    return np.unique(np.concatenate(single)), np.unique(np.concatenate(longer))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        said, plain, marks = [], [[], [], []], [[], [], [], []]
        for text in batch["text"]:
            runs = [(level, run) for level, run in passages(text.as_py() or "") if run]
            levels = [[run for level, run in runs if level == at] for at in range(3)]
            said.append("\n".join(levels[0]))
            for column, level in zip(plain, levels, strict=True):
                column.append(_plain(" ".join(level)) or None)
            for column, found in zip(marks, (*text_marks(levels[0]), *text_marks(levels[1])), strict=True):
                column.append(found.view(np.int64))
        columns = [*(pa.array(c, pa.string()) for c in (said, *plain)), *(pa.array(c, pa.list_(pa.int64())) for c in marks)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], "said", *_TEXTS, *_MARKED])


def _last_said(quotes: DataFrame, spoken: DataFrame) -> DataFrame:
    """``row, last, same``: the last messages before each of ``quotes`` that said one of its passages.

    Own and quoted passages are put in one order, in which each quote takes the
    last own passage before it. So a passage that many said and many quote
    makes no pairs. Each passage is there twice: with what it quotes itself,
    which is the better match, and without.
    """
    ways = F.array(
        F.struct(F.lit(True).alias("same"), F.xxhash64("passage", F.coalesce("behind", F.lit(0))).alias("mark")),
        F.struct(F.lit(False).alias("same"), F.col("passage").alias("mark")),
    )
    # At equal places quotes come first, so a message never answers one of the same moment.
    events = quotes.withColumn("said", F.lit(0)).unionByName(spoken.withColumn("said", F.lit(1)))
    events = events.select("w", "o", "row", "said", F.inline(ways))
    place = F.when(F.col("said") == 1, F.struct(F.col("o").alias("at"), F.col("row").alias("up")))
    found = running_max(events, ["w", "same", "mark"], ["o", "said"], {"last": place})
    return found.where("said = 0 AND last IS NOT NULL").groupBy("row", "last").agg(F.max("same").alias("same"))


def _answered(messages: DataFrame) -> DataFrame:
    """``row, up, answers``: for each message that answers one, that one's row and order.

    Messages quoted whole are found first. Other quotes are looked up by their
    lines and sentences, and by runs of these, which lead past later messages
    that share only a part. Where they lead to different messages, each is
    compared with all that the reply quotes.
    """
    known = messages.where(F.col("w").isNotNull() & F.col("o").isNotNull())

    def whole(text: str, behind: str) -> DataFrame:
        return known.where(F.col(text).isNotNull()).select("w", "o", "row", F.col(text).alias("passage"), F.col(behind).alias("behind"))

    def parts(of: DataFrame, name: str, behind: str) -> DataFrame:
        return of.select("w", "o", "row", F.explode(F.concat(name, f"{name}_runs")).alias("passage"), F.col(behind).alias("behind"))

    answers = settled(_last_said(whole("first", "second"), whole("own", "first")).groupBy("row").agg(F.max(F.struct("same", "last")).alias("best")))
    quotes = parts(known.where(F.col("first").isNotNull()).join(answers, "row", "left_anti"), "quoted", "second")
    spoken = parts(known, "spoken", "first").join(quotes.select("w", "passage").distinct(), ["w", "passage"], "left_semi")
    found = settled(_last_said(quotes, spoken).groupBy("row").agg(F.collect_list(F.struct("same", "last")).alias("found")))
    clear = found.where(F.size("found") == 1).select("row", F.lit(1).alias("shared"), F.inline("found"))
    rivals = found.where(F.size("found") > 1).select("row", F.inline("found")).withColumn("up", F.col("last.up"))
    rivals = rivals.join(messages.select("row", "quoted"), "row").join(messages.select(F.col("row").alias("up"), "spoken"), "up")
    compared = rivals.select("row", F.size(F.array_intersect("quoted", "spoken")).alias("shared"), "same", "last")
    best = clear.unionByName(compared).groupBy("row").agg(F.max(F.struct("shared", "same", "last")).alias("best"))
    both = answers.select("row", "best.last").unionByName(best.select("row", "best.last"))
    return both.select("row", F.col("last.up").alias("up"), F.col("last.at").alias("answers"))


def link_quotations(df: DataFrame, text: str, within: str, order: str, keep: list[str]) -> DataFrame:
    """Rebuild who answers whom from the quotes in messages.

    A message answers the one that said most of the lines and sentences it
    quotes at the first level, before all one that it quotes whole; among
    several, one that quotes what it quotes at the second level, then the
    latest. Only earlier messages (by ``order``) with the same ``within``, such
    as a mailbox or list, are considered; a message that quotes none of them,
    or has a null there, opens a conversation. Case, punctuation and white
    space don't count. Null texts are empty messages.

    Returns a row for each message: ``within, order``, the columns ``keep``,
    ``said`` (its text without quotes), ``answers`` (the ``order`` of the
    message it replies to), ``opened_by`` (that of the conversation's first)
    and ``depth``, by which replies sort after what they answer.
    """
    columns = {"w": within, "o": order} | {f"c{i}": c for i, c in enumerate(keep)}
    source = df.select(*[F.col(c).alias(n) for n, c in columns.items()], F.col(text).alias("text"))
    fields = [f"{n} {df.schema[c].dataType.simpleString()}" for n, c in columns.items()]
    fields += [f"{n} string" for n in ("said", *_TEXTS)] + [f"{n} array<bigint>" for n in _MARKED]
    parsed = source.mapInArrow(_parsed, ", ".join(fields))
    marks = [F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in _TEXTS]
    messages = settled(parsed.select(*columns, "said", *marks, *_MARKED).withColumn("row", F.monotonically_increasing_id()))

    parents = _answered(messages)
    linked = settled(messages.select("row", "o").join(parents, "row", "left"))
    # Follow the links in doubling steps until every message knows the first of its conversation.
    step = linked.select("row", F.coalesce("up", "row").alias("top"), F.when(F.col("up").isNull(), 0).otherwise(1).alias("depth"))
    reached = -1
    while (total := step.agg(F.sum("depth")).first()[0] or 0) != reached:
        reached = total
        above = step.select(F.col("row").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        step = settled(step.join(above, "top").select("row", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth")))
    tops = linked.select(F.col("row").alias("top"), F.col("o").alias("opened_by"))
    placed = step.join(tops, "top").join(linked.select("row", "answers"), "row").drop("top")
    return messages.join(placed, "row").select(
        *[F.col(n).alias(c) for n, c in columns.items()], "said", "answers", "opened_by", "depth"
    )
