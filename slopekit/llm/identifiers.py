"""Personal identifiers, by their form and by the words that announce them.

E-mail addresses, IP addresses, payment card and phone numbers are recognised
by their form. The words before them make patterns; patterns and the values
that follow them form a graph in which a pattern is trusted as far as its
values are known identifiers, and a value as far as its patterns are trusted.
Patterns that end up trusted also mark identifiers of other forms, and these
in turn make the other words that announce them trusted.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopekit.llm.tables import settled

KINDS = ("email", "ip", "card", "phone")
#: A pattern needs this trust and this many different known values to mark others.
TRUSTED = 0.8
SUPPORT = 10
ROUNDS = 3
CONTEXT_CHARS = 60

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never ends inside a run of digits, so one never has to start inside one.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Any other run that could identify someone: six characters or more, at least three of them digits.
_OTHER = re.compile(r"[^\s,;:=\"'<>()]{6,64}")
# Groups of digits as people write numbers, in brackets or joined by up to three signs.
_NUMBER = re.compile(r"(?<![^\W_])[(+]{0,2}[0-9]+(?:[\x20\xa0().-]{1,3}[0-9]+)+(?![^\W_])")
# An address with its signs spelt out, from the at sign on.
_AT = re.compile(r"\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?|\s(?:at|@)\s", re.IGNORECASE)
_SPELT_DOMAIN = re.compile(r"[a-z0-9-]+(?:(?:\.|\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|\sdot\s)[a-z0-9-]+)+", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+|[=:#]")
#: Kinds of values without a known form: any, and spelt-out addresses, which can only be e-mail.
ANY, SPELT = -1, -2

_SPAN = "struct<kind:int,start:int,end:int,value:string,context:string>"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def form_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end (exclusive, in code points) of all identifiers known by form."""
    spans = [(0, a, b) for a, b in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def _spelt_addresses(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in _AT.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _SPELT_DOMAIN.match(text, m.end()) if done <= start < m.start() else None
        if domain:
            yield start, domain.end()
            done = domain.end()


def _free(spans: Iterable[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans, in order, that overlap none of those taken."""
    at, free = 0, []
    for start, end in spans:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            free.append((start, end))
    return free


def other_spans(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Kind, start and end of what could be an identifier without a known form, outside the places taken."""
    spelt = _free(_spelt_addresses(text), sorted(taken))
    found = [(SPELT, a, b) for a, b in spelt]
    if _DIGIT.search(text):
        taken = sorted([*taken, *spelt])
        # With more digits than any number has, the groups are numbers of their own.
        numbers = _free((m.span() for m in _NUMBER.finditer(text) if 6 <= len(_DIGIT.findall(m[0])) <= 19), taken)
        runs = (m.span() for m in _OTHER.finditer(text) if len(_DIGIT.findall(m[0])) >= 3)
        found += [(ANY, a, b) for a, b in [*numbers, *_free(runs, sorted([*taken, *numbers]))]]
    return found


def _context(text: str, start: int) -> str | None:
    """The last two words before a place, if there are two in the same line."""
    line = text[max(0, start - CONTEXT_CHARS) : start].rpartition("\n")[2]
    words = _WORD.findall(line.lower())
    return " ".join(words[-2:]) if len(words) >= 2 else None


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("context", pa.string())]))
    for batch in batches:
        rows = []
        for text in batch["text"]:
            text = text.as_py() or ""
            spans = form_spans(text)
            found = [(k, a, b, text[a:b], _context(text, a)) for k, a, b in spans]
            found += [(k, a, b, text[a:b], _context(text, a)) for k, a, b in other_spans(text, [(a, b) for _, a, b in spans])]
            rows.append([dict(zip(("kind", "start", "end", "value", "context"), f, strict=True)) for f in found])
        yield pa.RecordBatch.from_arrays([batch["id"], batch["mark"], pa.array(rows, kind)], names=["id", "mark", "spans"])


def _trusted(edges: DataFrame) -> DataFrame:
    """``context, found``: the contexts whose values are mostly of one known kind."""
    kinds = edges.where("known >= 0").groupBy("context", F.col("known").alias("kind")).agg(F.count("*").alias("support"))
    # Only patterns with enough known values can end up trusted, so only their edges matter.
    edges = edges.join(kinds.where(F.col("support") >= SUPPORT), "context")
    edges = settled(edges.where((F.col("known") != SPELT) | (F.col("kind") == KINDS.index("email"))))
    trust = F.when(F.col("known") == F.col("kind"), 1.0).when(F.col("known") >= 0, 0.0)
    scored = edges.withColumn("trust", F.coalesce(trust, F.lit(0.0)))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("context", "kind").agg((F.sum("trust") / (F.count("*") + 1)).alias("score"))
        values = edges.join(patterns, ["context", "kind"]).groupBy("value", "kind").agg(F.max("score").alias("score"))
        scored = edges.join(values, ["value", "kind"]).withColumn("trust", F.coalesce(trust, "score")).drop("score")
    final = scored.groupBy("context", "kind").agg((F.sum("trust") / (F.count("*") + 1)).alias("score"))
    best = final.where(F.col("score") >= TRUSTED).groupBy("context").agg(F.max(F.struct("score", "kind")).alias("best"))
    return best.select("context", F.col("best.kind").alias("found"))


def _fitting(kind: str) -> Column:
    """Values without a known form that can be of the kind their context was found to announce."""
    return (F.col(kind) == ANY) | ((F.col(kind) == SPELT) & (F.col("found") == KINDS.index("email")))


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """Score the graph of ``context``, ``value`` and ``kind`` (negative for unknown); returns trusted contexts with their kind.

    The values that trusted contexts announce are known from then on and can
    make further contexts trusted, until there are no new ones.
    """
    edges = mentions.where(F.col("context").isNotNull()).groupBy("context", "value").agg(F.max("kind").alias("known"))
    edges = settled(edges)
    patterns = settled(_trusted(edges))
    more = not patterns.isEmpty()
    while more:
        values = edges.join(patterns, "context").where(_fitting("known")).groupBy("value").agg(F.min("found").alias("found"))
        seeds = edges.join(values, "value", "left")
        seeds = seeds.select("context", "value", F.when(F.col("known") < 0, F.coalesce("found", "known")).otherwise(F.col("known")).alias("known"))
        new = settled(_trusted(seeds).join(patterns, "context", "left_anti"))
        more = not new.isEmpty()
        patterns = settled(patterns.unionByName(new)) if more else patterns
    return patterns


def find_identifiers(df: DataFrame, text: str, key: str) -> DataFrame:
    """All personal identifiers of every whole text.

    Returns a row for each row of ``df``: ``key``, ``text_hash`` (the text's
    xxhash64), and the arrays ``by_form`` and ``by_context`` of structs
    ``kind, start, end``; kinds count through e-mail, IP, card and phone, and
    places count code points, the end exclusive. A null text counts as empty.
    """
    source = df.select(F.col(key).alias("id"), F.xxhash64(text).alias("mark"), F.col(text).alias("text"))
    kind = df.schema[key].dataType.simpleString()
    read = source.mapInArrow(_spans, f"id {kind}, mark bigint, spans array<{_SPAN}>")
    read = settled(read.withColumn("row", F.monotonically_increasing_id()))
    mentions = read.select("row", F.explode("spans").alias("s")).select("row", "s.*")
    other = mentions.where("kind < 0").join(trusted_patterns(mentions), "context").where(_fitting("kind"))
    place = F.struct(F.col("found").alias("kind"), "start", "end")
    other = other.groupBy("row").agg(F.array_sort(F.collect_list(place)).alias("by_context"))
    by_form = F.transform(
        F.filter("spans", lambda s: s["kind"] >= 0),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return read.join(other, "row", "left").select(
        F.col("id").alias(key),
        F.col("mark").alias("text_hash"),
        F.array_sort(by_form).alias("by_form"),
        F.coalesce("by_context", F.array().cast("array<struct<kind:int,start:int,end:int>>")).alias("by_context"),
    )


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            parts, at = [], 0
            for span in sorted(spans or (), key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= at:
                    parts += [text[at : span["start"]], f"<{KINDS[span['kind']]}>"]
                at = max(at, span["end"])
            texts.append("".join([*parts, text[at:]]) if parts else text)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], names=batch.schema.names[:-1])


def mask_identifiers(df: DataFrame, text: str, key: str) -> DataFrame:
    """The same rows and columns with every identifier in the text replaced by its kind, such as ``<email>``.

    Where identifiers overlap, the first one names the whole stretch.
    """
    found = find_identifiers(df, text, key).select(
        F.col(key).alias("id"), F.col("text_hash").alias("mark"), F.concat("by_form", "by_context").alias("spans")
    )
    found = found.where(F.size("spans") > 0).dropDuplicates(["id", "mark"])
    others = [c for c in df.columns if c != text]
    rows = df.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(others)], F.col(text).alias("text"))
    own = f"c{others.index(key)}"
    joined = rows.join(found, (F.col(own) == F.col("id")) & (F.xxhash64("text") == F.col("mark")), "left")
    kept = joined.select(*[f"c{i}" for i in range(len(others))], "text", "spans")
    fields = [f"c{i} {df.schema[c].dataType.simpleString()}" for i, c in enumerate(others)]
    masked = kept.mapInArrow(_masked, ", ".join([*fields, "text string"]))
    return masked.select(*[F.col("text" if c == text else f"c{others.index(c)}").alias(c) for c in df.columns])
