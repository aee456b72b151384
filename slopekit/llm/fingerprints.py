"""Document fingerprints that keep every shingle hash below a threshold.

Keeping a fixed fraction of all hashes, rather than a fixed number, makes
fingerprints of very unequal documents comparable: the union of two is the
fingerprint of both texts together, and the share of a short document's hashes
that a long one has estimates how much of it the long one contains. The
threshold is the same for every text. A text with no hash below it keeps its
smallest one, which tells it from other such texts.

Everything here is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopekit.llm.tables import groups_for

SHINGLE = 5
#: One in this many hashes is kept. The error of a similarity is about
#: ``sqrt(FRACTION * s * (1 - s) / n)`` for n shingles in the two texts together.
FRACTION = 4
_LOWEST = -(1 << 63)
THRESHOLD = _LOWEST + (1 << 64) // FRACTION
RANGE_BYTES = 8 << 20


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add a fingerprint, the sorted array of the distinct shingle hashes it keeps.

    Words lie between ASCII white space; fewer than five make one shingle, and
    a text without words, or a null text, has no hashes.
    """
    words, hashes, kept = f"{name}_words", f"{name}_hashes", f"{name}_kept"
    split = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")

    def shingle(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *[F.get(words, i + k) for k in range(1, SHINGLE)])

    size = F.size(words)
    every = F.when(size >= SHINGLE, F.slice(F.transform(words, shingle), 1, F.greatest(size - SHINGLE + 1, F.lit(0)))).when(
        size > 0, F.array(F.xxhash64(F.array_join(words, " ")))
    ).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn(words, split).withColumn(hashes, every).drop(words)
    df = df.withColumn(kept, F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < THRESHOLD))))
    sketch = F.when(F.size(kept) > 0, F.col(kept)).otherwise(F.array_compact(F.array(F.array_min(hashes))))
    return df.withColumn(name, sketch).drop(hashes, kept)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' texts; 1 if neither has a hash."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return F.when(union == 0, F.lit(1.0)).otherwise(shared / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has.

    It is 1 if the first text has no shingles, and null, for unknown, if it has
    some but none below the threshold.
    """
    share = F.size(F.array_intersect(a, b)) / F.size(a)
    return F.when(F.size(a) == 0, F.lit(1.0)).when(F.get(a, F.lit(0)) < THRESHOLD, share)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of all shingles of both texts."""
    both = F.array_sort(F.array_union(a, b))
    below = F.filter(both, lambda h: h < THRESHOLD)
    return F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1))


def fingerprint_text(sketch: Column) -> Column:
    """A fingerprint as text: ``FRACTION``, a colon, and its hashes, 16 hexadecimal digits each."""
    digits = F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0")))
    return F.concat(F.lit(f"{FRACTION}:"), F.array_join(digits, ""))


def with_next(df: DataFrame, key: str, text: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add columns of the next row by ``key``, the first row's to the last row.

    Rows are dealt to ranges of about equal size between quantiles of the key;
    each range also gets a copy of the next range's first row. No range grows
    with the table, only their number does. Rows with equal keys are ordered by
    ``text``; null keys come first.
    """
    ranges = groups_for(df, text, RANGE_BYTES)
    place = F.coalesce(F.col(key).cast("long"), F.lit(_LOWEST))
    marks = sorted({int(q) for q in df.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.1 / ranges)}) if ranges > 1 else []
    steps = [1 << i for i in reversed(range(len(marks).bit_length()))]
    found = F.lit(0)
    if marks:  # a binary search for the number of marks at or below the key
        bounds = F.lit(marks)
        found = F.aggregate(
            F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col("_place"), at + step).otherwise(at)
        )
    dealt = df.withColumn("_place", place).withColumn("_range", found)
    firsts = sorted((r["_range"], r["first"]) for r in dealt.groupBy("_range").agg(F.min("_place").alias("first")).collect())
    if not firsts:
        return df.select("*", *[F.col(c).alias(prefix + c) for c in columns])
    before = {r: firsts[i - 1][0] for i, (r, _) in enumerate(firsts)}
    size = firsts[-1][0] + 1
    first_of = F.lit([dict(firsts).get(r, _LOWEST) for r in range(size)])
    range_before = F.lit([before.get(r, 0) for r in range(size)])
    home = F.struct(F.col("_range").alias("at"), F.lit(0).alias("guest"))
    visit = F.when(
        F.col("_place") == F.get(first_of, F.col("_range")), F.struct(F.get(range_before, F.col("_range")).alias("at"), F.lit(1).alias("guest"))
    )
    dealt = dealt.withColumn("_to", F.explode(F.array_compact(F.array(home, visit))))
    order = Window.partitionBy("_to.at").orderBy("_to.guest", "_place", text)
    following = dealt.select("*", *[F.lead(c).over(order).alias(prefix + c) for c in columns])
    return following.where("_to.guest = 0").drop("_place", "_range", "_to")
