"""Seeded hash splits that do not depend on row order or partitioning.

A row's bucket is the first 8 hex digits of ``md5('<seed>:<k1>:<k2>...')``
read as an unsigned integer over 2^32, so it lies in [0, 1). Rows whose keys
are equal always get the same bucket, whichever task sees them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash_bucket(*keys: Column | str, seed: int = 42) -> Column:
    """Bucket in [0, 1) from the md5 of the seed and the keys, ':'-joined.

    Keys are rendered as text (integers in decimal). A null key makes the
    bucket null, so such a row is never a test row.
    """
    parts: list[Column] = [F.lit(f"{seed}")]
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        parts += [F.lit(":"), c.cast("string")]
    text = F.concat(*parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def is_test(bucket: Column, fraction: float = 0.1) -> Column:
    """Test-side flag for a bucket; null buckets fall on the training side."""
    return F.coalesce(bucket < F.lit(fraction), F.lit(False))


def fold_of(bucket: Column, folds: int = 10) -> Column:
    """Fold index 0..folds-1 of a bucket, for k-fold cross-validation."""
    return F.floor(bucket * F.lit(folds)).cast("int")
