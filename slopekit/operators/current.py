"""Latest-delivery selection: the current version of each business key.

``latest_by_key`` keeps, for every key, the row with the greatest ordering
tuple (for example ``updated_at`` then ``record_id``). It is a ``max_by``
aggregate, so Spark combines map-side before the shuffle: a key delivered
millions of times still reaches the reducer as one partial row per task, and
the result does not depend on arrival order. Applying it again to its own
output, or to the union of old output and re-sent deliveries, changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is greatest."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def current_points(risk_points: DataFrame) -> DataFrame:
    """Current delivery per point_id: greatest updated_at, then record_id."""
    return latest_by_key(risk_points, "point_id", ["updated_at", "record_id"])


def current_observations(risk_observations: DataFrame) -> DataFrame:
    """Current delivery per obs_id: greatest ingested_at, then record_id."""
    return latest_by_key(risk_observations, "obs_id", ["ingested_at", "record_id"])


def merge_latest(target: DataFrame | None, deliveries: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Upsert ``deliveries`` into ``target``: the newer version of a key wins.

    A delivery older than the row already held leaves it unchanged, so the
    merge is order independent and idempotent.
    """
    cols = deliveries.columns
    combined = deliveries if target is None else target.select(*cols).unionByName(deliveries.select(*cols))
    return latest_by_key(combined, key, order)
