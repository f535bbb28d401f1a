"""Keep the first or the last row per key in source order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, key: str | Sequence[str], order: str,
                  keep: str = "first", columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the lowest (``keep='first'``) or
    highest (``keep='last'``) ``order`` value.

    Implemented as ``min_by``/``max_by`` over a struct of the wanted columns, an
    aggregate with a map-side partial step, so a key holding a large share of
    the rows is reduced on every mapper before the shuffle instead of landing
    whole in one task (which a ``row_number`` window would do).  ``order`` must
    be unique per key for the result to be deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    picker = F.min_by if keep == "first" else F.max_by
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    packed = F.struct(*[F.col(c) for c in columns])
    return (df.groupBy(*keys)
              .agg(picker(packed, F.col(order)).alias("_kept"))
              .select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in columns]))
