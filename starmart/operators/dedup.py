"""Keep one row per group, deterministically.

``row_number() = 1`` over a window is planned by Spark as a partial top-1 per group
before the shuffle (``WindowGroupLimit``), so a hot key -- even the NULL key, which
forms one group -- sends at most one row per map partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tie_breakers(df: DataFrame, skip: Sequence[str] = ()) -> list[Column]:
    """All columns except ``skip``, in schema order, ascending with NULL last."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in set(skip)]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               tie_break: bool = True) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form one group): the first by ``order``.

    Remaining ties are broken by every non-key column in schema order, ascending, NULL
    last, so the kept row does not depend on input order or partitioning.
    """
    full = list(order) + (tie_breakers(df, keys) if tie_break else [])
    w = Window.partitionBy(*keys).orderBy(*full)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL; empty or blank text is kept."""
    return df.dropna(how="any", subset=list(cols))
