"""Keep one row per key.

``latest_per_key`` is the ``row_number() = 1`` shape. Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so every map task sends at most one row per
key: a hot key (or the NULL-key group) costs no more than a cold one after the
exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(spec: str | Column) -> Column:
    if isinstance(spec, Column):
        return spec
    return F.col(spec).desc_nulls_last()


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Keep, per key, the row ranked first by ``order_by`` (descending, NULLs last).

    NULL keys form one group. ``tie_break`` columns (ascending, NULLs first) make
    the choice among rows that tie on ``order_by`` repeatable; without them any one
    of the tied rows is kept.
    """
    ordering = [_order(o) for o in order_by] + [F.col(c).asc_nulls_first() for c in tie_break]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*ordering)
    rn = "__strata_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
