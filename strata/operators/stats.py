"""Aggregate helpers with bounded memory per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative rank error of the latency percentiles is 1 / accuracy. 100,000 keeps the
# returned value within n / 100,000 ranks of the exact one (exact for small groups)
# while the sketch per group stays bounded however hot the group is.
PERCENTILE_ACCURACY = 100_000


def percentiles(c: str | Column, fractions: Sequence[float], accuracy: int = PERCENTILE_ACCURACY) -> Column:
    """One sketch per group returning an observed value per fraction (NULLs ignored)."""
    column = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(column, list(fractions), accuracy)


def count_where(predicate: Column) -> Column:
    """Rows where the predicate is true (NULL counts as not true)."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))
