"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task; beyond it the join shuffles both sides.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast only after checking its row count.

    Use it for dimensions whose size is bounded by a catalog (models, dates), not by
    the event volume. A dimension over the limit is returned unmarked and joins by a
    shuffle instead.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def lookup_key(
    facts: DataFrame,
    dim: DataFrame,
    on: list[tuple[str, str]],
    key: str,
    how: str = "left",
) -> DataFrame:
    """Add ``dim[key]`` to ``facts`` where ``facts[a] == dim[b]`` for every (a, b) in ``on``.

    Equality is exact and NULL matches nothing. ``dim`` must be unique on its join
    columns, so the join never multiplies fact rows.
    """
    renamed = dim.select(F.col(key).alias(f"__dim_{key}"),
                         *[F.col(b).alias(f"__dim_on_{i}") for i, (_, b) in enumerate(on)])
    cond = None
    for i, (a, _) in enumerate(on):
        part = facts[a] == renamed[f"__dim_on_{i}"]
        cond = part if cond is None else cond & part
    joined = facts.join(renamed, cond, how)
    return joined.drop(*[f"__dim_on_{i}" for i in range(len(on))]).withColumnRenamed(f"__dim_{key}", key)
