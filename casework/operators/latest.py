"""Pick one row per key by a total order, as an aggregation.

``max(struct(order..., values...))`` per key is an aggregate with a map-side
partial step, so a key with many rows is reduced on every task before the
shuffle; a ``row_number()`` window would instead sort every row of the key in
one task.  Spark runs it sort-based, since the buffer is a struct; it spills
rather than fails when a task's groups do not fit in memory.  Struct
comparison is field by field with NULL lowest and strings by code point,
which is exactly the tie-breaking the queries state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: list[Column | str], values: list[str], *also: Column) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row greatest by ``order``.

    ``order`` entries may be expressions; they are compared in turn.  Values
    not in ``order`` break remaining ties deterministically.  ``also`` are further aggregates over
    all rows of a key, computed in the same pass.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order_cols)], *[F.col(v).alias(v) for v in values])
    best = df.groupBy(*keys).agg(F.max(packed).alias("w"), *also)
    return best.select(*keys, *[F.col(f"w.{v}").alias(v) for v in values], *best.columns[len(keys) + 1 :])


def descending(c: Column) -> Column:
    """Invert a timestamp so that ``max`` picks the earliest (NULL still lowest)."""
    return -F.unix_micros(c)
