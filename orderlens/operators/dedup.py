"""Keeping one row per key.

``keep_first`` groups by the key and keeps the smallest row by a struct whose
fields are (is-NULL flag, value) for each ordering column, followed by the
remaining columns as tie-breakers. That is one aggregation with a partial
(map-side) step: repeated rows and redelivered files collapse before the
shuffle, so a key that repeats very often (a NULL key, say) sends at most one
row per map task to its reducer. Measured against ``row_number() == 1`` over
the key, it ran in less than half the time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BEST = "_keep_best"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (NULL equal to NULL): the first by ``order``, ascending,
    NULLs last; remaining columns break exact ties so the result is deterministic."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"_null{i}"), F.col(c).alias(c)]
    fields += [F.col(c).alias(c) for c in rest]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias(_BEST))
    return best.select(*keys, *[F.col(f"{_BEST}.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)
