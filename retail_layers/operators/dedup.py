"""Latest and first version per key.

Picking a row per key is a ``max``/``min`` over a struct whose first field is the
ordering column: an ordinary aggregate, so Spark combines map-side before the
shuffle and a key with many copies never gathers them in one task. Struct order
compares fields left to right with nulls lowest, and text by code point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_layers.operators.cleaning import drop_null_keys


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool = True,
                 drop_null: bool = True) -> DataFrame:
    """One row per key: the greatest (``latest``) or least row by ``order`` and then by
    every remaining column, so ties are broken deterministically.

    Output columns are those of ``df`` in their original order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    chosen = F.struct(*[F.col(c) for c in list(order) + rest])
    agg = F.max(chosen) if latest else F.min(chosen)
    src = drop_null_keys(df, keys) if drop_null else df
    picked = src.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_pick.{c}").alias(c) for c in df.columns])
