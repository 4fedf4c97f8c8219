"""Ordered neighbours within a key without gathering the key in one task.

``lag``/``lead`` over a window partitioned by a key sends all of that key's rows to
one task; a key holding a large share of the data (a placeholder id, a shared card)
then stalls the job. Here the order is split into buckets (for example the hour of a
timestamp that leads the order): the neighbour is found inside each (key, bucket)
window, and only the rows at a bucket's edge take it from the adjacent non-empty
bucket, found by a window over one row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                     bucket: Column, previous: bool = True, name: str = "_neighbour") -> DataFrame:
    """Add ``name``: a struct of ``values`` from the previous (or next) row of the same key
    in ``order`` (ascending, nulls first), or null when there is none.

    ``bucket`` must not decrease along ``order`` (such as a truncation of its first
    column). Rows equal in ``order`` are ordered arbitrarily among themselves.
    """
    keys, order = list(keys), list(order)
    vals = F.struct(*[F.col(v) for v in values])
    ordered = [F.col(c).asc_nulls_first() for c in order]
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*ordered)
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    step = F.lag(vals).over(in_bucket) if previous else F.lead(vals).over(in_bucket)
    edge_value = F.last(vals).over(whole_bucket) if previous else F.first(vals).over(whole_bucket)
    local = df.withColumn("_bucket", bucket).select(
        "*", step.alias("_step"), edge_value.alias("_edge"), F.row_number().over(in_bucket).alias("_pos"),
        F.count(F.lit(1)).over(whole_bucket).alias("_size"))
    buckets = Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_first())
    link = keys + ["_bucket"]
    carried = local.filter(F.col("_pos") == 1).select(
        *[F.col(c).alias(f"_c{i}") for i, c in enumerate(link)],
        (F.lag("_edge").over(buckets) if previous else F.lead("_edge").over(buckets)).alias("_carry"))
    on = None
    for i, c in enumerate(link):
        term = F.col(c).eqNullSafe(F.col(f"_c{i}"))
        on = term if on is None else on & term
    at_edge = (F.col("_pos") == 1) if previous else (F.col("_pos") == F.col("_size"))
    joined = local.join(carried, on, "inner")
    return joined.withColumn(name, F.when(at_edge, F.col("_carry")).otherwise(F.col("_step"))).drop(
        "_bucket", "_step", "_edge", "_pos", "_size", "_carry", *[f"_c{i}" for i in range(len(link))])
