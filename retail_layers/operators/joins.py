"""Join operators.

All joins are equi-joins on shared column names. Rows of the preserved side whose key
is null can never match, so ``left_join`` routes them around the join instead of
shuffling them: otherwise every null key hashes to the same reducer, and a table where
a third of the keys are null would put a third of its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_layers.operators.cleaning import drop_null_keys


def _keys(on) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _any_null(keys: Sequence[str]):
    cond = None
    for key in keys:
        c = F.col(key).isNull()
        cond = c if cond is None else cond | c
    return cond


def with_null_columns(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows shaped like a left join's output where nothing matched."""
    right_only = [f for f in right.schema.fields if f.name not in keys]
    return left.select(
        *[F.col(k) for k in keys],
        *[F.col(c) for c in left.columns if c not in keys],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in right_only],
    )


def left_join(left: DataFrame, right: DataFrame, on, partitions: int | None = None,
              left_keys_complete: bool = False) -> DataFrame:
    """``left LEFT JOIN right USING (on)`` with null-keyed left rows kept out of the shuffle.

    The output columns are the keys, then the other left columns, then the other right
    columns, as in Spark's own ``join(..., how="left")``. ``partitions`` optionally
    hash-partitions both sides on the keys first. Pass ``left_keys_complete=True`` when
    the caller has already removed left rows with a null key.
    """
    keys = _keys(on)
    right = drop_null_keys(right, keys)
    keyed = left if left_keys_complete else drop_null_keys(left, keys)
    if partitions:
        keyed = keyed.repartition(partitions, *keys)
        right = right.repartition(partitions, *keys)
    joined = keyed.join(right, keys, "left")
    if left_keys_complete:
        return joined
    return joined.unionByName(with_null_columns(left.filter(_any_null(keys)), right, keys))


SUBSET_COPARTITION_KEY = "spark.sql.requireAllClusterKeysForCoPartition"


def cluster_on(df: DataFrame, keys) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` when the session lets a join reuse a partitioning
    on a subset of its keys; otherwise return it unchanged.

    Partitioning both sides of a join on (branch, receipt) by the receipt alone lets the
    next join on the receipt reuse that shuffle instead of shuffling the joined rows
    again. Spark only accepts that when ``spark.sql.requireAllClusterKeysForCoPartition``
    is false (``build_session`` sets it); with the default the extra repartition would
    add a shuffle, so it is skipped.
    """
    if df.sparkSession.conf.get(SUBSET_COPARTITION_KEY, "true").lower() == "false":
        return df.repartition(*_keys(keys))
    return df


#: Into about how many equal parts the output of a join is thought to be cut when busy keys are split.
PARTS = 1000


def key_splits(tables: Sequence[DataFrame], on, parts: int = PARTS, first_side: int = 0) -> DataFrame:
    """The busy keys of ``tables[0] LEFT JOIN tables[1] ...``, and how to split each.

    A key is busy when it makes more than ``1 / parts`` of all joined rows (matches
    multiply), so fewer than ``parts`` keys can qualify. They are found by one job that counts
    the rows of each key (combined map-side), and come back as a small local table that every
    side of the join can read. Returns the key, ``_side`` (the table with most rows of it, to
    be split; counted from ``first_side``) and ``_splits`` (into how many cells).
    """
    keys = _keys(on)
    if len(tables) == 1:
        return _busy_keys(tables[0], keys, parts, first_side)
    names = [f"_n{i}" for i in range(len(tables))]
    marked = [drop_null_keys(t.select(*keys), keys).select(
        *keys, *[F.lit(int(i == j)).alias(name) for j, name in enumerate(names)]) for i, t in enumerate(tables)]
    counts = reduce(DataFrame.union, marked).groupBy(*keys).agg(*[F.sum(n).alias(n) for n in names])
    made = F.col("_n0").cast("double")
    for name in names[1:]:
        made = made * F.greatest(F.col(name), F.lit(1))
    counts = counts.filter(F.col("_n0") > 0).withColumn("_made", made)
    share = F.col("_made") * parts / counts.agg(F.sum("_made")).scalar()
    most = F.array_max(F.array(*names))
    busy = counts.withColumn("_share", share).filter(F.col("_share") > 1).select(
        *keys, (F.array_position(F.array(*names), most) - 1 + first_side).cast("int").alias("_side"),
        F.least(F.ceil("_share"), most).cast("int").alias("_splits"))
    return busy.sparkSession.createDataFrame(busy.collect(), busy.schema)


def _busy_keys(table: DataFrame, keys: Sequence[str], parts: int, side: int) -> DataFrame:
    """``key_splits`` of a single table. Rows are first counted by a hash of the key with a few
    thousand values; only where a value stands out are the keys themselves counted."""
    keyed = drop_null_keys(table.select(*keys), keys)
    slot = F.pmod(F.xxhash64(*keys), F.lit(4 * parts))
    sizes = {row.slot: row["count"] for row in keyed.groupBy(slot.alias("slot")).count().collect()}
    least = sum(sizes.values()) / parts
    crowded = [value for value, size in sizes.items() if size > least]
    busy = keyed.filter(slot.isin(crowded)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > least)
    busy = busy.select(*keys, F.lit(side).alias("_side"), F.ceil(F.col("_n") / F.lit(least or 1)).cast("int").alias("_splits"))
    return table.sparkSession.createDataFrame(busy.collect() if crowded else [], busy.schema)


def _in_cells(table: DataFrame, side: int, keys: Sequence[str], splits: DataFrame) -> DataFrame:
    """``table`` with the ``_cell`` of each row: one of its key's cells on the side that is
    split, every cell on the others. Rows with a null key match nothing and are spread."""
    splits_of_key = F.coalesce("_splits", F.when(_any_null(keys), PARTS).otherwise(1))
    # equal rows of different input partitions part ways, and a retried task deals alike
    own = F.pmod(F.xxhash64("_part", *table.columns), splits_of_key).cast("int")
    cells = F.when(F.coalesce("_side", F.lit(side)) == side, F.array(own)).otherwise(
        F.sequence(F.lit(0), splits_of_key - 1))
    return (table.withColumn("_part", F.spark_partition_id()).join(F.broadcast(splits), list(keys), "left")
            .withColumn("_cell", F.explode(cells)).drop("_part", "_splits"))


def enrich(base: DataFrame, others: Sequence[DataFrame], on, splits: DataFrame | None = None) -> DataFrame:
    """Left-join a base table to several others on the same key, in order; matches multiply.

    Busy keys (a placeholder id shared by all tables) are split over many tasks: the
    table with most rows of such a key deals them to cells, the others are copied to each
    cell, and all tables join once on key and cell. Adaptive execution cannot do this in a
    chain of joins that share a partitioning, or against a side that is an aggregate. Where no
    key is busy the tables are joined as they are.

    ``splits`` comes from ``key_splits`` over the same tables unless given. Where the
    others have one row a key, ``key_splits([base], on)`` is enough, or that of a
    smaller table in which the same keys are busy.
    """
    keys = _keys(on)
    if splits is None:
        splits = key_splits([base, *others], keys)
    if splits.isEmpty():
        out = drop_null_keys(base, keys)
        for other in others:
            out = out.join(drop_null_keys(other, keys), keys, "left")
        return out.unionByName(base.filter(_any_null(keys)), allowMissingColumns=True)
    # a base clustered on the key alone would keep a busy key together
    out = _in_cells(base, 0, keys, splits).repartition(*keys, "_cell")
    for side, other in enumerate(others, 1):
        right = _in_cells(drop_null_keys(other, keys), side, keys, splits).drop("_side").withColumn("_found", F.lit(True))
        out = out.join(right, [*keys, "_cell"], "left")
        # a base row copied to the cells of a split table has its matches in some of them only
        astray = F.col("_found").isNull() & (F.coalesce("_side", F.lit(0)) == side)
        out = out.filter(~astray).drop("_found")
    return out.drop("_cell", "_side")


def orphans(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key matches no row of ``other`` (null keys match nothing).

    Both sides are shuffled as they are, so adaptive execution can split a placeholder
    id; it could not against keys already made distinct.
    """
    keys = _keys(on)
    return df.join(drop_null_keys(other.select(*keys), keys), keys, "left_anti")


def key_counts(df: DataFrame, on, name: str = "n_rows") -> DataFrame:
    """Rows per non-null key, aggregated map-side before the shuffle."""
    keys = _keys(on)
    return drop_null_keys(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def complete_matches(tables: Sequence[DataFrame], on) -> DataFrame:
    """Size of the inner join of several tables on one key, without building it.

    Returns one row: ``n_rows``, the number of rows the chained inner join would have
    (matches multiply), and ``n_customers``, the number of keys present in every table.
    Each table is first reduced to a count per key, so a hot key costs one row, not
    the product of its repeats.
    """
    keys = _keys(on)
    counted = [key_counts(t, keys, f"_n{i}") for i, t in enumerate(tables)]
    joined = counted[0]
    for other in counted[1:]:
        joined = joined.join(other, keys, "inner")
    product = None
    for i in range(len(tables)):
        term = F.col(f"_n{i}").cast("decimal(38,0)")
        product = term if product is None else product * term
    return joined.agg(
        F.coalesce(F.sum(product), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_customers"),
    )
