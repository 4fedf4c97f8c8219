"""Data-quality reports. Each returns a small DataFrame computed in one pass per table
(a single aggregation, partially aggregated before any shuffle), so reports can be
stored and compared instead of printed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_layers.functions.columns import (
    HEX_ID_LINE_PATTERN, first_ascii_letter, first_digit, is_hex_id,
)


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def null_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Type and null count of every column, in one aggregation.

    Columns: ``[table_name,] column_name, data_type, n_rows, n_null``. Empty strings
    and NaN are values, not nulls. An empty table gives 0 nulls.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_n_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_null_{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_null_{i}").alias("n_null"),
            F.lit(i).alias("position"),
        )
        for i, f in enumerate(fields)
    ]
    out = counts.select(F.col("_n_rows").alias("n_rows"), F.explode(F.array(*entries)).alias("e"))
    cols = [F.col("e.column_name"), F.col("e.data_type"), F.col("n_rows"), F.col("e.n_null")]
    if table_name is not None:
        cols = [F.lit(table_name).alias("table_name")] + cols
    return out.select(*cols)


def null_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``null_profile`` of several named tables, stacked."""
    parts = [null_profile(df, name) for name, df in tables.items()]
    return _stack(parts)


def duplicate_check(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Total rows against distinct whole rows; removes nothing.

    Columns: ``[table_name,] n_rows, n_distinct, has_duplicates``. Nulls in the same
    column are equal. One shuffle: rows are grouped (map-side first) and the group
    sizes summed.
    """
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    out = grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).withColumn("has_duplicates", F.col("n_rows") > F.col("n_distinct"))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def distinct_count(df: DataFrame, column: str, name: str = "n_distinct") -> DataFrame:
    """Exact number of distinct values of a column, null counted as one value."""
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias(name))


def length_histogram(df: DataFrame, column: str) -> DataFrame:
    """Rows per value length in characters; null values form their own group."""
    return (df.groupBy(F.length(F.col(column).cast("string")).cast("int").alias("value_length"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def pattern_violations(df: DataFrame, column: str, check: Column | None = None) -> DataFrame:
    """Non-null values failing a check (by default 20 hex digits, then at most one line terminator).
    Null is no violation."""
    ok = is_hex_id(column, HEX_ID_LINE_PATTERN) if check is None else check
    return df.agg(F.count_if(F.col(column).isNotNull() & ~ok).alias("n_violations"))


def character_probe(df: DataFrame, column: str) -> DataFrame:
    """Each value with its first ASCII letter and first digit ('' if none)."""
    return df.select(
        F.col(column).alias("value"),
        first_ascii_letter(column).alias("first_letter"),
        first_digit(column).alias("first_digit"),
    )


def id_audit(df: DataFrame, column: str) -> DataFrame:
    """Rows, null ids, distinct ids (null as one), malformed ids, ids without a letter
    and ids without a digit, in one aggregation over the distinct ids and their counts.

    Grouping by id first runs each check once per distinct id and collapses a hot id
    map-side, so a single over-used id never lands whole in one task.
    """
    per_id = df.groupBy(F.col(column).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    nonnull = F.col("_id").isNotNull()

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

    return per_id.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        weighted(~nonnull).alias("n_null_id"),
        F.count(F.lit(1)).alias("n_distinct_id"),
        weighted(nonnull & ~is_hex_id("_id")).alias("n_violations"),
        weighted(nonnull & (first_ascii_letter("_id") == "")).alias("n_no_letter"),
        weighted(nonnull & (first_digit("_id") == "")).alias("n_no_digit"),
    )


def preview(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows; in a fixed order (ascending, nulls first) when ``order_by`` is given.

    With an order Spark plans a top-k (each partition keeps its own first ``n``), so
    the full table is never sorted.
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def _stack(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stack(parts: Sequence[DataFrame]) -> DataFrame:
    """Union several reports with the same columns."""
    return _stack(list(parts))
