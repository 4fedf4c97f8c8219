"""Projection, filter and null-handling operators.

Each returns one lazy projection or filter, so Catalyst merges them with the scan:
projections prune the Parquet read and null filters are pushed into it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from retail_layers.functions.columns import NOT_INFORMED


def conform(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep, order and rename columns: ``{source_name: output_name}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_null_keys(df: DataFrame, keys) -> DataFrame:
    """Drop rows where any key is null (NaN is not null and is kept)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cond = None
    for key in keys:
        c = F.col(key).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def rows_with_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null, such as sales without a customer."""
    return df.filter(F.col(column).isNull())


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill named columns with their defaults, keeping each column's type.

    A default that cannot take the column's type (text on a number) leaves the null
    in place, in ANSI and non-ANSI mode alike.
    """
    types = dict(df.dtypes)
    out = []
    for name in df.columns:
        if name in defaults:
            default = F.lit(defaults[name]).try_cast(types[name])
            out.append(F.coalesce(F.col(name), default).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def _filled(field, label: str) -> Column:
    if isinstance(field.dataType, BooleanType):
        return F.coalesce(F.col(field.name), F.lit(False)).alias(field.name)
    return F.coalesce(F.col(field.name).cast("string"), F.lit(label)).alias(field.name)


def fill_nulls_by_type(df: DataFrame, label: str = NOT_INFORMED, columns=None) -> DataFrame:
    """Fill every (or every named) column: flags with false, all else with ``label``.

    Non-flag columns become text (dates as ``yyyy-MM-dd``, numbers as decimal text)
    before the fill, so the result is the same whether ANSI mode is on or off.
    """
    names = set(df.columns if columns is None else columns)
    return df.select(*[_filled(f, label) if f.name in names else F.col(f.name) for f in df.schema.fields])
