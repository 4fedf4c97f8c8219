"""What the document operations share: reading, storing, Python stages, row numbering."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from retail_layers.session import fresh_dir, ship_package


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of the source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once below the shared checkpoint folder and read them back.

    This cuts the lineage: what follows reads files every executor can reach, so a
    lost executor costs its own tasks and not the work before.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


NULLABLE = {pa.int8(): pd.Int8Dtype(), pa.int16(): pd.Int16Dtype(), pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}


def to_pandas(batch: pa.RecordBatch) -> pd.DataFrame:
    """A batch as pandas rows. Integers beside a null stay integers (pandas would round them to
    floating point)."""
    exact = {name: column.to_pandas(types_mapper=NULLABLE.get) for name, column in zip(batch.schema.names, batch.columns)
             if column.null_count and column.type in NULLABLE}
    return batch.to_pandas().assign(**exact)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts at a time become Python strings."""
    for batch in batches:
        for begin in range(0, len(batch), rows):
            yield batch.slice(begin, rows)


def map_batches(rows: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                schema: str) -> DataFrame:
    """Like ``mapInPandas``, with exact integers and this package available to the Python workers."""
    types = to_arrow_schema(StructType.fromDDL(schema))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in function(map(to_pandas, in_slices(batches))):
            if len(found):
                yield pa.RecordBatch.from_pandas(found, types, preserve_index=False)

    return map_arrow(rows, convert, schema)


def map_arrow(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` with this package available to the Python workers."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


ARROW_TYPES = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def arrow_table(schema: str, *columns) -> pa.Table:
    """Columns as an Arrow table with the types that ``schema`` names; Arrow columns stay as they are."""
    fields = [field.split() for field in schema.split(", ")]
    return pa.table({name: column if isinstance(column, pa.ChunkedArray) else pa.array(column, ARROW_TYPES[kind])
                     for (name, kind), column in zip(fields, columns, strict=True)})


def group_arrow(rows: DataFrame, key: str, function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call ``function`` with the rows of each group as one Arrow table; groups must be bounded."""
    ship_package(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(lambda table: function(table), schema)


def map_groups(rows: DataFrame, beside: DataFrame, keys: list[str],
               function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call ``function`` with the rows of each group and those ``beside`` it, as Arrow tables.

    Each call holds one group of both in memory, so groups must be bounded.
    """
    ship_package(rows.sparkSession)
    beside = beside.toDF(*beside.columns)  # columns of its own, even where both stem from one table
    return rows.groupBy(*keys).cogroup(beside.groupBy(*keys)).applyInArrow(lambda a, b: function(a, b), schema)


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` distinct keys, chosen by a hash so that every run picks the same."""
    return (rows.select(key).where(F.col(key).isNotNull()).distinct()
            .orderBy(F.xxhash64(key), key).limit(size))


def rank_rows(rows: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Store rows with ``rank``: their place, gapless from 0, in the order of all rows.

    Rows are sorted by range, so one value may hold any share of them; only the row counts of
    the partitions are summed up afterwards. Rows equal in all of ``order`` may swap places.
    """
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("row", F.monotonically_increasing_id()), name)
    part = F.shiftright("row", 33)  # the upper bits count partitions
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return (ranged.withColumn("part", part).join(F.broadcast(starts), "part")  # one row a partition
            .withColumn("rank", F.col("start") + F.col("row").bitwiseAND((1 << 33) - 1)).drop("part", "start", "row"))


def number_rows(rows: DataFrame, group: str, order: list[Column], rows_per_task: int = 100_000) -> DataFrame:
    """Add ``place``: a gapless number from 0 within each group, and ``group_size``.

    ``group`` takes a bounded number of values (buckets, curve cells), so the table of
    their sizes is broadcast. A group of any size is cut by a hash of ``order`` into parts
    of about ``rows_per_task`` rows; parts are numbered side by side and offset by the rows
    of the parts before them. Rows equal in all of ``order`` may swap places.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("group_size"))
    cut = rows.join(F.broadcast(sizes), group).withColumn(
        "part", F.pmod(F.xxhash64(*order), F.ceil(F.col("group_size") / rows_per_task)))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "part").agg(F.count(F.lit(1)).alias("part_size"))
              .select(group, "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start")))
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return (cut.withColumn("place", within).join(starts, [group, "part"])
            .withColumn("place", F.col("part_start") + F.col("place") - 1).drop("part", "part_start"))


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], size: int) -> DataFrame:
    """Texts with their labels for fitting a classifier: at most ``size`` documents.

    Rows lacking an id, a text or one of the label ``columns`` are left out. The sampled
    labels are bounded, so they are broadcast and no text is shuffled.
    """
    known = labels.select("doc_id", *columns).dropna()
    chosen = known.join(bounded_sample(known, "doc_id", size), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id").limit(2 * size))
