"""Shards in the order of a Hilbert curve over several metadata columns.

Each column is quantised at its own quantiles. The curve visits all cells so that cells near
each other hold like values in every column; runs of equal row count cut from that order
give files whose value ranges are narrow in each column, so filters skip most of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_layers.llm.common import rank_rows, read_table, stored

BITS = 5


def curve_places(bits: int, dimensions: int) -> np.ndarray:
    """For every cell, numbered with the first dimension highest, its place on the Hilbert curve.

    The coordinates are turned into the transposed index by undoing the curve's rotations
    from the highest bit down, and Gray-decoding the result.
    """
    cells = np.arange(1 << bits * dimensions)
    x = [cells >> bits * (dimensions - 1 - i) & (1 << bits) - 1 for i in range(dimensions)]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(dimensions):
            flip = (x[i] >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, dimensions):
        x[i] = x[i] ^ x[i - 1]
    carry = np.zeros_like(cells)
    for bit in range(bits - 1, 0, -1):
        carry = np.where(x[-1] >> bit & 1, carry ^ ((1 << bit) - 1), carry)
    place = np.zeros_like(cells)
    for bit in range(bits - 1, -1, -1):
        for i in range(dimensions):
            place = place << 1 | (x[i] ^ carry) >> bit & 1
    return place


def text_cuts(rows: DataFrame, column: str) -> list[str]:
    """Up to 31 values that cut the rows into even parts in the order of a text column.

    Whole strings are compared. The distinct values are put in order by range and their row counts
    summed up, so there may be any number of them.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    ranged = stored(counts.repartitionByRange(column).withColumn("part", F.spark_partition_id()), "text-counts")
    parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(parts), F.lit(0)).alias("start"), F.sum("n").over(Window.partitionBy()).alias("all"))
    upto = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy(column))
    placed = ranged.join(F.broadcast(starts), "part").select(column, F.ceil(upto * (1 << BITS) / F.col("all")).alias("at"))
    return sorted(row[1] for row in placed.groupBy("at").agg(F.max(column)).collect())[:-1]


def level(value: Column, cuts: list) -> Column:
    """How many of the cuts lie below a value; none for null."""
    below = [(value > cut).cast("int") for cut in sorted(set(cuts))]
    return F.coalesce(sum(below, F.lit(0)), F.lit(0))


def assign_shards(rows: DataFrame, dimensions: list[Column], order: list[Column], shards: int = 8) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0) to every row.

    ``dimensions`` are numbers or texts; null counts as the lowest value. Shards hold runs of the curve
    and differ by one row at most. Rows of one cell follow ``order``, however many there are; rows
    equal in it may swap places. ``rows`` is read several times, so pass a stored table. Input
    columns named ``shard`` or ``slot`` are replaced.
    """
    names = [f"dimension_{i}" for i in range(len(dimensions))]
    inner = rows.drop("shard", "slot").withColumns(dict(zip(names, dimensions)))
    texts = {name for name in names if inner.schema[name].dataType.simpleString() == "string"}
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    quantiles = inner.agg(F.count(F.lit(1)).alias("total"), *(
        F.percentile_approx(name, steps, 10_000).alias(name) for name in names if name not in texts)).first()
    total, cell = quantiles["total"], F.lit(0)
    for name in names:
        cuts = text_cuts(inner, name) if name in texts else quantiles[name] or []
        cell = cell * (1 << BITS) + level(F.col(name), cuts)
    places = curve_places(BITS, len(names))  # one entry for each possible cell
    curve = rows.sparkSession.createDataFrame(list(enumerate(places.tolist())), "cell int, curve int")
    on_curve = inner.withColumn("cell", cell).join(F.broadcast(curve), "cell")
    shard = F.floor(F.col("rank") * shards / F.lit(max(1, total)))
    return (rank_rows(on_curve, ["curve", *order], "curve-order").withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("rank") - F.ceil(F.col("shard") * F.lit(total) / shards))
            .select(*(c for c in rows.columns if c not in ("shard", "slot")), "shard", "slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write assigned rows in slot order, one folder a shard."""
    (assigned.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of all documents, ordered by source, language and length.

    Only sizes and checksums of the texts are kept for the ordering. Row counts are at most
    one apart (``law``); shards are not meant to grow, so ``grown_shard`` is null.
    """
    docs = read_table(spark, source_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    slim = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.col("source").cast("string"), F.col("lang").cast("string")), "document-sizes")
    assigned = assign_shards(slim, [F.col("source"), F.col("lang"), F.col("size")],
                             [F.col("text_crc32"), F.col("size"), F.col("doc_id")])
    return assigned.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))
