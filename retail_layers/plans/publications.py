"""Following a gold table that is rewritten whole and has no key.

Every publication is a snapshot of its own, so the one before stays readable while the next is
written. Beside it lie the changes: each distinct row that the two hold in different numbers.
A consumer's copy is brought up to date from these alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.operators.dedup import pick_per_key
from retail_layers.plans import sales as sal
from retail_layers.plans.history import RECEIPT_KEY, RECEIPT_ORDER, commit_snapshot, read_snapshot
from retail_layers.sources.tables import RECEIPTS, read_source

COPIES_AT_ONCE = 10_000
#: What the gold lines of one receipt have in common.
RECEIPT = ("branch_id", "receipt_id", "customer_id")


def current_sales_gold(receipts: DataFrame, items: DataFrame, links: DataFrame, orders: DataFrame) -> DataFrame:
    """Gold sale lines of the latest landed version of each raw receipt row.

    Receipts without a number cannot supersede each other and stay as they are. The other tables
    are the processed ones.
    """
    rows = receipts.select(*RECEIPT_KEY, *RECEIPT_ORDER)
    latest = pick_per_key(rows, RECEIPT_KEY, RECEIPT_ORDER)
    return sal.sales_gold(sal.clean_sales(latest.unionByName(rows.filter(F.col("n_id_vd_fil").isNull()))),
                          orders, items, links)


def _signed(changes: DataFrame) -> DataFrame:
    n = F.when(F.col("change") == "added", F.col("n_copies")).otherwise(-F.col("n_copies"))
    return changes.withColumn("_n", n).drop("change", "n_copies")


def table_changes(earlier: DataFrame, later: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Distinct rows that two tables of the same columns hold in different numbers (nulls equal).

    ``change`` is ``added`` or ``removed``, ``n_copies`` the difference. Both tables meet in one
    aggregation instead of a join. ``together`` names columns whose equal values lie side by side in the
    tables: moved together, such rows compress to a fraction. Without it copies are counted
    before the shuffle.
    """
    columns = later.columns
    both = earlier.select(*columns, F.lit(-1).alias("_n")).unionByName(later.select(*columns, F.lit(1).alias("_n")))
    if together:
        both = both.repartition(*together)
    return (both.groupBy(*columns).agg(F.sum("_n").alias("_n")).filter("_n != 0")
            .select(*columns, F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"),
                    F.abs("_n").alias("n_copies")))


def apply_changes(table: DataFrame, changes: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """``table`` less the removed copies and plus the added ones.

    Only rows that may have changed are counted again; all others pass through without a shuffle
    where the changes are few. ``together`` is that of ``table_changes``.
    """
    columns = table.columns
    digest = F.xxhash64(*(together or columns)).alias("_digest")  # rows that share one by chance are counted too, and stay right
    marked, touched = table.select("*", digest), changes.select(digest).distinct()
    counted = (marked.join(touched, "_digest", "left_semi").select(*columns, F.lit(1).cast("long").alias("_n"))
               .unionByName(_signed(changes).select(*columns, "_n"))
               .groupBy(*columns).agg(F.sum("_n").alias("_n")).filter("_n > 0"))
    # in two steps, so that no array grows with the number of copies of a row
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(COPIES_AT_ONCE).cast("long")))
    size = F.least(F.col("_n") - F.col("_from"), F.lit(COPIES_AT_ONCE)).cast("int")
    copied = counted.withColumn("_from", parts).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), size)))
    return marked.join(touched, "_digest", "left_anti").select(*columns).unionByName(copied.select(*columns))


def publish(spark: SparkSession, root: str, table: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Store ``table`` as the next publication below ``root`` and return its changes.

    They are stored too, as ``<root>/changes_<version>``. All rows of a first publication are added.
    """
    earlier = read_snapshot(spark, root)
    version = commit_snapshot(spark, root, table)
    later = read_snapshot(spark, root)
    path = f"{root}/changes_{version}"
    table_changes(later.limit(0) if earlier is None else earlier, later, together).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def update_copy(spark: SparkSession, root: str, changes: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Bring a consumer's stored copy of the last publication up to date, and return it."""
    commit_snapshot(spark, root, apply_changes(read_snapshot(spark, root), changes, together))
    return read_snapshot(spark, root)


def read_sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Raw receipts with their landing time, and processed items, order links and orders."""
    return read_source(spark, source_dir, RECEIPTS, contracted=False), *sal.processed_sales(spark, source_dir)[1:]


def publish_sales_changes(spark: SparkSession, root: str, receipts: DataFrame, items: DataFrame, links: DataFrame,
                          orders: DataFrame) -> DataFrame:
    """Publish the gold sale lines of the latest receipts below ``root``; returns what changed."""
    return publish(spark, root, current_sales_gold(receipts, items, links, orders), RECEIPT)
