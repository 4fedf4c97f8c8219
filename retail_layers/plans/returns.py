"""Item returns traced to the purchase they most likely came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_layers.plans.analytics import purchases
from retail_layers.sources.tables import RECEIPT_LINES, read_source, store_once


def bought_items(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per receipt and item: units ``sold`` and, as a positive number, ``returned``.

    Lines are summed per receipt number and item before they meet the receipts, so a number
    that very many lines share brings one row an item.
    """
    units = F.col("n_qtd").cast("bigint")
    per_item = (lines.filter(F.col("n_id_vd_fil").isNotNull() & F.col("n_id_it").isNotNull())
                .groupBy(F.col("n_id_vd_fil").alias("receipt_id"), F.col("n_id_it").alias("item_id"))
                .agg(F.coalesce(F.sum(F.greatest(units, F.lit(0))), F.lit(0)).alias("sold"),
                     F.coalesce(-F.sum(F.least(units, F.lit(0))), F.lit(0)).alias("returned")))
    return receipts.select("customer_id", "sale_date", "branch_id", "receipt_id").join(per_item, "receipt_id")


def trace_returns(bought: DataFrame) -> DataFrame:
    """Each purchase and item with returned units, and the latest other purchase that sold it.

    The origin is a purchase of the same customer and item, no later than the return; among those of
    one day the greatest branch, then receipt number. An as-of join in two steps keeps busy customers
    spread over many tasks: purchases of one day are compared with each other, and only
    the last sale of each day is carried on to later days. ``bought`` is read twice: pass a
    stored table.
    """
    pair = ["customer_id", "item_id"]
    sale = F.when(F.col("sold") > 0, F.struct("sale_date", "branch_id", "receipt_id", "sold"))
    in_day = Window.partitionBy(*pair, "sale_date").orderBy("branch_id", "receipt_id")
    last = F.max(sale).over(in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = F.max(sale).over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    itself = (last["branch_id"] == F.col("branch_id")) & (last["receipt_id"] == F.col("receipt_id"))
    returns = bought.withColumn("same_day", F.when(itself, before).otherwise(last)).filter(F.col("returned") > 0)

    days = bought.groupBy(*pair, "sale_date").agg(F.max(sale).alias("last"))
    earlier = Window.partitionBy(*pair).orderBy("sale_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*pair, "sale_date", F.max("last").over(earlier).alias("earlier"))
    origin = F.coalesce("same_day", "earlier")
    return returns.join(carried, [*pair, "sale_date"]).withColumn("origin", origin).select(
        "branch_id", "receipt_id", "item_id", "customer_id", "sale_date", F.col("returned").alias("units_returned"),
        F.col("origin.branch_id").alias("origin_branch_id"), F.col("origin.receipt_id").alias("origin_receipt_id"),
        F.col("origin.sale_date").alias("origin_date"), F.col("origin.sold").alias("units_bought"),
        F.datediff("sale_date", "origin.sale_date").alias("days_since"))


def returns_traced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every item return with the purchase it most likely came from, for refund control."""
    bought = bought_items(purchases(spark, source_dir), read_source(spark, source_dir, RECEIPT_LINES))
    return trace_returns(store_once(bought, "bought-items"))
