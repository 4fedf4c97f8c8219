"""Why revenue over the gold sale lines differs from that of the raw sale lines.

Gold leaves out lines whose number no receipt has, and repeats a line for every branch, landed
copy and order that shares its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.functions.columns import exact_sum, line_amount
from retail_layers.operators.cleaning import drop_null_keys
from retail_layers.operators.joins import key_counts
from retail_layers.plans import sales as sal


def gold_copies(sales: DataFrame, links: DataFrame, orders: DataFrame) -> DataFrame:
    """How often gold repeats the lines of each receipt number, without building gold.

    Returns ``receipt_id``, ``n_receipts`` (cleaned receipt rows), ``n_branches`` and ``n_gold``.
    """
    repeated = key_counts(orders, "order_id", "n_orders").filter("n_orders > 1")  # others count once
    headers = (links.join(repeated, "order_id", "left").groupBy("branch_id", "receipt_id")
               .agg(F.sum(F.coalesce("n_orders", F.lit(1))).alias("n_headers")))
    receipts = (drop_null_keys(sales, ["branch_id", "receipt_id"]).groupBy("branch_id", "receipt_id")
                .agg(F.count(F.lit(1)).alias("n_rows")))
    return (receipts.join(headers, ["branch_id", "receipt_id"], "left").groupBy("receipt_id").agg(
        F.sum("n_rows").alias("n_receipts"), F.count(F.lit(1)).alias("n_branches"),
        F.sum(F.col("n_rows") * F.coalesce("n_headers", F.lit(1))).alias("n_gold")))


def reconcile(items: DataFrame, copies: DataFrame) -> DataFrame:
    """Lines and revenue by cause, from the raw lines to gold; the causes before ``gold`` add up to it.

    Lines are summed by receipt number before they meet ``copies`` (``gold_copies``), so a number on
    very many lines is one row.
    """
    by_number = items.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("n_lines"), exact_sum(line_amount("unit_price", "quantity")).alias("revenue"))
    receipts, branches, gold = (F.coalesce(name, F.lit(0)) for name in ("n_receipts", "n_branches", "n_gold"))
    causes = {
        "lines": F.lit(1),
        "no_receipt": F.when(receipts == 0, -1).otherwise(0),
        "shared_number": F.when(receipts == 0, 0).otherwise(branches - 1),
        "repeated_receipt": receipts - branches,
        "several_orders": gold - receipts,
        "gold": gold,
    }
    totals = by_number.join(copies, "receipt_id", "left").agg(*[
        F.struct(F.lit(cause).alias("cause"), F.coalesce(F.sum(F.col("n_lines") * count), F.lit(0)).alias("n_rows"),
                 exact_sum(F.col("revenue") * count).alias("revenue")).alias(cause) for cause, count in causes.items()])
    return totals.select(F.inline(F.array(*causes)))


def sales_gold_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and revenue of the gold sale lines, explained from the raw lines cause by cause."""
    sales, items, links, orders = sal.processed_sales(spark, source_dir)
    return reconcile(items, gold_copies(sales, links, orders))
