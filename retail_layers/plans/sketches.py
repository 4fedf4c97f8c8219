"""Distinct customers of any span of months, from small sketches stored once per branch and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_layers.functions.columns import month_start
from retail_layers.session import fresh_dir
from retail_layers.sources.tables import RECEIPTS, read_source

LG_K = 12  # 4,096 registers: a standard error of 1.6%


def store_sketches(receipts: DataFrame, path: str, lg_k: int = LG_K) -> None:
    """Add one sketch of the customer ids per branch and sale month to the table at ``path``.

    Call it again with newly landed receipts: sketches of one month merge when they are read.
    Receipts without branch, date or customer are left out.
    """
    known = receipts.dropna(subset=["n_id_fil", "d_dt_vd", "v_cli_cod"])
    (known.groupBy(F.col("n_id_fil").alias("branch_id"), month_start("d_dt_vd").alias("month"))
     .agg(F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("v_cli_cod", lg_k).alias("customers"))
     .write.mode("append").parquet(path))


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    """One row per branch and month: its row count and merged sketch."""
    return (spark.read.parquet(path).groupBy("branch_id", "month")
            .agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("customers").alias("customers")))


def distinct_customers(sketches: DataFrame, first_month=None, last_month=None,
                       branches: Sequence[int] | None = None) -> float:
    """Estimated customers of some branches (all by default) in a span of months, each counted once."""
    month = F.col("month")
    wanted = F.lit(True)
    for bound in ([month >= F.lit(first_month)] if first_month else []) + ([month <= F.lit(last_month)] if last_month else []):
        wanted = wanted & bound
    if branches is not None:
        wanted = wanted & F.col("branch_id").isin(list(branches))
    found = sketches.filter(wanted).agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0]
    return float(found or 0)


def monthly_estimates(sketches: DataFrame) -> DataFrame:
    """Distinct customers per branch in each month, in the year up to it and in all months up to it."""
    by_month = Window.partitionBy("branch_id").orderBy(F.year("month") * 12 + F.month("month"))

    def estimate(window):
        return F.hll_sketch_estimate(F.hll_union_agg("customers").over(window)).cast("double")

    return sketches.select("branch_id", "month", "n_rows",
                           F.hll_sketch_estimate("customers").cast("double").alias("n_month_est"),
                           estimate(by_month.rangeBetween(-11, 0)).alias("n_year_est"),
                           estimate(by_month.rangeBetween(Window.unboundedPreceding, 0)).alias("n_to_date_est"))


def monthly_customer_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per branch over a month, a year and all time, from stored sketches."""
    path = fresh_dir(spark, "customer-sketches")
    store_sketches(read_source(spark, source_dir, RECEIPTS), path)
    return monthly_estimates(read_sketches(spark, path))
