"""What was known when: sale months as every month-end close saw them, and as they were restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_layers.functions.columns import exact_sum, line_amount, month_start, utc_date
from retail_layers.operators.dedup import pick_per_key
from retail_layers.plans.history import RECEIPT_KEY, RECEIPT_ORDER
from retail_layers.sources.tables import RECEIPT_LINES, RECEIPTS, read_source


def known_versions(receipts: DataFrame) -> DataFrame:
    """Each version of a receipt that some month-end close took for the latest.

    ``known_from`` is the month it landed in, ``known_until`` the next month in which another
    version did (null if none did). Versions of one month are reduced to the last before any are put in
    order, so a receipt sent again and again leaves at most one row a month.
    """
    landed = month_start(utc_date("ts_ingest")).alias("known_from")
    versions = pick_per_key(receipts.select(*RECEIPT_KEY, landed, *RECEIPT_ORDER), [*RECEIPT_KEY, "known_from"],
                            RECEIPT_ORDER)
    later = Window.partitionBy(*RECEIPT_KEY).orderBy("known_from")
    return versions.withColumn("known_until", F.lead("known_from").over(later))


def restated_months(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipts and revenue of each sale month at each close, from one pass over the receipts.

    A version adds its receipt and revenue at the first close that knows it and takes them away at
    the first that does not; running sums over these few monthly steps give every close.
    """
    revenue = lines.groupBy("n_id_vd_fil").agg(exact_sum(line_amount("n_vlr_vd", "n_qtd")).alias("revenue"))
    versions = (known_versions(receipts).filter(F.col("d_dt_vd").isNotNull()).join(revenue, "n_id_vd_fil", "left")
                .withColumn("sale_month", month_start("d_dt_vd")))
    amount = F.coalesce("revenue", F.lit(0).cast("decimal(38,2)"))
    first_close = F.greatest("known_from", "sale_month")
    steps = versions.select("sale_month", F.inline(F.array(
        F.struct(first_close.alias("close_month"), F.lit(1).alias("receipts"), amount.alias("amount")),
        F.struct(F.when(F.col("known_until").isNotNull(), F.greatest("known_until", "sale_month")).alias("close_month"),
                 F.lit(-1).alias("receipts"), (-amount).cast("decimal(38,2)").alias("amount")))))
    steps = (steps.filter(F.col("close_month").isNotNull()).groupBy("sale_month", "close_month")
             .agg(F.sum("receipts").alias("receipts"), F.sum("amount").alias("amount")))

    last = receipts.agg(month_start(utc_date(F.max("ts_ingest")))).scalar()
    every_close = F.when(F.col("sale_month") <= last, F.sequence("sale_month", last, F.expr("INTERVAL 1 MONTH")))
    closes = steps.select("sale_month").distinct().select("sale_month", F.explode(every_close).alias("close_month"))
    by_close = Window.partitionBy("sale_month").orderBy("close_month")
    known = (closes.join(steps, ["sale_month", "close_month"], "left")
             .select("sale_month", "close_month", F.sum("receipts").over(by_close).alias("n_receipts"),
                     F.coalesce(F.sum("amount").over(by_close), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
             .filter(F.col("n_receipts") > 0))
    return known.withColumn("restated", (F.col("revenue") - F.lag("revenue").over(by_close)).cast("decimal(38,2)"))


def closed_month_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each sale month's receipts and revenue were restated from one month-end close to the next."""
    return restated_months(read_source(spark, source_dir, RECEIPTS, contracted=False),
                           read_source(spark, source_dir, RECEIPT_LINES))
