"""Market-basket analysis: frequent item sets and item-pair affinity.

A basket is a receipt number's distinct items. Pairs are counted directly, as a receipt
bounds the pairs it makes. Sets of every size are mined with Spark ML's FP-Growth
(parallel FP-growth): transactions are split into conditional transactions per frequent
item and mined in parallel, and the support threshold bounds the number of these items.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.session import fresh_dir
from retail_layers.sources.tables import RECEIPT_LINES, read_source, store_once


def baskets(lines: DataFrame) -> DataFrame:
    """One row per non-null receipt number with the set of its non-null items."""
    return (lines.filter(F.col("n_id_vd_fil").isNotNull()).groupBy("n_id_vd_fil")
            .agg(F.array_sort(F.collect_set("n_id_it")).alias("items")))


def frequent_sets(basket_df: DataFrame, min_share: float, workdir: str) -> tuple[DataFrame, int]:
    """Item sets contained in at least ``min_share`` of all baskets, with their counts.

    Returns the sets (items ascending, n_receipts) and the number of baskets. The
    threshold counts every basket, empty ones included; FP-Growth only sees baskets
    with items, so its relative support is rescaled and the exact bound applied after.
    The baskets and then the mined sets are stored under ``workdir`` (shared storage):
    counting, fitting and mining read the stored baskets instead of regrouping the
    line table, the sets are mined once however often they are read, and a lost
    executor does not send the work back to the raw lines.
    """
    spark = basket_df.sparkSession
    basket_df.write.mode("overwrite").parquet(f"{workdir}/baskets")
    basket_df = spark.read.parquet(f"{workdir}/baskets")
    counts = basket_df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.size("items") > 0).alias("m")).first()
    n_baskets, n_nonempty = counts["n"], counts["m"]
    if not n_nonempty:
        empty = spark.createDataFrame([], "items array<bigint>, n_receipts bigint")
        return empty, n_baskets
    min_count = min_share * n_baskets
    support = max(min(1.0, (min_count - 0.5) / n_nonempty), 1e-12)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(
        basket_df.filter(F.size("items") > 0))
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n_receipts"))
    sets.filter(F.col("n_receipts") >= F.lit(min_count)).write.mode("overwrite").parquet(f"{workdir}/sets")
    return spark.read.parquet(f"{workdir}/sets"), n_baskets


def frequent_itemsets(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """All item sets bought together in at least 1% of baskets."""
    sets, n = frequent_sets(baskets(read_source(spark, source_dir, RECEIPT_LINES)), min_share,
                            fresh_dir(spark, "itemsets"))
    return sets.select("items", "n_receipts", (F.col("n_receipts") / F.lit(n)).alias("support"))


def item_pair_affinity(spark: SparkSession, source_dir: str, min_share: float = 0.001) -> DataFrame:
    """Item pairs bought together in at least 0.1% of baskets, with lift.

    Support, confidence (of the second item given the first) and lift per pair. Baskets are reduced to
    frequent items before any pair is built, and the share bounds how many items can be
    frequent; no larger sets are mined.
    """
    lines = read_source(spark, source_dir, RECEIPT_LINES).filter(F.col("n_id_vd_fil").isNotNull())
    bought = store_once(lines.select("n_id_vd_fil", F.col("n_id_it").alias("item")).distinct(), "basket-items")
    n = bought.select("n_id_vd_fil").distinct().count()
    counts = bought.filter(F.col("item").isNotNull()).groupBy("item").agg(F.count(F.lit(1)).alias("_n"))
    frequent = store_once(counts.filter(F.col("_n") >= min_share * n), "frequent-items")
    a, b = (frequent.select(F.col("item").alias(f"item_{x}"), F.col("_n").alias(f"_n_{x}")) for x in "ab")
    pairs = (bought.join(frequent, "item", "left_semi").groupBy("n_id_vd_fil").agg(F.collect_list("item").alias("items"))
             .select(F.explode("items").alias("item_a"), "items")
             .select("item_a", F.explode(F.filter("items", lambda x: x > F.col("item_a"))).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_receipts"))
             .filter(F.col("n_receipts") >= min_share * n))
    support = F.col("n_receipts") / F.lit(n)
    return (pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "n_receipts", support.alias("support"),
        (F.col("n_receipts") / F.col("_n_a")).alias("confidence"),
        (support / ((F.col("_n_a") / F.lit(n)) * (F.col("_n_b") / F.lit(n)))).alias("lift")))
