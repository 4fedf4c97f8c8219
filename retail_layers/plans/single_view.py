"""One row per real customer, and every sale line once: the tables that reports can add up.

The gold tables repeat a customer for each consent row and address, and a sale line for each
order and branch that shares its receipt number. These two do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.functions.columns import ASCII_LOWER, ASCII_UPPER, customer_key
from retail_layers.operators.joins import enrich, key_splits
from retail_layers.plans.analytics import receipt_dedup_latest
from retail_layers.sources.tables import (
    CONTACT_CONSENTS, ORDER_RECEIPTS, PURCHASE_ORDERS, RECEIPT_LINES, SHOPPER_ADDRESSES, SHOPPERS, read_source,
)

NOBODY = ("", "unknown")
CONSENTS = {"consent_push": "b_push", "consent_sms": "b_sms", "consent_email": "b_email", "consent_call": "b_call"}


def _nulls_last(*columns: str) -> Column:
    return F.struct(*[part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])


def single_view(shoppers: DataFrame, consents: DataFrame, addresses: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per customer of the export, ids that differ in case or outer blanks being one.

    Attributes come from the row landed last (then the greatest), the address is the one with the
    least number (then state and city). A consent counts if some row grants it and none refuses it.
    Every table is reduced to one row a customer first; all four then meet on the same key without
    another shuffle.
    """
    def by_customer(table: DataFrame, id_column: str):
        key = customer_key(id_column)
        return table.filter(key.isNotNull() & ~key.isin(*NOBODY)).groupBy(key.alias("customer_id"))

    who = by_customer(shoppers, "v_id_cli").agg(
        F.max(F.struct("ts_ingest", "d_dt_nasc", "v_sx_cli", "n_est_cvl")).alias("latest"))
    agreed = by_customer(consents, "v_id_cli").agg(*[F.bool_and(flag).alias(name) for name, flag in CONSENTS.items()])
    home = by_customer(addresses, "v_id_cli").agg(F.min(_nulls_last("n_sq_end", "v_uf", "v_lcl")).alias("home"))
    bought = by_customer(receipts, "customer_id").agg(
        F.count(F.lit(1)).alias("n_receipts"), F.max("sale_date").alias("last_sale"))
    found = who
    for other in (agreed, home, bought):
        found = found.join(other, "customer_id", "left")
    return found.select(
        "customer_id", F.col("latest.d_dt_nasc").alias("birth_date"), F.col("latest.v_sx_cli").alias("sex"),
        F.col("latest.n_est_cvl").alias("marital_status"), F.col("home.v_uf").alias("state"),
        F.col("home.v_lcl").alias("city"), *[F.coalesce(name, F.lit(False)).alias(name) for name in CONSENTS],
        F.coalesce("n_receipts", F.lit(0)).alias("n_receipts"), "last_sale")


def customer_single_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per real customer: attributes, main address, agreed consents and purchases."""
    shoppers, consents, addresses = (read_source(spark, source_dir, spec, contracted=False)
                                     for spec in (SHOPPERS, CONTACT_CONSENTS, SHOPPER_ADDRESSES))
    return single_view(shoppers, consents, addresses, receipt_dedup_latest(spark, source_dir))


def receipt_facts(receipts: DataFrame, links: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per receipt number: which receipt it names, if only one, and that one's channels.

    ``receipts`` are the latest versions. Channels are those of all linked orders, trimmed and in
    upper case, each once and in order.
    """
    channel = F.translate(F.btrim("v_cnl_orig_pdd", F.lit(" ")), ASCII_LOWER, ASCII_UPPER)
    named = orders.select("n_id_pdd", channel.alias("channel")).filter("channel != ''").distinct()
    channels = (links.select("n_id_pdd", F.col("n_id_fil").alias("branch_id"), F.col("n_id_vd_fil").alias("receipt_id"))
                .join(named, "n_id_pdd").groupBy("branch_id", "receipt_id").agg(F.collect_set("channel").alias("channels")))
    single = (receipts.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("branch_id", "sale_date", "customer_id")).alias("only"))
        .select("receipt_id", F.when(F.col("n") == 1, "one").otherwise("several").alias("receipt_match"),
                F.when(F.col("n") == 1, F.col("only")).alias("only"))
        .select("receipt_id", "receipt_match", "only.*"))
    return single.join(channels, ["branch_id", "receipt_id"], "left")


def line_facts(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Every sale line once, with what ``receipt_facts`` tells about its number.

    A number on very many lines is split over many tasks.
    """
    lines = lines.select(F.col("n_id_vd_fil").alias("receipt_id"), F.col("n_id_it").alias("item_id"),
                         F.col("v_it_vd_conv").alias("discount_type"), F.col("n_vlr_vd").alias("unit_price"),
                         F.col("n_qtd").alias("quantity"))
    return enrich(lines, [facts], "receipt_id", key_splits([lines], "receipt_id")).select(
        *lines.columns, F.coalesce("receipt_match", F.lit("none")).alias("receipt_match"), "branch_id", "sale_date",
        "customer_id", F.array_sort(F.coalesce("channels", F.array().cast("array<string>"))).alias("channels"))


def sales_line_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale line exactly once, with its receipt and order channels."""
    lines, links, orders = (read_source(spark, source_dir, spec) for spec in (RECEIPT_LINES, ORDER_RECEIPTS, PURCHASE_ORDERS))
    return line_facts(lines, receipt_facts(receipt_dedup_latest(spark, source_dir), links, orders))
