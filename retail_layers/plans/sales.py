"""Sales domain: raw receipts, lines, order links and orders to the processed layer, and
the gold sale-line table.

Gold is each receipt (rows without a branch dropped) with its order links on branch
and receipt number, their orders on order id, and its item lines on the receipt number
alone: lines carry no branch, so when two branches reuse a number each gets the
other's lines too. Nothing is deduplicated: a receipt with two orders lists every line
twice, so sums over gold can double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.functions.columns import NOT_INFORMED
from retail_layers.operators.cleaning import conform, drop_null_keys, fill_defaults, fill_nulls_by_type, rows_with_null
from retail_layers.operators.joins import cluster_on, enrich, key_splits, left_join
from retail_layers.sources.tables import (
    ORDER_RECEIPTS, PURCHASE_ORDERS, RECEIPT_LINES, RECEIPTS, read_source,
)

SALE_COLUMNS = {"d_dt_vd": "sale_date", "n_id_fil": "branch_id", "n_id_vd_fil": "receipt_id",
                "v_cli_cod": "customer_id"}
ORDER_COLUMNS = {"v_cnl_orig_pdd": "channel", "n_id_pdd": "order_id"}
ITEM_COLUMNS = {"n_id_it": "item_id", "v_it_vd_conv": "discount_type", "n_vlr_vd": "unit_price",
                "n_qtd": "quantity", "n_id_vd_fil": "receipt_id"}
LINK_COLUMNS = {"n_id_vd_fil": "receipt_id", "n_id_pdd": "order_id", "n_id_fil": "branch_id"}

GOLD_COLUMNS = ("branch_id", "receipt_id", "sale_date", "item_id", "unit_price", "quantity",
                "customer_id", "discount_type", "channel")


def clean_sales(raw: DataFrame) -> DataFrame:
    """Rename, drop rows without a branch, label anonymous sales N/I ('' stays '')."""
    df = drop_null_keys(conform(raw, SALE_COLUMNS), "branch_id")
    return fill_defaults(df, {"customer_id": NOT_INFORMED})


def clean_orders(raw: DataFrame) -> DataFrame:
    """Rename channel and order id; nothing dropped or filled."""
    return conform(raw, ORDER_COLUMNS)


def clean_sale_items(raw: DataFrame) -> DataFrame:
    """Rename the five line columns; values untouched (price is per unit)."""
    return conform(raw, ITEM_COLUMNS)


def clean_order_links(raw: DataFrame) -> DataFrame:
    """Rename the three columns of the receipt-to-order bridge."""
    return conform(raw, LINK_COLUMNS)


def link_channels(order_links: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order link with the channel of its order (null when the order is missing).

    Links are joined to orders before they meet the receipts. Left outer joins
    associate here, so the result equals joining receipts to links and then to orders,
    but the receipts without any link (about two thirds) never enter a join on a null
    order id, where they would all hash to one reducer.
    """
    return left_join(order_links, orders, "order_id").select("branch_id", "receipt_id", "channel")


def split_numbered(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned sales with a receipt number, and those without one.

    Receipts without a number can match neither an order link nor an item line, so
    callers give them null link and line columns directly instead of shuffling them
    into the joins. ``sales`` is the cleaned table (no null branch).
    """
    return drop_null_keys(sales, ["branch_id", "receipt_id"]), sales.filter(F.col("receipt_id").isNull())


def channel_headers(numbered: DataFrame, order_links: DataFrame, orders: DataFrame) -> DataFrame:
    """Numbered receipts with the channel of each linked order: one row per link, or one
    row with a null channel when there is none."""
    return headers_from_channels(numbered, link_channels(order_links, orders))


def headers_from_channels(numbered: DataFrame, channels: DataFrame, cluster: bool = True) -> DataFrame:
    """Numbered receipts joined to precomputed link channels on branch and receipt.

    With ``cluster`` both sides are clustered on the receipt number alone where the
    session allows it, so the later join with item lines on that number needs no new
    shuffle of receipts. Pass ``cluster=False`` when ``channels`` is already stored
    bucketed by receipt number: Spark then shuffles only the receipts to match it.
    """
    if cluster:
        numbered, channels = cluster_on(numbered, "receipt_id"), cluster_on(channels, "receipt_id")
    return left_join(numbered, channels, ["branch_id", "receipt_id"], left_keys_complete=True)


def sales_with_channel(sales: DataFrame, order_links: DataFrame, orders: DataFrame) -> DataFrame:
    """All cleaned receipts with the channel of each linked order (null when none)."""
    numbered, unnumbered = split_numbered(sales)
    return channel_headers(numbered, order_links, orders).unionByName(
        unnumbered.withColumn("channel", F.lit(None).cast("string")))


def sales_gold_typed(sales: DataFrame, orders: DataFrame, items: DataFrame, order_links: DataFrame,
                     item_partitions: int | None = None) -> DataFrame:
    """Gold sale lines before the channel fill.

    Only numbered receipts are shuffled into the two joins; the others get null link
    and line columns (see ``split_numbered``). Receipt numbers with very many lines are found first
    and split over many tasks.
    """
    return gold_from_channels(sales, link_channels(order_links, orders), items, item_partitions=item_partitions,
                              splits=key_splits([items], "receipt_id", first_side=1))


def gold_from_channels(sales: DataFrame, channels: DataFrame, items: DataFrame, cluster: bool = True,
                       item_partitions: int | None = None, splits: DataFrame | None = None) -> DataFrame:
    """Gold sale lines (channel not yet filled) from cleaned sales, precomputed link
    channels and sale items; see ``headers_from_channels`` for ``cluster``. ``splits`` names the
    busy receipt numbers (``key_splits``).
    """
    numbered, unnumbered = split_numbered(sales)
    headers = headers_from_channels(numbered, channels, cluster)
    if not cluster:  # far fewer receipts than stored lines: hashing them spares sorting all lines for every batch
        headers = headers.hint("shuffle_hash")
    if splits is None or splits.isEmpty():
        lines = left_join(headers, items, "receipt_id", partitions=item_partitions, left_keys_complete=True)
    else:
        lines = enrich(headers, [items], "receipt_id", splits)
    no_lines = unnumbered.select(
        *[F.lit(None).cast(items.schema[c].dataType).alias(c) if c in items.columns and c != "receipt_id"
          else (F.lit(None).cast("string").alias(c) if c == "channel" else F.col(c))
          for c in GOLD_COLUMNS])
    return lines.select(*GOLD_COLUMNS).unionByName(no_lines)


def fill_channel(df: DataFrame, label: str = NOT_INFORMED) -> DataFrame:
    """Label a missing sales channel (no link, missing order or null channel); other
    columns are left alone."""
    return fill_nulls_by_type(df, label, columns=["channel"])


def sales_gold(sales: DataFrame, orders: DataFrame, items: DataFrame, order_links: DataFrame,
               item_partitions: int | None = None) -> DataFrame:
    """The gold sale-line table with missing channels labelled N/I."""
    return fill_channel(sales_gold_typed(sales, orders, items, order_links, item_partitions))


def load_raw_sales(spark: SparkSession, source_dir: str):
    """The four raw sales sources, read by contract: receipts, lines, links, orders."""
    return tuple(read_source(spark, source_dir, spec)
                 for spec in (RECEIPTS, RECEIPT_LINES, ORDER_RECEIPTS, PURCHASE_ORDERS))


def processed_sales(spark: SparkSession, source_dir: str):
    """Cleaned sales, sale items, order links and orders from the raw sources."""
    receipts, lines, links, orders = load_raw_sales(spark, source_dir)
    return clean_sales(receipts), clean_sale_items(lines), clean_order_links(links), clean_orders(orders)


def run_clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed sales from the receipt headers."""
    return clean_sales(read_source(spark, source_dir, RECEIPTS))


def run_clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed orders from the purchase orders."""
    return clean_orders(read_source(spark, source_dir, PURCHASE_ORDERS))


def run_clean_sale_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed sale items from the receipt lines."""
    return clean_sale_items(read_source(spark, source_dir, RECEIPT_LINES))


def run_clean_order_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed order links from the receipt-to-order bridge."""
    return clean_order_links(read_source(spark, source_dir, ORDER_RECEIPTS))


def run_sales_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold sale-line table from the raw sources."""
    sales, items, links, orders = processed_sales(spark, source_dir)
    return sales_gold(sales, orders, items, links)


def run_anonymous_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw receipts without a customer, all columns as read (ts_ingest included)."""
    return rows_with_null(read_source(spark, source_dir, RECEIPTS, contracted=False), "v_cli_cod")
