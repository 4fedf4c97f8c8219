"""Sales and customer analytics.

Reports "over the gold table" are computed without expanding gold. A gold row is a
receipt header (a receipt with one of its order channels) times one of its item
lines, so item lines are first summed per receipt number (one row per number) and
joined to the headers; only the per-item report joins lines to a per-number weight.
The results equal aggregating the materialised gold rows, at a fraction of the
shuffle.

Customer behaviour uses the latest landed version of each receipt. Per-customer
ordered work is split into small units (a customer's distinct days for gaps, its
day-and-branch groups for running totals); per-customer windows only run over one
row per unit, so one very frequent customer (a shared loyalty card) never sends all
its receipts to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_layers.functions.columns import (
    NOT_INFORMED, as_date_literal, exact_sum, line_amount, month_start,
)
from retail_layers.operators.cleaning import drop_null_keys
from retail_layers.operators.dedup import pick_per_key
from retail_layers.operators.joins import cluster_on, enrich, key_splits, left_join
from retail_layers.plans import customers as cust
from retail_layers.plans import history
from retail_layers.plans import sales as sal
from retail_layers.sources.tables import (
    CONTACT_CONSENTS, RECEIPT_LINES, RECEIPTS, SHOPPER_ADDRESSES, SHOPPERS, read_source,
)

# Day from which customer recency is measured.
RECENCY_AS_OF = "2026-01-01"


# ---------------------------------------------------------------- shared building blocks

def receipt_totals(items: DataFrame) -> DataFrame:
    """Per receipt number: lines with an item, and their exact value.

    Columns: receipt_id, n_item_lines, amount (0 when no line has price and quantity).
    """
    return (drop_null_keys(items, "receipt_id").groupBy("receipt_id").agg(
        F.count("item_id").alias("n_item_lines"),
        exact_sum(line_amount("unit_price", "quantity")).alias("amount")))


def gold_receipt_totals(spark: SparkSession, source_dir: str, by) -> DataFrame:
    """Gold rows summed per receipt and per ``by`` columns (computed from a receipt
    header: ``sale_date``, ``channel`` filled with N/I, ``customer_id``).

    Columns: branch_id, receipt_id, the ``by`` columns, n_item_lines, amount. Numbered
    receipts meet one row of line totals per receipt number and are summed in the same
    stage as that join (the data is already partitioned by receipt number), so a later
    count of receipts per group is a plain count. Receipts without a number have no
    lines and skip the join; they appear with a null receipt_id.
    """
    sales, items, links, orders = sal.processed_sales(spark, source_dir)
    numbered, unnumbered = sal.split_numbered(sales)
    headers = sal.fill_channel(sal.channel_headers(numbered, links, orders))
    with_totals = left_join(headers, receipt_totals(items), "receipt_id", left_keys_complete=True)
    numbered_sums = with_totals.groupBy("branch_id", "receipt_id", *by).agg(
        F.coalesce(F.sum("n_item_lines"), F.lit(0)).cast("bigint").alias("n_item_lines"),
        exact_sum(F.col("amount")).alias("amount"))
    no_lines = unnumbered.withColumn("channel", F.lit(NOT_INFORMED)).select(
        "branch_id", F.lit(None).cast("bigint").alias("receipt_id"), *by,
        F.lit(0).cast("bigint").alias("n_item_lines"), F.lit(0).cast("decimal(38,2)").alias("amount"))
    return numbered_sums.unionByName(no_lines)


def latest_receipts(receipts: DataFrame) -> DataFrame:
    """One row per (branch, receipt number), both non-null: its latest landed version.

    Ties on landing time go to the greatest sale date, then customer (nulls lowest).
    Columns: sale_date, branch_id, receipt_id, customer_id (N/I when null), ingested_at.
    """
    picked = pick_per_key(receipts.select("n_id_fil", "n_id_vd_fil", "ts_ingest", "d_dt_vd", "v_cli_cod"),
                          history.RECEIPT_KEY, history.RECEIPT_ORDER)
    return history.receipts_state_view(picked)


def raw_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw receipts with their landing time."""
    return read_source(spark, source_dir, RECEIPTS, contracted=False)


def receipt_dedup_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest landed version of every receipt (lazy; see ``history`` for the stored upsert)."""
    return latest_receipts(raw_receipts(spark, source_dir))


def purchases(spark: SparkSession, source_dir: str, with_amount: bool = False) -> DataFrame:
    """Identified purchases: latest receipts with a customer other than N/I and a sale date.

    With ``with_amount`` each carries the exact value of its receipt number's lines.
    """
    out = receipt_dedup_latest(spark, source_dir).filter(
        (F.col("customer_id") != NOT_INFORMED) & F.col("sale_date").isNotNull())
    if with_amount:
        items = sal.clean_sale_items(read_source(spark, source_dir, RECEIPT_LINES))
        out = (out.join(receipt_totals(items), "receipt_id", "left")
               .withColumn("amount", F.coalesce("amount", F.lit(0)).cast("decimal(38,2)"))
               .drop("n_item_lines"))
    return out


def latest_customers(shoppers: DataFrame, as_of=cust.REPORT_AS_OF) -> DataFrame:
    """One row per customer id: its most recently landed export row, cleaned.

    Ties on landing time go to the greatest birth date, sex, marital code (nulls lowest).
    Columns: customer_id, birth_date, sex, marital_status, age, updated_at.
    """
    picked = pick_per_key(shoppers.select("v_id_cli", "ts_ingest", "d_dt_nasc", "v_sx_cli", "n_est_cvl"),
                          ["v_id_cli"], history.CUSTOMER_ORDER)
    return history.customers_state_view(picked, as_of)


def customer_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of every customer (lazy; see ``history`` for the stored upsert)."""
    return latest_customers(read_source(spark, source_dir, SHOPPERS, contracted=False))


# ---------------------------------------------------------------- reports over gold

def revenue_by_branch_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, item lines and receipts per branch and sale day."""
    rows = gold_receipt_totals(spark, source_dir, ["sale_date"])
    return rows.groupBy("branch_id", "sale_date").agg(
        F.sum("amount").cast("decimal(38,2)").alias("revenue"),
        F.sum("n_item_lines").cast("bigint").alias("n_lines"),
        F.count("receipt_id").alias("n_receipts"))


def channel_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts, lines and revenue per sales channel and month."""
    rows = gold_receipt_totals(spark, source_dir, [month_start("sale_date").alias("month"), "channel"])
    return rows.groupBy("month", "channel").agg(
        F.count("receipt_id").alias("n_receipts"),
        F.sum("n_item_lines").cast("bigint").alias("n_lines"),
        F.sum("amount").cast("decimal(38,2)").alias("revenue"))


def branch_rank_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every branch ranked by monthly revenue, with its share of the month."""
    rows = gold_receipt_totals(spark, source_dir, [month_start("sale_date").alias("month")]).filter(
        F.col("month").isNotNull())
    monthly = rows.groupBy("month", "branch_id").agg(
        F.sum("amount").cast("decimal(38,2)").alias("revenue"))
    by_month = Window.partitionBy("month")
    total = F.sum("revenue").over(by_month)
    return monthly.select(
        "month", "branch_id", "revenue",
        F.rank().over(by_month.orderBy(F.col("revenue").desc())).cast("int").alias("branch_rank"),
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("revenue_share"))


def top_items_monthly(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The items with the highest revenue in each month (ten by default).

    Each line's weight is the number of gold headers (receipts times channels) that
    share its receipt number in a month. Headers and lines are summed where they are
    already partitioned by receipt number, and the rank filter lets Spark keep only
    the first ``top`` rows per month in each partition before the final shuffle.
    """
    sales, items, links, orders = sal.processed_sales(spark, source_dir)
    numbered, _ = sal.split_numbered(sales)
    headers = sal.channel_headers(numbered, links, orders).filter(F.col("sale_date").isNotNull())
    weights = headers.groupBy("receipt_id", month_start("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("_w"))
    lines = cluster_on(items.filter(F.col("item_id").isNotNull() & F.col("receipt_id").isNotNull()), "receipt_id")
    per_item = (lines.groupBy("receipt_id", "item_id").agg(
                    F.count(F.lit(1)).alias("_n"),
                    F.coalesce(F.sum(line_amount("unit_price", "quantity")), F.lit(0)).alias("_amount")))
    weighted = per_item.join(weights, "receipt_id").groupBy("month", "item_id").agg(
        F.sum(F.col("_amount") * F.col("_w")).cast("decimal(38,2)").alias("revenue"),
        F.sum(F.col("_n") * F.col("_w")).cast("bigint").alias("n_lines"))
    order = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("item_id").asc())
    ranked = weighted.withColumn("item_rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("item_rank") <= top).select("month", "item_rank", "item_id", "revenue", "n_lines")


# ---------------------------------------------------------------- customers

def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per identified customer."""
    p = purchases(spark, source_dir, with_amount=True)
    return p.groupBy("customer_id").agg(
        F.datediff(as_date_literal(RECENCY_AS_OF), F.max("sale_date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").cast("decimal(38,2)").alias("monetary"),
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"))


def repeat_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct shopping days per identified customer, and the gaps between them."""
    days = purchases(spark, source_dir).select("customer_id", "sale_date").distinct()
    gap = F.datediff("sale_date", F.lag("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date")))
    return days.withColumn("_gap", gap).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("_gap").alias("mean_gap_days"),
        F.max("_gap").cast("int").alias("max_gap_days"))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers active per month since their first purchase month, per cohort.

    Purchases are reduced to distinct (customer, month) first, so each customer's
    window holds at most one row per month.
    """
    active = purchases(spark, source_dir).select("customer_id", month_start("sale_date").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    offsets = active.select(cohort.alias("cohort_month"), "month").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("n_customers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "month_offset", "n_customers", size.alias("cohort_size"))


def customer_running_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each identified customer's purchases in order with purchase number and running spend.

    Order: sale date, branch, receipt number. Purchases are numbered within their
    customer, day and branch (a window over that group), the group totals are read off
    that window's last row (so both uses share one shuffle of the purchases), and each
    group is offset by the totals of the customer's earlier groups (a window over one
    row per customer, day and branch). A very frequent customer, such as a shared
    loyalty card, is therefore spread over its days and branches instead of one task.
    """
    p = purchases(spark, source_dir, with_amount=True).select(
        "branch_id", "receipt_id", "customer_id", "sale_date", "amount")
    unit = ["customer_id", "sale_date", "branch_id"]
    within_unit = Window.partitionBy(*unit).orderBy("receipt_id")
    within = p.select("*", F.row_number().over(within_unit).alias("_no"),
                      F.sum("amount").over(within_unit.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                      .alias("_run"))
    units = within.groupBy(*unit).agg(F.max("_no").alias("_n"), F.max_by("_run", "_no").alias("_a"))
    earlier = (Window.partitionBy("customer_id").orderBy("sale_date", "branch_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = units.select(*unit, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_prev_n"),
                           F.coalesce(F.sum("_a").over(earlier), F.lit(0)).alias("_prev_a"))
    return within.join(offsets, unit).select(
        "branch_id", "receipt_id", "customer_id", "sale_date", "amount",
        (F.col("_prev_n") + F.col("_no")).cast("bigint").alias("purchase_no"),
        (F.col("_prev_a") + F.col("_run")).cast("decimal(38,2)").alias("running_amount"))


def consent_reach_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per state (as in customer gold) who may be contacted on each channel.

    Built from one row per (customer, state) and one row per customer of consents,
    so the gold product of consent rows and address rows is never materialised.
    """
    customers = (cust.clean_customers(read_source(spark, source_dir, SHOPPERS))
                 .select("customer_id").distinct())
    consents = cust.clean_consents(read_source(spark, source_dir, CONTACT_CONSENTS)).groupBy("customer_id").agg(
        *[F.bool_or(c).alias(c) for c in cust.CONSENT_FLAGS])
    states = (cust.clean_addresses(read_source(spark, source_dir, SHOPPER_ADDRESSES))
              .select("customer_id", F.coalesce("state", F.lit(NOT_INFORMED)).alias("state")).distinct())
    per_state = left_join(left_join(customers, states, "customer_id", left_keys_complete=True),
                          consents, "customer_id", left_keys_complete=True)
    per_state = per_state.withColumn("state", F.coalesce("state", F.lit(NOT_INFORMED)))
    return per_state.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.coalesce("consent_email", F.lit(False))).alias("n_email"),
        F.count_if(F.coalesce("consent_sms", F.lit(False))).alias("n_sms"),
        F.count_if(F.coalesce("consent_push", F.lit(False))).alias("n_push"),
        F.count_if(F.coalesce("consent_call", F.lit(False))).alias("n_call"))


AGE_BANDS = ((25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))


def age_band(age) -> "F.Column":
    """Age band label: <25 (negative ages included), 25-34, ..., 55-64, 65+; unknown for null."""
    age = F.col(age) if isinstance(age, str) else age
    expr = F.when(age.isNull(), "unknown")
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, label)
    return expr.otherwise("65+")


def sales_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest receipts and their customers per age band of the customer."""
    per_customer = receipt_dedup_latest(spark, source_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"))
    ages = customer_latest(spark, source_dir).select("customer_id", "age")
    banded = per_customer.join(ages, "customer_id", "left").withColumn("age_band", age_band("age"))
    return banded.groupBy("age_band").agg(
        F.sum("_n").cast("bigint").alias("n_receipts"),
        F.count_if(F.col("customer_id") != NOT_INFORMED).alias("n_customers"))


def sales_with_customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold sale lines with the buyer's current sex, age and marital status.

    The customer side has one row per id. Which ids are busy (the N/I label, a shared
    loyalty card) is told by the receipt headers, before they meet their lines.
    """
    sales, items, links, orders = sal.processed_sales(spark, source_dir)
    gold = sal.sales_gold(sales, orders, items, links)
    profile = customer_latest(spark, source_dir).select("customer_id", "sex", "age", "marital_status")
    return enrich(gold, [profile], "customer_id", key_splits([sales], "customer_id")).select(
        *sal.GOLD_COLUMNS, "sex", "age", "marital_status")


def anomalous_branch_days(spark: SparkSession, source_dir: str, threshold: float = 3.0,
                          min_days: int = 30) -> DataFrame:
    """Branch days whose receipt count is far (three deviations) from the branch mean.

    The branch statistics are a window over one row per branch-day (bounded by the
    calendar), so the daily counts are computed once.
    """
    daily = (receipt_dedup_latest(spark, source_dir).filter(F.col("sale_date").isNotNull())
             .groupBy("branch_id", "sale_date").agg(F.count(F.lit(1)).alias("n_receipts")))
    branch = Window.partitionBy("branch_id")
    scored = daily.select("*", F.avg("n_receipts").over(branch).alias("_mean"),
                          F.stddev_pop("n_receipts").over(branch).alias("_sd"),
                          F.count(F.lit(1)).over(branch).alias("_days"))
    scored = scored.filter((F.col("_days") >= min_days) & (F.col("_sd") > 0)).withColumn(
        "z_score", (F.col("n_receipts") - F.col("_mean")) / F.col("_sd"))
    return scored.filter(F.abs("z_score") > threshold).select("branch_id", "sale_date", "n_receipts", "z_score")


# ---------------------------------------------------------------- sketches

def approx_distinct_customers_by_branch(spark: SparkSession, source_dir: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct customers per branch and month, with exact row counts.

    Uses an HLL sketch (Apache DataSketches, ``2^lg_k`` buckets, about 1.6% standard
    error at 12) that keeps small groups as exact coupon lists, so a branch month with
    a handful of customers is counted exactly while large ones cost a fixed few KB.
    Sketches merge, so monthly sketches could be stored and unioned over any span.
    """
    receipts = read_source(spark, source_dir, RECEIPTS).filter(
        F.col("n_id_fil").isNotNull() & F.col("v_cli_cod").isNotNull())
    return receipts.groupBy(F.col("n_id_fil").alias("branch_id"), month_start("d_dt_vd").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("v_cli_cod", lg_k)).cast("double").alias("n_customers_est"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_item_price_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each item's unit value."""
    lines = read_source(spark, source_dir, RECEIPT_LINES).filter(
        F.col("n_id_it").isNotNull() & F.col("n_vlr_vd").isNotNull())
    q = F.percentile_approx("n_vlr_vd", [0.5, 0.9], accuracy)
    return lines.groupBy(F.col("n_id_it").alias("item_id")).agg(
        F.count(F.lit(1)).alias("n_lines"), q.alias("_q")).select(
        "item_id", "n_lines", F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"))


def heavy_hitter_items(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Items on at least 1% of all sale lines, with their share.

    Counts are exact (map-side combined per item, so the hot item costs nothing
    extra); the total is a scalar subquery evaluated once.
    """
    lines = read_source(spark, source_dir, RECEIPT_LINES)
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.filter(F.col("n_id_it").isNotNull()).groupBy(F.col("n_id_it").alias("item_id")).agg(
        F.count(F.lit(1)).alias("_n"))
    return (counts.select("item_id", (F.col("_n") / total).cast("double").alias("share_est"))
            .filter(F.col("share_est") >= min_share))


def price_outlier_lines(spark: SparkSession, source_dir: str, factor: int = 3) -> DataFrame:
    """Lines priced above three times or below a third of their item's median.

    Medians are exact (per item, from value counts) and compared as decimals, so a price
    of exactly three times the median is no outlier. The most common item (the carrier
    bag) is split over many tasks when lines meet their medians.
    """
    lines = read_source(spark, source_dir, RECEIPT_LINES).filter(
        F.col("n_id_it").isNotNull() & F.col("n_vlr_vd").isNotNull())
    medians = lines.groupBy("n_id_it").agg(F.median(F.col("n_vlr_vd").cast("double")).alias("item_median"))
    with_median = enrich(lines, [medians.filter(F.col("item_median") > 0)], "n_id_it", key_splits([lines], "n_id_it"))
    median, price = F.col("item_median").cast("decimal(20,3)"), F.col("n_vlr_vd")
    return (with_median.filter(F.col("item_median").isNotNull())
            .filter((price > median * factor) | (price * factor < median))
            .select("n_id_it", "v_it_vd_conv", "n_vlr_vd", "n_qtd", "n_id_vd_fil", "item_median"))
