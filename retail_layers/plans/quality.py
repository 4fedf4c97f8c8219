"""Data-quality reports over the raw, processed and gold layers.

Every report reads whole tables and returns a small DataFrame. Counts over repeated
keys are pre-aggregated per key before any join, so a hot id (an empty string, a
placeholder, the anonymous N/I customer) costs one row in the shuffle, not millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from retail_layers.functions.columns import exact_sum, line_amount, month_start, normalized_id, utc_date
from retail_layers.operators.joins import complete_matches as count_complete_matches
from retail_layers.operators.joins import key_counts, left_join, orphans
from retail_layers.operators.profiling import (
    character_probe as probe_characters, distinct_count as count_distinct_values,
    duplicate_check as check_duplicates, id_audit, length_histogram as histogram_of_lengths,
    null_profiles, pattern_violations as count_violations, preview, row_count, stack,
)
from retail_layers.plans import customers as cust
from retail_layers.plans import sales as sal
from retail_layers.sources.tables import (
    CONTACT_CONSENTS, ORDER_RECEIPTS, RAW_SOURCES, RECEIPT_LINES, RECEIPTS, SHOPPERS, read_source,
)

# The id columns that hold customer ids, as (table, column).
CUSTOMER_ID_COLUMNS = (("shoppers", "v_id_cli"), ("contact_consents", "v_id_cli"),
                       ("shopper_addresses", "v_id_cli"), ("receipts", "v_cli_cod"))


def raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every raw source with all of its columns, by name."""
    return {spec.name: read_source(spark, source_dir, spec, contracted=False) for spec in RAW_SOURCES}


def processed_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The seven cleaned tables, composed lazily from the raw sources."""
    customers, consents, addresses = cust.processed_customers(spark, source_dir)
    sales, items, links, orders = sal.processed_sales(spark, source_dir)
    return {"customers": customers, "consents": consents, "addresses": addresses, "sales": sales,
            "orders": orders, "sale_items": items, "order_links": links}


def gold_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Both gold tables, composed lazily from the raw sources."""
    return {"customers_gold": cust.run_customer_gold(spark, source_dir),
            "sales_gold": sal.run_sales_gold(spark, source_dir)}


def _profiles(tables: dict[str, DataFrame]) -> DataFrame:
    return null_profiles(tables)


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type and null count of every column of every raw table."""
    return _profiles(raw_tables(spark, source_dir))


def processed_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts per column of the seven processed tables."""
    return _profiles(processed_tables(spark, source_dir))


def gold_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type and null counts of both gold tables."""
    return _profiles(gold_tables(spark, source_dir))


def duplicate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-row duplicates in every raw table: total against distinct rows."""
    return stack([check_duplicates(df, name) for name, df in raw_tables(spark, source_dir).items()])


def _count(df: DataFrame, layer: str, name: str) -> DataFrame:
    return row_count(df).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "n_rows")


def _expanded_count(per_key: DataFrame, factors: list[DataFrame], keys_per_factor) -> DataFrame:
    """Rows of a chain of left joins, from row counts per key: each base row stands for
    the product over the joined tables of max(1, matching rows)."""
    out = per_key
    terms = F.col("_n").cast("decimal(38,0)")
    for i, (factor, keys) in enumerate(zip(factors, keys_per_factor)):
        out = out.join(factor.withColumnRenamed("n_rows", f"_m{i}"), keys, "left")
        terms = terms * F.greatest(F.coalesce(F.col(f"_m{i}"), F.lit(0)), F.lit(1)).cast("decimal(38,0)")
    return out.agg(F.coalesce(F.sum(terms), F.lit(0)).cast("bigint").alias("n_rows"))


def gold_row_counts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Row counts of both gold tables without building them.

    A gold row is a base row times its matches on each joined side (one when there is
    none), so counting needs only rows per key on every side: one small row per key
    instead of the expanded join.
    """
    customers, consents, addresses = cust.processed_customers(spark, source_dir)
    per_customer = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    customers_gold = _expanded_count(per_customer, [key_counts(consents, "customer_id"),
                                                    key_counts(addresses, "customer_id")],
                                     ["customer_id", "customer_id"])
    sales, items, links, orders = sal.processed_sales(spark, source_dir)
    per_receipt = sales.groupBy("branch_id", "receipt_id").agg(F.count(F.lit(1)).alias("_n"))
    channels = sal.link_channels(links, orders)
    sales_gold = _expanded_count(per_receipt, [key_counts(channels, ["branch_id", "receipt_id"]),
                                               key_counts(items, "receipt_id")],
                                 [["branch_id", "receipt_id"], "receipt_id"])
    return {"customers_gold": customers_gold, "sales_gold": sales_gold}


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every table of the raw, processed and gold layers."""
    parts = [_count(df, "raw", n) for n, df in raw_tables(spark, source_dir).items()]
    parts += [_count(df, "processed", n) for n, df in processed_tables(spark, source_dir).items()]
    parts += [counted.select(F.lit("gold").alias("layer"), F.lit(name).alias("table_name"), "n_rows")
              for name, counted in gold_row_counts(spark, source_dir).items()]
    return stack(parts)


def consent_id_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, null ids, distinct ids, malformed ids, ids without letters or digits."""
    return id_audit(read_source(spark, source_dir, CONTACT_CONSENTS), "v_id_cli")


def _id_column(spark: SparkSession, source_dir: str, table: str, column: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet").select(column)


def distinct_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct customer ids per id column, null counted as one value."""
    parts = [count_distinct_values(_id_column(spark, source_dir, t, c), c).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "n_distinct")
        for t, c in CUSTOMER_ID_COLUMNS]
    return stack(parts)


def length_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids of the consent and address exports counted by length."""
    parts = [histogram_of_lengths(_id_column(spark, source_dir, t, "v_id_cli"), "v_id_cli").select(
        F.lit(t).alias("table_name"), "value_length", "n_rows")
        for t in ("contact_consents", "shopper_addresses")]
    return stack(parts)


def pattern_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids off the 20-hex format, per id column."""
    parts = [count_violations(_id_column(spark, source_dir, t, c), c).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "n_violations")
        for t, c in CUSTOMER_ID_COLUMNS]
    return stack(parts)


def character_probe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each consent id with its first ASCII letter and first digit."""
    return probe_characters(read_source(spark, source_dir, CONTACT_CONSENTS), "v_id_cli")


def key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer ids of each processed customer table, counted alone."""
    customers, consents, addresses = cust.processed_customers(spark, source_dir)
    parts = [count_distinct_values(df, "customer_id", "n_keys").select(F.lit(n).alias("table_name"), "n_keys")
             for n, df in (("customers", customers), ("consents", consents), ("addresses", addresses))]
    return stack(parts)


def customers_without_consent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed customers with no consent row."""
    customers, consents, _ = cust.processed_customers(spark, source_dir)
    return orphans(customers, consents, "customer_id")


def customers_without_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed customers with no address row."""
    customers, _, addresses = cust.processed_customers(spark, source_dir)
    return orphans(customers, addresses, "customer_id")


def complete_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and customers of the inner join of the three processed customer tables."""
    return count_complete_matches(list(cust.processed_customers(spark, source_dir)), "customer_id")


def customer_key_investigation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphans, full matches and key coverage of the processed customer layer as metrics."""
    coverage = key_coverage(spark, source_dir).select(
        F.concat(F.lit("keys_"), F.col("table_name")).alias("metric"), F.col("n_keys").alias("value"))
    parts = [
        customers_without_consent(spark, source_dir).agg(F.count(F.lit(1)).alias("value"))
        .select(F.lit("customers_without_consent").alias("metric"), "value"),
        customers_without_address(spark, source_dir).agg(F.count(F.lit(1)).alias("value"))
        .select(F.lit("customers_without_address").alias("metric"), "value"),
        complete_matches(spark, source_dir).select(F.lit("rows_matched_in_all").alias("metric"),
                                                   F.col("n_rows").alias("value")),
        coverage,
    ]
    return stack(parts)


def preview_rows(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first raw receipts (20 by default) in a fixed order of all five columns."""
    raw = read_source(spark, source_dir, RECEIPTS, contracted=False)
    return preview(raw, n, ["d_dt_vd", "n_id_fil", "n_id_vd_fil", "v_cli_cod", "ts_ingest"])


def contract_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw source's columns against its contract: ok, missing or extra.

    Only file footers are read: the schema of each source comes from its metadata.
    """
    rows = []
    for spec in RAW_SOURCES:
        schema = read_source(spark, source_dir, spec, contracted=False).schema
        present = {f.name: f.dataType.simpleString() for f in schema.fields}
        for name in spec.columns:
            rows.append((spec.name, name, "ok" if name in present else "missing", present.get(name)))
        for name, dtype in present.items():
            if name not in spec.columns:
                rows.append((spec.name, name, "extra", dtype))
    schema = StructType([StructField("table_name", StringType(), False),
                         StructField("column_name", StringType(), False),
                         StructField("status", StringType(), False),
                         StructField("data_type", StringType(), True)])
    return spark.createDataFrame(rows, schema)


def _relation(name: str, child: DataFrame, keys, parent: DataFrame) -> DataFrame:
    """Rows, null-keyed rows and orphans of one child-to-parent relation.

    The child is counted per key first, and parent keys are deduplicated, so the join
    between them has one row per key on each side.
    """
    keys = list(keys)
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    per_key = child.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null_key", any_null)
    parents = parent.select(*keys).dropna().distinct().withColumn("_found", F.lit(True))
    checked = per_key.join(parents, keys, "left")
    return checked.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_null_key"), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null_key"),
        F.coalesce(F.sum(F.when(~F.col("_null_key") & F.col("_found").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("n_orphans"),
    ).select(F.lit(name).alias("relation"), "*")


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows with a null or dangling reference, for every relation of the raw tables."""
    raw = {spec.name: read_source(spark, source_dir, spec) for spec in RAW_SOURCES}
    receipts = raw["receipts"]
    shopper_ids = raw["shoppers"].select(F.col("v_id_cli").alias("_cid"))
    parts = [
        _relation("lines_to_receipts", raw["receipt_lines"], ["n_id_vd_fil"], receipts),
        _relation("links_to_receipts", raw["order_receipts"], ["n_id_fil", "n_id_vd_fil"], receipts),
        _relation("links_to_orders", raw["order_receipts"], ["n_id_pdd"], raw["purchase_orders"]),
        _relation("receipts_to_shoppers", receipts.select(F.col("v_cli_cod").alias("_cid")), ["_cid"],
                  shopper_ids),
        _relation("consents_to_shoppers", raw["contact_consents"].select(F.col("v_id_cli").alias("_cid")),
                  ["_cid"], shopper_ids),
        _relation("addresses_to_shoppers", raw["shopper_addresses"].select(F.col("v_id_cli").alias("_cid")),
                  ["_cid"], shopper_ids),
    ]
    return stack(parts)


def data_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing span and newest sale of each raw table with a landing time."""
    shoppers = spark.read.parquet(f"{source_dir.rstrip('/')}/shoppers.parquet")
    receipts = read_source(spark, source_dir, RECEIPTS, contracted=False)
    return stack([
        shoppers.agg(F.count(F.lit(1)).alias("n_rows"), F.min("ts_ingest").alias("first_ingest"),
                     F.max("ts_ingest").alias("last_ingest"))
        .select(F.lit("shoppers").alias("table_name"), "*", F.lit(None).cast("date").alias("last_sale_date")),
        receipts.agg(F.count(F.lit(1)).alias("n_rows"), F.min("ts_ingest").alias("first_ingest"),
                     F.max("ts_ingest").alias("last_ingest"), F.max("d_dt_vd").alias("last_sale_date"))
        .select(F.lit("receipts").alias("table_name"), "*"),
    ])


def receipt_number_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt numbers used by two or more branches, with their line counts."""
    receipts = read_source(spark, source_dir, RECEIPTS)
    lines = read_source(spark, source_dir, RECEIPT_LINES)
    branches = (receipts.filter(F.col("n_id_fil").isNotNull() & F.col("n_id_vd_fil").isNotNull())
                .select("n_id_vd_fil", "n_id_fil").distinct()
                .groupBy("n_id_vd_fil").agg(F.count(F.lit(1)).alias("n_branches"))
                .filter(F.col("n_branches") >= 2))
    line_counts = key_counts(lines, "n_id_vd_fil", "n_lines")
    return (branches.join(line_counts, "n_id_vd_fil", "left")
            .select(F.col("n_id_vd_fil").alias("receipt_id"), "n_branches",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines")))


def duplicate_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts (branch and number) that landed more than once, and how many versions differ."""
    raw = read_source(spark, source_dir, RECEIPTS, contracted=False)
    keyed = raw.filter(F.col("n_id_fil").isNotNull() & F.col("n_id_vd_fil").isNotNull())
    per_version = keyed.groupBy("n_id_fil", "n_id_vd_fil", "d_dt_vd", "v_cli_cod").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts_ingest").alias("_first"), F.max("ts_ingest").alias("_last"))
    return (per_version.groupBy("n_id_fil", "n_id_vd_fil").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("_first").alias("first_ingest"), F.max("_last").alias("last_ingest"))
        .filter(F.col("n_rows") >= 2)
        .select(F.col("n_id_fil").alias("branch_id"), F.col("n_id_vd_fil").alias("receipt_id"),
                "n_rows", "n_versions", "first_ingest", "last_ingest"))


def order_link_multiplicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts by how many order links they have (0 included)."""
    receipts = read_source(spark, source_dir, RECEIPTS).filter(F.col("n_id_fil").isNotNull())
    links = read_source(spark, source_dir, ORDER_RECEIPTS)
    keys = ["n_id_fil", "n_id_vd_fil"]
    per_receipt = receipts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    per_link = key_counts(links, keys, "_links")
    return (per_receipt.join(per_link, keys, "left")
            .groupBy(F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"))
            .agg(F.sum("_n").cast("bigint").alias("n_receipts")))


def late_receipts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late receipts land after the sale, by sale month and lateness bucket."""
    raw = read_source(spark, source_dir, RECEIPTS, contracted=False)
    lag = F.datediff(utc_date("ts_ingest"), F.col("d_dt_vd"))
    bucket = (F.when(F.col("d_dt_vd").isNull(), "unknown").when(F.col("lag_days") <= 1, "on_time")
              .when(F.col("lag_days") <= 7, "2_to_7").when(F.col("lag_days") <= 30, "8_to_30")
              .otherwise("over_30"))
    return (raw.select(month_start("d_dt_vd").alias("sale_month"), lag.cast("int").alias("lag_days"), "d_dt_vd")
            .withColumn("bucket", bucket)
            .groupBy("sale_month", "bucket")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("lag_days").alias("max_lag_days")))


def anonymous_share_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of receipts without a customer, per branch."""
    receipts = read_source(spark, source_dir, RECEIPTS).filter(F.col("n_id_fil").isNotNull())
    return (receipts.groupBy(F.col("n_id_fil").alias("branch_id"))
            .agg(F.count(F.lit(1)).alias("n_receipts"), F.count_if(F.col("v_cli_cod").isNull()).alias("n_anonymous"))
            .withColumn("anonymous_share", F.col("n_anonymous") / F.col("n_receipts")))


def id_case_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt customer ids that miss the customer export only by case or outer white space."""
    receipt_ids = (read_source(spark, source_dir, RECEIPTS).filter(F.col("v_cli_cod").isNotNull())
                   .groupBy("v_cli_cod").agg(F.count(F.lit(1)).alias("n_receipts")))
    shopper_ids = read_source(spark, source_dir, SHOPPERS).select("v_id_cli").dropna().distinct()
    unmatched = receipt_ids.join(shopper_ids.withColumnRenamed("v_id_cli", "v_cli_cod"), "v_cli_cod", "left_anti")
    candidates = (shopper_ids.groupBy(normalized_id("v_id_cli").alias("_norm"))
                  .agg(F.count(F.lit(1)).alias("n_candidates")))
    return (unmatched.withColumn("_norm", normalized_id("v_cli_cod"))
            .join(candidates, "_norm", "inner")
            .select("v_cli_cod", "n_receipts", "n_candidates"))


def cleaning_quarantine_rows(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The rows the cleaners drop, all source columns plus a reason, per source."""
    def dropped(spec, column):
        raw = read_source(spark, source_dir, spec, contracted=False)
        return raw.filter(F.col(column).isNull()).withColumn("reason", F.lit(f"null_{column}"))
    return {"shoppers": dropped(SHOPPERS, "v_id_cli"),
            "contact_consents": dropped(CONTACT_CONSENTS, "v_id_cli"),
            "receipts": dropped(RECEIPTS, "n_id_fil")}


QUARANTINE_REASONS = (("shoppers", "null_v_id_cli"), ("contact_consents", "null_v_id_cli"),
                      ("receipts", "null_n_id_fil"))


def quarantine_counts(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Stored quarantine rows counted per source and reason; every pair appears."""
    parts = []
    for table, reason in QUARANTINE_REASONS:
        stored = spark.read.parquet(f"{quarantine_dir.rstrip('/')}/{table}")
        parts.append(stored.agg(F.count_if(F.col("reason") == reason).alias("n_rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(reason).alias("reason"), "n_rows"))
    return stack(parts)


def basket_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt numbers by their number of item lines (0 when none)."""
    numbers = read_source(spark, source_dir, RECEIPTS).select("n_id_vd_fil").dropna().distinct()
    line_counts = key_counts(read_source(spark, source_dir, RECEIPT_LINES), "n_id_vd_fil", "_lines")
    return (numbers.join(line_counts, "n_id_vd_fil", "left")
            .groupBy(F.coalesce("_lines", F.lit(0)).cast(LongType()).alias("n_lines"))
            .agg(F.count(F.lit(1)).alias("n_receipts")))


def discount_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and value per discount type exactly as written."""
    lines = read_source(spark, source_dir, RECEIPT_LINES)
    return lines.groupBy(F.col("v_it_vd_conv").alias("discount_type")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("n_qtd"), F.lit(0)).cast("bigint").alias("n_units"),
        exact_sum(line_amount("n_vlr_vd", "n_qtd")).alias("value"))


def channel_gap_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why gold sale headers carry the channel they do.

    The gold fill writes N/I for three different gaps: a receipt without an order link,
    a link to an order that does not exist, and an order whose channel is null. One row
    per cause ('known', 'no_link', 'missing_order', 'null_channel') that occurs, with
    the number of gold headers (receipt rows times their link and order matches) and
    of distinct numbered receipts (branch and number) behind it. Links and orders are
    reduced to outcome counts per receipt before they meet the receipts.
    """
    sales, _, links, orders = sal.processed_sales(spark, source_dir)
    per_order = orders.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count_if(F.col("channel").isNotNull()).alias("_known"), F.count_if(F.col("channel").isNull()).alias("_null"))
    keyed_links = links.filter(F.col("branch_id").isNotNull() & F.col("receipt_id").isNotNull())
    outcomes = (left_join(keyed_links, per_order, "order_id")
                .groupBy("branch_id", "receipt_id").agg(
                    F.coalesce(F.sum("_known"), F.lit(0)).cast("bigint").alias("known"),
                    F.coalesce(F.sum("_null"), F.lit(0)).cast("bigint").alias("null_channel"),
                    F.count_if(F.col("_known").isNull()).cast("bigint").alias("missing_order")))
    numbered, unnumbered = sal.split_numbered(sales)
    per_receipt = numbered.groupBy("branch_id", "receipt_id").agg(F.count(F.lit(1)).alias("_n"))
    linked = per_receipt.join(outcomes, ["branch_id", "receipt_id"], "left")
    cases = F.array(*[F.struct(F.lit(c).alias("cause"), F.col(c).alias("k"))
                      for c in ("known", "null_channel", "missing_order")])
    no_link = F.array(F.struct(F.lit("no_link").alias("cause"), F.lit(1).cast("bigint").alias("k")))
    exploded = linked.select("_n", F.explode(F.when(F.col("known").isNull(), no_link).otherwise(cases)).alias("c"))
    counted = exploded.filter(F.col("c.k") > 0).groupBy(F.col("c.cause").alias("cause")).agg(
        F.sum(F.col("_n") * F.col("c.k")).cast("bigint").alias("n_headers"),
        F.count(F.lit(1)).alias("n_receipts"))
    no_number = unnumbered.agg(F.count(F.lit(1)).alias("n_headers")).filter(F.col("n_headers") > 0).select(
        F.lit("no_link").alias("cause"), "n_headers", F.lit(0).cast("bigint").alias("n_receipts"))
    return counted.unionByName(no_number).groupBy("cause").agg(
        F.sum("n_headers").cast("bigint").alias("n_headers"), F.sum("n_receipts").cast("bigint").alias("n_receipts"))


def customer_gold_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids whose gold rows outnumber their customer rows, and by how much.

    Gold repeats a customer once per consent row times once per address row; ids that
    repeat in several exports (placeholders such as 'unknown' or '') multiply. One row
    per such id with its rows in each processed table and its gold rows, computed from
    counts per id without building gold.
    """
    customers, consents, addresses = cust.processed_customers(spark, source_dir)
    per_customer = key_counts(customers, "customer_id", "n_customer_rows")
    joined = (per_customer.join(key_counts(consents, "customer_id", "n_consent_rows"), "customer_id", "left")
              .join(key_counts(addresses, "customer_id", "n_address_rows"), "customer_id", "left"))
    consent_rows = F.coalesce("n_consent_rows", F.lit(0))
    address_rows = F.coalesce("n_address_rows", F.lit(0))
    gold_rows = (F.col("n_customer_rows") * F.greatest(consent_rows, F.lit(1)) * F.greatest(address_rows, F.lit(1)))
    return joined.select("customer_id", "n_customer_rows", consent_rows.cast("bigint").alias("n_consent_rows"),
                         address_rows.cast("bigint").alias("n_address_rows"),
                         gold_rows.cast("bigint").alias("n_gold_rows")).filter(
        F.col("n_gold_rows") > F.col("n_customer_rows"))


CONSENT_CHANNELS = (("push", "b_push"), ("sms", "b_sms"), ("email", "b_email"), ("call", "b_call"))


def consent_gap_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each customer's consent flag reads as it does in customer gold, per channel.

    Gold shows false both for a refusal and for a missing answer. For every distinct
    processed customer id and channel the cause is 'granted' (some consent row says
    true), 'refused' (rows answer, none true), 'null_flag' (consent rows exist but all
    leave the flag empty) or 'no_consent_row'. One row per channel and cause that
    occurs, with the number of customers. Consent rows are reduced to one row per id
    before they meet the customers.
    """
    customers = cust.clean_customers(read_source(spark, source_dir, SHOPPERS)).select("customer_id").distinct()
    consents = read_source(spark, source_dir, CONTACT_CONSENTS).filter(F.col("v_id_cli").isNotNull())
    per_id = consents.groupBy(F.col("v_id_cli").alias("customer_id")).agg(
        F.lit(True).alias("_has_row"),
        *[agg for channel, column in CONSENT_CHANNELS for agg in (
            F.bool_or(F.col(column)).alias(f"_{channel}_any"),
            F.count(F.col(column)).alias(f"_{channel}_answers"))])
    joined = customers.join(per_id, "customer_id", "left")

    def cause(channel):
        return (F.when(F.col("_has_row").isNull(), "no_consent_row")
                .when(F.col(f"_{channel}_any"), "granted")
                .when(F.col(f"_{channel}_answers") > 0, "refused")
                .otherwise("null_flag"))

    causes = joined.select(F.explode(F.array(*[F.struct(F.lit(channel).alias("channel"), cause(channel).alias("cause"))
                                               for channel, _ in CONSENT_CHANNELS])).alias("c"))
    return causes.groupBy(F.col("c.channel").alias("channel"), F.col("c.cause").alias("cause")).agg(
        F.count(F.lit(1)).alias("n_customers"))
