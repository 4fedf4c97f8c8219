"""All data held about each customer, for those who ask for theirs.

Sales tables name a customer only on the receipt. A sale line, order link or order goes to a
customer if every receipt it may belong to is theirs; where a number is shared with somebody
else, or with nobody known, it is left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.functions.columns import customer_key
from retail_layers.operators.cleaning import drop_null_keys
from retail_layers.operators.joins import enrich, key_splits
from retail_layers.plans.erasure import PLACEHOLDERS
from retail_layers.session import fresh_dir
from retail_layers.sources.tables import RAW_SOURCES, read_source

#: What the export tells of each table: raw column and its name in the export.
FIELDS = {
    "shoppers": {"d_dt_nasc": "birth_date", "v_sx_cli": "sex", "n_est_cvl": "marital_status", "ts_ingest": "landed_at"},
    "contact_consents": {"b_push": "push", "b_sms": "sms", "b_email": "email", "b_call": "call"},
    "shopper_addresses": {"n_sq_end": "address_no", "v_lcl": "city", "v_uf": "state"},
    "receipts": {"d_dt_vd": "sale_date", "n_id_fil": "branch_id", "n_id_vd_fil": "receipt_id", "ts_ingest": "landed_at"},
    "receipt_lines": {"n_id_it": "item_id", "v_it_vd_conv": "discount_type", "n_vlr_vd": "unit_price",
                      "n_qtd": "quantity", "n_id_vd_fil": "receipt_id"},
    "order_receipts": {"n_id_vd_fil": "receipt_id", "n_id_pdd": "order_id", "n_id_fil": "branch_id"},
    "purchase_orders": {"v_cnl_orig_pdd": "channel", "n_id_pdd": "order_id"},
}
JSON_OPTIONS = {"compression": "gzip", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def only_customer(rows: DataFrame, key: str) -> DataFrame:
    """Keys whose rows all concern one customer, with that ``customer_id`` (null: nobody)."""
    return (drop_null_keys(rows, key).groupBy(key)
            .agg(F.min("customer_id").alias("customer_id"), F.max("customer_id").alias("_last"),
                 F.bool_and(F.col("customer_id").isNotNull()).alias("_known"))
            .filter("_known AND customer_id = _last").select(key, "customer_id"))


def customer_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored row that concerns a customer: ``customer_id``, ``source``, and the row's
    values in the struct column named after its table.

    ``tables`` are the raw tables by name. Ids that differ in case or outer white space are one.
    """
    def named(table: str, column: str) -> DataFrame:
        key = customer_key(column)
        return tables[table].withColumn("customer_id", F.when(~key.isin(*PLACEHOLDERS), key))

    def through(table: str, owners: DataFrame, key: str) -> DataFrame:
        return enrich(tables[table], [owners], key, key_splits([tables[table]], key))

    receipts = named("receipts", "v_cli_cod")
    by_receipt = only_customer(receipts, "n_id_vd_fil")
    links = through("order_receipts", by_receipt, "n_id_vd_fil")
    found = {
        "shoppers": named("shoppers", "v_id_cli"),
        "contact_consents": named("contact_consents", "v_id_cli"),
        "shopper_addresses": named("shopper_addresses", "v_id_cli"),
        "receipts": receipts,
        "receipt_lines": through("receipt_lines", by_receipt, "n_id_vd_fil"),
        "order_receipts": links,
        "purchase_orders": through("purchase_orders", only_customer(links, "n_id_pdd"), "n_id_pdd"),
    }
    parts = [drop_null_keys(rows, "customer_id").select(
        "customer_id", F.lit(name).alias("source"),
        F.struct(*[F.col(raw).alias(new) for raw, new in FIELDS[name].items()]).alias(name)) for name, rows in found.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def write_export(rows: DataFrame, path: str) -> DataFrame:
    """Write customers' rows as JSON Lines, compressed as they repeat every name, and return them as read from there.

    A customer's rows lie together; one with very many of them gets several files.
    """
    spread = F.xxhash64(*[c for c in rows.columns if c != "customer_id"])
    (rows.repartitionByRange("customer_id", spread).sortWithinPartitions("customer_id", "source")
     .write.options(**JSON_OPTIONS).json(path))
    return rows.sparkSession.read.schema(rows.schema).options(**JSON_OPTIONS, mode="FAILFAST").json(path)


def customer_data_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """All data held about each customer, written as JSON Lines they can take elsewhere."""
    tables = {spec.name: read_source(spark, source_dir, spec, contracted=False) for spec in RAW_SOURCES}
    return write_export(customer_rows(tables), fresh_dir(spark, "customer_export"))
