"""Monthly receipt loads with a ledger of what each one changed.

The folder that the caller names holds the receipts table twice (``receipts_0``, ``receipts_1``) and the
``ledger``. A load merges one month into a new copy of the table, over the copy that is not
current. Its ledger row then names that copy as the current one: writing this single row commits
the table and the record of the load at once. A load that stops earlier leaves both as they were,
and the next run repeats it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.functions.columns import NOT_INFORMED, month_start, utc_date
from retail_layers.plans.history import RECEIPT_KEY, RECEIPT_ORDER, read_if_stored, receipts_state_view
from retail_layers.session import fresh_dir
from retail_layers.sources.tables import RECEIPTS, bucket_count, read_source, store_bucketed

COUNTS = ["n_landed", "n_rejected", "n_inserted", "n_changed", "n_unchanged", "n_stored"]
LEDGER = "load_month date, " + ", ".join(f"{name} long" for name in COUNTS) + ", copy int"


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per loaded month; none before the first load."""
    ledger = read_if_stored(spark, f"{root}/ledger")
    return spark.createDataFrame([], LEDGER) if ledger is None else ledger


def read_loaded(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored latest version of every receipt, None before the first load."""
    last = read_ledger(spark, root).orderBy(F.desc("load_month")).first()
    return None if last is None else spark.read.parquet(f"{root}/receipts_{last['copy']}")


def merge_month(stored: DataFrame | None, landed: DataFrame) -> DataFrame:
    """Latest version of every receipt, stored or landed, with the ``change`` that this load made.

    The landed rows are first reduced to one version a receipt. Only these are shuffled where the stored
    table is bucketed by receipt. ``change`` is null for receipts that did not land.
    """
    version = F.struct(*RECEIPT_ORDER)
    merged = landed.dropna(subset=RECEIPT_KEY).groupBy(*RECEIPT_KEY).agg(F.max(version).alias("new"))
    if stored is None:
        merged = merged.withColumn("before", F.lit(None).cast(merged.schema["new"].dataType))
    else:
        merged = stored.select(*RECEIPT_KEY, version.alias("before")).join(merged, RECEIPT_KEY, "full_outer")
    merged = merged.withColumn("version", F.greatest("new", "before"))

    def published(side: str):
        return F.struct(f"{side}.d_dt_vd", F.coalesce(f"{side}.v_cli_cod", F.lit(NOT_INFORMED)))

    change = (F.when(F.col("new").isNull(), None).when(F.col("before").isNull(), "inserted")
              .when(published("version") == published("before"), "unchanged").otherwise("changed"))
    return merged.select(*RECEIPT_KEY, "version.*", change.alias("change"))


def load_months(spark: SparkSession, root: str, receipts: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Merge every landed month after the last recorded one (up to that of ``until``), oldest first.

    A month is loaded once, so load it when it is over. Returns the ledger.
    """
    month = month_start(utc_date("ts_ingest"))
    ledger = read_ledger(spark, root)
    last = ledger.orderBy(F.desc("load_month")).first()
    copy, after = (1, None) if last is None else (last["copy"], last.load_month)
    stored = None if last is None else spark.read.parquet(f"{root}/receipts_{copy}")
    buckets = bucket_count(spark)
    rejected = F.count_if(F.col("n_id_fil").isNull() | F.col("n_id_vd_fil").isNull())
    months = receipts.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("landed"), rejected.alias("rejected"))
    for load in months.orderBy("month").collect():  # one row a month
        if (after and load.month <= after) or (until and load.month > until):
            continue
        copy = 1 - copy
        merged = merge_month(stored, receipts.filter(month == F.lit(load.month)))
        stored = store_bucketed(spark, merged, f"{root}/receipts_{copy}", RECEIPT_KEY, buckets,
                                placed=stored is not None, mode="overwrite")
        counts = stored.agg(
            *[F.count_if(F.col("change") == change) for change in ("inserted", "changed", "unchanged")],
            F.count(F.lit(1))).first()
        row = (load.month, load.landed, load.rejected, *counts, copy)
        spark.createDataFrame([row], LEDGER).coalesce(1).write.mode("append").parquet(f"{root}/ledger")
    return read_ledger(spark, root).select("load_month", *COUNTS)


def loaded_receipts(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored receipts in their published form, None before the first load."""
    stored = read_loaded(spark, root)
    return None if stored is None else receipts_state_view(stored)


def receipts_load_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load landed receipts month by month into a stored table and report what each load changed."""
    return load_months(spark, fresh_dir(spark, "receipt-loads"),
                       read_source(spark, source_dir, RECEIPTS, contracted=False))
