"""Stored tables that change as exports land: latest-version upserts, customer history
(SCD type 2), incremental receipt loads and the gold sale-line upsert.

Tables that are merged are kept as numbered snapshots (``<root>/version_<n>``) with a
small commit log beside them (``<root>/_log``). A merge reads the current snapshot,
combines it with the new rows and writes the next snapshot; only after that write
succeeds is its number appended to the log. Readers follow the log, so a job that
dies mid-write leaves the previous snapshot current and a rerun simply writes the
same snapshot again. No table is ever overwritten while a plan reads it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.functions.columns import NOT_INFORMED, age_in_years
from retail_layers.operators.cleaning import drop_null_keys
from retail_layers.operators.dedup import pick_per_key
from retail_layers.operators.windows import neighbour_values
from retail_layers.plans import sales as sal
from retail_layers.plans.customers import REPORT_AS_OF
from retail_layers.session import fresh_dir
from retail_layers.sources.tables import RECEIPTS, SHOPPERS, bucket_count, read_source, store_bucketed

RECEIPT_KEY = ["n_id_fil", "n_id_vd_fil"]
RECEIPT_ORDER = ["ts_ingest", "d_dt_vd", "v_cli_cod"]
CUSTOMER_ORDER = ["ts_ingest", "d_dt_nasc", "v_sx_cli", "n_est_cvl"]


# ---------------------------------------------------------------- snapshots

def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, None before its first write; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def current_version(spark: SparkSession, root: str) -> int | None:
    """Number of the last committed snapshot of a table, None before the first."""
    log = read_if_stored(spark, f"{root}/_log")
    if log is None:
        return None
    return log.agg(F.max("version")).first()[0]


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The current snapshot of a table, None before the first commit."""
    version = current_version(spark, root)
    return None if version is None else spark.read.parquet(f"{root}/version_{version}")


def commit_snapshot(spark: SparkSession, root: str, df: DataFrame, landed: int | None = None) -> int:
    """Write ``df`` as the next snapshot and record it in the log, with the greatest
    landing time it covers (``landed``, epoch microseconds) where that matters."""
    version = (current_version(spark, root) or 0) + 1
    df.write.mode("overwrite").parquet(f"{root}/version_{version}")
    spark.createDataFrame([(version, landed)], "version long, landed long").write.mode("append").parquet(f"{root}/_log")
    return version


def landed_until(spark: SparkSession, root: str) -> int | None:
    """Greatest landing time covered by the committed snapshots of a table, or None."""
    log = read_if_stored(spark, f"{root}/_log")
    return None if log is None else log.agg(F.max("landed")).first()[0]


def landed_between(column: str, after: int | None, until: int | None = None) -> Column:
    """True for rows landed after one time and up to another (epoch microseconds).

    None sets no limit; without a lower one, rows that lack a landing time belong too. The
    bare column is compared, so Parquet skips row groups that landed earlier.
    """
    early = F.lit(True) if until is None else F.col(column) <= F.timestamp_micros(F.lit(until))
    return early | F.col(column).isNull() if after is None else (F.col(column) > F.timestamp_micros(F.lit(after))) & early


def merge_latest(spark: SparkSession, root: str, batch: DataFrame, keys, order) -> DataFrame:
    """Upsert ``batch`` into the stored table at ``root``: one row per key, the greatest by
    ``order`` (then by the other columns) among stored and new rows. Null keys are dropped.

    Merging rows already merged leaves the table's rows unchanged.
    """
    current = read_snapshot(spark, root)
    combined = batch if current is None else current.unionByName(batch)
    commit_snapshot(spark, root, pick_per_key(combined, keys, order))
    return read_snapshot(spark, root)


def ingest_batches(df: DataFrame, ts_column: str, n_batches: int) -> list[DataFrame]:
    """Split rows into ``n_batches`` consecutive landing-time ranges, as if a full export
    had landed in batches. Rows with equal landing time stay in the same batch."""
    if n_batches == 1:
        return [df]
    lo, hi = df.agg(F.min(F.unix_micros(ts_column)), F.max(F.unix_micros(ts_column))).first()
    if lo is None:
        return [df]
    cuts = [None, *(lo + (hi - lo) * i // n_batches for i in range(1, n_batches)), None]
    return [df.filter(landed_between(ts_column, after, until)) for after, until in zip(cuts, cuts[1:])]


# ---------------------------------------------------------------- receipts

def receipts_state_view(state: DataFrame) -> DataFrame:
    """Stored latest receipts in their published form."""
    return state.select(F.col("d_dt_vd").alias("sale_date"), F.col("n_id_fil").alias("branch_id"),
                        F.col("n_id_vd_fil").alias("receipt_id"),
                        F.coalesce("v_cli_cod", F.lit(NOT_INFORMED)).alias("customer_id"),
                        F.col("ts_ingest").alias("ingested_at"))


def upsert_receipts(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge raw receipt rows into the stored latest-receipts table keyed by branch and number."""
    rows = batch.select("n_id_fil", "n_id_vd_fil", "ts_ingest", "d_dt_vd", "v_cli_cod")
    return merge_latest(spark, root, rows, RECEIPT_KEY, RECEIPT_ORDER)


def receipt_dedup_latest(spark: SparkSession, source_dir: str, n_batches: int = 3) -> DataFrame:
    """Latest version of every receipt, upserted into a stored table in landing-time batches."""
    root = fresh_dir(spark, "receipts_latest")
    raw = read_source(spark, source_dir, RECEIPTS, contracted=False)
    for batch in ingest_batches(raw, "ts_ingest", n_batches):
        upsert_receipts(spark, root, batch)
    return receipts_state_view(read_snapshot(spark, root))


# ---------------------------------------------------------------- customers

def customers_state_view(state: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    """Stored latest customers in their published (cleaned) form."""
    return state.select(F.col("v_id_cli").alias("customer_id"), F.col("d_dt_nasc").alias("birth_date"),
                        F.coalesce("v_sx_cli", F.lit(NOT_INFORMED)).alias("sex"),
                        F.col("n_est_cvl").alias("marital_status"),
                        age_in_years("d_dt_nasc", as_of).alias("age"),
                        F.col("ts_ingest").alias("updated_at"))


def upsert_customers(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge raw customer export rows into the stored customer table keyed by id."""
    rows = batch.select("v_id_cli", "ts_ingest", "d_dt_nasc", "v_sx_cli", "n_est_cvl")
    return merge_latest(spark, root, rows, ["v_id_cli"], CUSTOMER_ORDER)


def customer_latest_upsert(spark: SparkSession, source_dir: str, n_batches: int = 3) -> DataFrame:
    """Latest version of every customer, upserted into a stored table in landing-time batches."""
    root = fresh_dir(spark, "customers_latest")
    raw = read_source(spark, source_dir, SHOPPERS, contracted=False)
    for batch in ingest_batches(raw, "ts_ingest", n_batches):
        upsert_customers(spark, root, batch)
    return customers_state_view(read_snapshot(spark, root))


HISTORY_ATTRS = ["birth_date", "sex", "marital_status"]


def history_versions(observations: DataFrame) -> DataFrame:
    """Versions of each customer's attributes from timed observations.

    ``observations``: customer_id, birth_date, sex, marital_status, valid_from. Rows are
    ordered by valid_from, then attributes (nulls first); a row equal to the one before
    it (nulls equal) is not a new version, and each version is valid until the next.
    Exact repeats are removed first. Neighbouring rows are found per customer and hour
    of valid_from (``neighbour_values``), so a customer id with a very long history is
    spread over many tasks.
    """
    obs = observations.filter(F.col("customer_id").isNotNull()).distinct()
    order = ["valid_from", *HISTORY_ATTRS]
    hour = F.date_trunc("hour", "valid_from")
    with_prev = neighbour_values(obs, ["customer_id"], order, HISTORY_ATTRS, hour, previous=True, name="_prev")
    current = F.struct(*[F.col(c) for c in HISTORY_ATTRS])
    kept = with_prev.filter(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(current)).drop("_prev")
    with_next = neighbour_values(kept, ["customer_id"], order, ["valid_from"], hour, previous=False, name="_next")
    return with_next.select("customer_id", *HISTORY_ATTRS, "valid_from",
                            F.col("_next.valid_from").alias("valid_to"), F.col("_next").isNull().alias("is_current"))


def export_observations(shoppers: DataFrame) -> DataFrame:
    """Raw customer export rows as timed attribute observations."""
    return shoppers.select(F.col("v_id_cli").alias("customer_id"), F.col("d_dt_nasc").alias("birth_date"),
                           F.col("v_sx_cli").alias("sex"), F.col("n_est_cvl").alias("marital_status"),
                           F.col("ts_ingest").alias("valid_from"))


def merge_history(spark: SparkSession, root: str, export: DataFrame) -> DataFrame:
    """Merge a new customer export into the stored history.

    Every observation is kept in ``<root>/observations``: an export that lands late can
    split a version that earlier repeats had confirmed. Customers absent from the export
    keep their versions untouched; those in it are sequenced anew from all they have.
    Merging an export again changes nothing, as equal observations count once.
    """
    current = read_snapshot(spark, root)
    new = export_observations(export).filter(F.col("customer_id").isNotNull()).distinct()
    new.write.mode("append").parquet(f"{root}/observations")
    observed = spark.read.schema(new.schema).parquet(f"{root}/observations")
    if current is None:
        merged = history_versions(observed)
    else:
        touched = new.select("customer_id").distinct()
        merged = current.join(touched, "customer_id", "left_anti").unionByName(
            history_versions(observed.join(touched, "customer_id", "left_semi")))
    commit_snapshot(spark, root, merged)
    return read_snapshot(spark, root)


def customer_history_scd2(spark: SparkSession, source_dir: str, n_batches: int = 3) -> DataFrame:
    """Customer attribute history with validity intervals, merged batch by batch."""
    root = fresh_dir(spark, "customer_history")
    raw = read_source(spark, source_dir, SHOPPERS, contracted=False)
    for batch in ingest_batches(raw, "ts_ingest", n_batches):
        merge_history(spark, root, batch)
    return read_snapshot(spark, root).select(
        "customer_id", *HISTORY_ATTRS, "valid_from", "valid_to", "is_current")


# ---------------------------------------------------------------- incremental loads

BEFORE_ALL = -(1 << 62)  # names the partition of the first load


def high_water_mark(spark: SparkSession, root: str):
    """Greatest landing time loaded into the table at ``root`` (epoch microseconds), or None."""
    marks = read_if_stored(spark, f"{root}/_marks")
    if marks is None:
        return None
    return marks.agg(F.max("mark")).first()[0]


def append_new_receipts(spark: SparkSession, root: str, receipts: DataFrame, until_micros: int | None = None):
    """Load receipts landed after the stored mark (and up to ``until_micros``) into
    processed sales, then advance the mark to the greatest landing time loaded.

    Each run writes its rows into the partition named after the mark it started from
    (``loaded_after``), and records the new mark once that write has succeeded. A run that
    stops in between leaves the mark as it was, so the next run replaces that very
    partition, with whatever has landed meanwhile: every row is loaded exactly once.
    """
    mark = high_water_mark(spark, root)
    receipts = receipts.filter(F.col("n_id_fil").isNotNull())
    landed = receipts.filter(landed_between("ts_ingest", mark, until_micros))
    new_mark = landed.agg(F.max(F.unix_micros("ts_ingest"))).first()[0]
    if new_mark is None:
        return mark
    # rows that land while this run writes wait for the next one
    cleaned = sal.clean_sales(receipts.filter(landed_between("ts_ingest", mark, new_mark)))
    (cleaned.withColumn("loaded_after", F.lit(BEFORE_ALL if mark is None else mark))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("loaded_after").parquet(f"{root}/sales"))
    spark.createDataFrame([(new_mark,)], "mark long").write.mode("append").parquet(f"{root}/_marks")
    return new_mark


def read_appended_sales(spark: SparkSession, root: str) -> DataFrame | None:
    """Processed sales loaded so far (only partitions whose new mark was recorded), None before any."""
    mark = high_water_mark(spark, root)
    if mark is None:
        return None
    sales = spark.read.parquet(f"{root}/sales")
    return sales.filter(F.col("loaded_after") < F.lit(mark)).drop("loaded_after")


def receipts_incremental_append(spark: SparkSession, source_dir: str, n_batches: int = 3) -> DataFrame:
    """Processed sales loaded incrementally above a stored high-water mark.

    The receipt export is loaded in landing-time batches, then once more with nothing
    new, and the stored table is returned.
    """
    root = fresh_dir(spark, "sales_incremental")
    raw = read_source(spark, source_dir, RECEIPTS, contracted=False)
    bounds = raw.agg(F.min(F.unix_micros("ts_ingest")), F.max(F.unix_micros("ts_ingest"))).first()
    lo, hi = bounds
    if lo is not None:
        for i in range(1, n_batches + 1):
            append_new_receipts(spark, root, raw, lo + (hi - lo) * i // n_batches)
        append_new_receipts(spark, root, raw)
    loaded = read_appended_sales(spark, root)
    return sal.clean_sales(raw.limit(0)) if loaded is None else loaded


# ---------------------------------------------------------------- gold upsert

def merge_landed(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Like ``upsert_receipts``, and mark the receipts of this batch.

    ``landed`` is true for receipts in the batch, ``known`` for those stored before it. Callers
    find what a batch touched and replaces by these marks, without joining it to the table again.
    """
    current = read_snapshot(spark, root)
    columns = [*RECEIPT_KEY, *RECEIPT_ORDER]
    rows = batch.select(*columns, F.lit(True).alias("landed"), F.lit(False).alias("known"))
    if current is not None:
        rows = rows.unionByName(current.select(*columns, F.lit(False).alias("landed"), F.lit(True).alias("known")))
    merged = drop_null_keys(rows, RECEIPT_KEY).groupBy(*RECEIPT_KEY).agg(
        F.max(F.struct(*RECEIPT_ORDER)).alias("latest"), F.max("landed").alias("landed"), F.max("known").alias("known"))
    commit_snapshot(spark, root, merged.select(*RECEIPT_KEY, "latest.*", "landed", "known"))
    return read_snapshot(spark, root)


def upsert_sales_gold(spark: SparkSession, root: str, batch: DataFrame, items: DataFrame,
                      channels: DataFrame, bucketed: bool = False) -> DataFrame:
    """Merge newly landed receipt rows into the stored gold sale lines.

    ``channels`` are the order links with their channels (``sales.link_channels``).
    The latest version of each receipt is kept in ``<root>/receipts``. Every receipt
    key in the batch has its gold rows replaced by those of its latest version.
    Receipts without a number cannot be superseded: they are appended if they landed
    after all rows merged before, so merging a batch again changes nothing.
    With ``bucketed`` (lookups stored by ``store_bucketed`` on the receipt number) each
    batch shuffles only its own receipts to meet the line table.
    """
    touched = merge_landed(spark, f"{root}/receipts", batch).filter("landed")
    latest = touched.select("d_dt_vd", "n_id_fil", "n_id_vd_fil", "v_cli_cod")
    merged_until = landed_until(spark, f"{root}/gold")
    unnumbered = batch.filter(F.col("n_id_fil").isNotNull() & F.col("n_id_vd_fil").isNull()
                              & landed_between("ts_ingest", merged_until))
    landed = batch.agg(F.max(F.unix_micros("ts_ingest"))).first()[0]
    sales = sal.clean_sales(latest.unionByName(unnumbered.select("d_dt_vd", "n_id_fil", "n_id_vd_fil", "v_cli_cod")))
    new_rows = sal.fill_channel(sal.gold_from_channels(sales, channels, items, cluster=not bucketed))
    current = read_snapshot(spark, f"{root}/gold")
    # gold is written after the receipts, so only receipts known before can have rows there; few
    # land again, and a hash table of them spares sorting the gold rows
    replaced = touched.filter("known").select(F.col("n_id_fil").alias("branch_id"), F.col("n_id_vd_fil").alias("receipt_id"))
    kept = None if current is None else current.join(replaced.hint("shuffle_hash"), ["branch_id", "receipt_id"], "left_anti")
    merged = new_rows if kept is None else kept.select(*sal.GOLD_COLUMNS).unionByName(new_rows)
    commit_snapshot(spark, f"{root}/gold", merged, max(filter(None, (landed, merged_until)), default=None))
    return read_snapshot(spark, f"{root}/gold")


def sales_gold_upsert(spark: SparkSession, source_dir: str, n_batches: int = 3) -> DataFrame:
    """Gold sale lines kept current as corrected receipts land, batch by batch.

    The line table and the link channels are stored once, bucketed by receipt number, and
    reused by every batch.
    """
    buckets = bucket_count(spark)
    root = fresh_dir(spark, "sales_gold_current")
    _, items, links, orders = sal.processed_sales(spark, source_dir)
    items = store_bucketed(spark, items, f"{root}/lookup/items", "receipt_id", buckets)
    channels = store_bucketed(spark, sal.link_channels(links, orders), f"{root}/lookup/channels", "receipt_id",
                              buckets)
    raw = read_source(spark, source_dir, RECEIPTS, contracted=False)
    for batch in ingest_batches(raw, "ts_ingest", n_batches):
        upsert_sales_gold(spark, root, batch, items, channels, bucketed=True)
    return read_snapshot(spark, f"{root}/gold").select(*sal.GOLD_COLUMNS)
