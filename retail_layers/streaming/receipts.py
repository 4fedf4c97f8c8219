"""Structured Streaming loads of the receipt landing folder.

Receipts land as Parquet files; each query reads the folder as a stream (oldest
files first), keeps its progress in a checkpoint folder and writes to an append-only
sink, so a query stopped at any point resumes where it left off without losing or
repeating rows. ``trigger_available_now`` drains what has landed and stops, which
suits scheduled runs; leave it off for a continuously running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from retail_layers.functions.columns import utc_midnight_seconds
from retail_layers.plans import sales as sal
from retail_layers.sources.tables import bucket_count, store_bucketed

RECEIPT_SCHEMA = StructType([
    StructField("d_dt_vd", DateType()), StructField("n_id_fil", LongType()),
    StructField("n_id_vd_fil", LongType()), StructField("v_cli_cod", StringType()),
    StructField("ts_ingest", TimestampType()),
])

# A receipt counts for its sale day while it lands before 00:00 UTC of that day plus this many days.
ON_TIME_DAYS = 8


def receipt_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The receipt landing folder as a stream, a bounded number of files per micro-batch."""
    return (spark.readStream.schema(RECEIPT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


def _start(writer, trigger_available_now: bool) -> StreamingQuery:
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- clean append

def start_clean_receipts(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                         trigger_available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Clean receipts as they land (as ``clean_sales``) and append them to processed sales."""
    cleaned = sal.clean_sales(receipt_stream(spark, landing_dir, files_per_trigger).select(*RECEIPT_SCHEMA.fieldNames()))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    return _start(writer, trigger_available_now)


# ---------------------------------------------------------------- sinks by micro-batch

def _write_by_batch(out_dir: str):
    """A sink that keeps each micro-batch in its own partition; a batch that is run again
    after a restart replaces its first attempt."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_dir))
    return write


# ---------------------------------------------------------------- first arrival

def start_receipt_dedup(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                        trigger_available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Pass only the first arrival of each receipt (branch and number), dropping repeats,
    re-sends and later corrections. ``read_first_arrivals`` gives the rows passed.

    Landing files are read oldest first, so a receipt's earliest landed row is in the
    first micro-batch that contains the receipt; within it the least row by landing
    time, sale date and customer (nulls first) is passed. The state of a receipt holds the
    times of the first and last micro-batch with it: where they differ, it was passed before.
    """
    arrivals = (receipt_stream(spark, landing_dir, files_per_trigger)
                .filter(F.col("n_id_fil").isNotNull() & F.col("n_id_vd_fil").isNotNull())
                .withColumn("_batch_time", F.current_timestamp())
                .groupBy("n_id_fil", "n_id_vd_fil")
                .agg(F.min(F.struct("ts_ingest", "d_dt_vd", "v_cli_cod")).alias("_row"),
                     F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last")))
    write = _write_by_batch(sink_dir)

    def pass_new(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("_first") == F.col("_last"))
        write(new.select("_row.d_dt_vd", "n_id_fil", "n_id_vd_fil", "_row.v_cli_cod", "_row.ts_ingest"), batch_id)

    return _start(arrivals.writeStream.outputMode("update").foreachBatch(pass_new)
                  .option("checkpointLocation", checkpoint_dir), trigger_available_now)


def read_first_arrivals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The first arrival of every receipt passed so far."""
    return spark.read.parquet(sink_dir).select(*RECEIPT_SCHEMA.fieldNames())


# ---------------------------------------------------------------- live totals

def _on_time():
    """True when a receipt lands before 00:00 UTC of its sale day plus ``ON_TIME_DAYS``."""
    return F.unix_seconds("ts_ingest") < utc_midnight_seconds("d_dt_vd", ON_TIME_DAYS)


def start_branch_daily_totals(spark: SparkSession, landing_dir: str, out_dir: str,
                              trigger_available_now: bool = True,
                              files_per_trigger: int = 1) -> tuple[StreamingQuery, StreamingQuery]:
    """Live receipt and customer counts per branch and sale day, plus a late-rows table.

    Rows landing on or after 00:00 UTC of the sale day plus eight days are late: they go to
    ``<out_dir>/late`` and are not counted. Each micro-batch adds its receipts per branch, day
    and customer under ``<out_dir>/counts``; ``read_branch_daily_totals`` sums them. No state is
    kept, so rows may land in any order.
    """
    stream = receipt_stream(spark, landing_dir, files_per_trigger).filter(
        F.col("n_id_fil").isNotNull() & F.col("d_dt_vd").isNotNull())
    on_time = F.coalesce(_on_time(), F.lit(False))
    late_query = _start(stream.filter(~on_time).writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", f"{out_dir}/_checkpoints/late")
                        .option("path", f"{out_dir}/late"), trigger_available_now)
    write = _write_by_batch(f"{out_dir}/counts")

    def add_counts(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy(F.col("n_id_fil").alias("branch_id"), F.col("d_dt_vd").alias("sale_date"), "v_cli_cod")
              .agg(F.count(F.lit(1)).alias("n_receipts")), batch_id)

    totals_query = _start(stream.filter(on_time).writeStream.foreachBatch(add_counts)
                          .option("checkpointLocation", f"{out_dir}/_checkpoints/totals"), trigger_available_now)
    return late_query, totals_query


def read_branch_daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals per branch and sale day over all micro-batches so far."""
    by_customer = (spark.read.parquet(f"{out_dir}/counts").groupBy("branch_id", "sale_date", "v_cli_cod")
                   .agg(F.sum("n_receipts").alias("n_receipts")))
    return by_customer.groupBy("branch_id", "sale_date").agg(
        F.sum("n_receipts").alias("n_receipts"), F.count("v_cli_cod").alias("n_customers"))


# ---------------------------------------------------------------- gold enrichment

def bucketed_by_receipt(spark: SparkSession, df: DataFrame, path: str, buckets: int) -> DataFrame:
    """Store a lookup bucketed by receipt number (see ``store_bucketed``)."""
    return store_bucketed(spark, df, path, "receipt_id", buckets)


def start_sales_gold_enrich(spark: SparkSession, landing_dir: str, items: DataFrame, links: DataFrame,
                            orders: DataFrame, sink_dir: str, checkpoint_dir: str, lookup_dir: str | None = None,
                            buckets: int | None = None, trigger_available_now: bool = True,
                            files_per_trigger: int = 1) -> StreamingQuery:
    """Gold sale lines built as receipts land: each receipt joined to the order and line
    tables (complete before the stream starts) exactly as the batch gold table is.

    With ``lookup_dir`` the link channels and the sale items are first stored there,
    bucketed by receipt number, so each micro-batch shuffles only its own receipts
    instead of the whole line table. There are as many ``buckets`` as shuffle partitions
    unless given.
    """
    channels = sal.link_channels(links, orders)
    if lookup_dir is None:
        return start_sales_gold_enrich_from(spark, landing_dir, items, channels, sink_dir, checkpoint_dir,
                                            bucketed=False, trigger_available_now=trigger_available_now,
                                            files_per_trigger=files_per_trigger)
    buckets = buckets or bucket_count(spark)
    channels = bucketed_by_receipt(spark, channels, f"{lookup_dir}/channels", buckets)
    items = bucketed_by_receipt(spark, items, f"{lookup_dir}/items", buckets)
    return start_sales_gold_enrich_from(spark, landing_dir, items, channels, sink_dir, checkpoint_dir,
                                        trigger_available_now=trigger_available_now,
                                        files_per_trigger=files_per_trigger)


def start_sales_gold_enrich_from(spark: SparkSession, landing_dir: str, items: DataFrame, channels: DataFrame,
                                 sink_dir: str, checkpoint_dir: str, bucketed: bool = True,
                                 trigger_available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Gold enrichment from stored lookups: sale items and link channels, bucketed by
    receipt number when ``bucketed`` (see ``bucketed_by_receipt``)."""
    sales = sal.clean_sales(receipt_stream(spark, landing_dir, files_per_trigger).select(*RECEIPT_SCHEMA.fieldNames()))
    gold = sal.fill_channel(sal.gold_from_channels(sales, channels, items, cluster=not bucketed))
    writer = (gold.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    return _start(writer, trigger_available_now)
