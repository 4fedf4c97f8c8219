"""Table contracts and the readers and writers that enforce them.

A contract is the ordered list of column names a job expects from a source. Reading
by contract projects exactly those columns (so Parquet scans are pruned to them) and
fails with the missing names when a source lacks one. Types are taken from the file.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retail_layers.session import fresh_dir

log = logging.getLogger(__name__)


class ContractError(ValueError):
    """A source lacks columns its contract names."""


@dataclass(frozen=True)
class TableSpec:
    """A raw source: its file name, format and contracted columns in order."""

    name: str
    columns: tuple[str, ...]
    format: str = "parquet"


# Contracted raw columns per source, in the order the cleaners read them.
SHOPPERS = TableSpec("shoppers", ("v_id_cli", "d_dt_nasc", "v_sx_cli", "n_est_cvl"))
CONTACT_CONSENTS = TableSpec("contact_consents", ("v_id_cli", "b_push", "b_sms", "b_email", "b_call"))
SHOPPER_ADDRESSES = TableSpec("shopper_addresses", ("v_id_cli", "v_lcl", "v_uf"))
RECEIPTS = TableSpec("receipts", ("d_dt_vd", "n_id_fil", "n_id_vd_fil", "v_cli_cod"))
PURCHASE_ORDERS = TableSpec("purchase_orders", ("v_cnl_orig_pdd", "n_id_pdd"))
RECEIPT_LINES = TableSpec("receipt_lines", ("n_id_it", "v_it_vd_conv", "n_vlr_vd", "n_qtd", "n_id_vd_fil"))
ORDER_RECEIPTS = TableSpec("order_receipts", ("n_id_vd_fil", "n_id_pdd", "n_id_fil"))

CUSTOMER_SOURCES = (SHOPPERS, CONTACT_CONSENTS, SHOPPER_ADDRESSES)
SALES_SOURCES = (RECEIPTS, RECEIPT_LINES, ORDER_RECEIPTS, PURCHASE_ORDERS)
RAW_SOURCES = CUSTOMER_SOURCES + SALES_SOURCES

LEGACY = "LEGACY"
CORRECTED = "CORRECTED"
_REBASE_WRITE_KEY = "spark.sql.parquet.datetimeRebaseModeInWrite"
_INT96_REBASE_WRITE_KEY = "spark.sql.parquet.int96RebaseModeInWrite"


def table_path(directory: str, name: str, extension: str = "parquet") -> str:
    """Path of a table stored as ``<directory>/<name>.<extension>``."""
    return f"{directory.rstrip('/')}/{name}.{extension}"


def require_columns(df: DataFrame, columns, source: str = "source") -> None:
    """Raise ContractError naming every contracted column the frame lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ContractError(f"{source} lacks contracted column(s): {', '.join(missing)}")


def read_table(spark: SparkSession, path: str, columns=None, format: str = "parquet",
               schema: StructType | None = None, calendar: str | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a table, optionally projected to contracted columns in order.

    ``format`` is any Spark source (``parquet``, ``json`` for JSON Lines, ...).
    ``calendar='LEGACY'`` reads Parquet dates written in the hybrid Julian/Gregorian
    calendar without shifting them.
    """
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    if calendar is not None and format == "parquet":
        reader = reader.option("datetimeRebaseMode", calendar).option("int96RebaseMode", calendar)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(path)
    if columns is None:
        return df
    require_columns(df, columns, path)
    return df.select(*columns)


def read_source(spark: SparkSession, directory: str, spec: TableSpec, contracted: bool = True,
                format: str | None = None) -> DataFrame:
    """Read a raw source from ``directory`` by its spec.

    ``format='json'`` reads the JSON Lines delivery of the source (``<name>.json``)
    with inferred types instead of the Parquet file.
    """
    fmt = format or spec.format
    extension = "json" if fmt == "json" else "parquet"
    return read_table(spark, table_path(directory, spec.name, extension),
                      spec.columns if contracted else None, format=fmt)


@contextmanager
def parquet_write_calendar(spark: SparkSession, calendar: str | None):
    """Temporarily set the calendar Parquet writes dates in, restoring it after.

    Spark takes this from the session, not from writer options.
    """
    if calendar is None:
        yield
        return
    saved = {k: spark.conf.get(k, None) for k in (_REBASE_WRITE_KEY, _INT96_REBASE_WRITE_KEY)}
    spark.conf.set(_REBASE_WRITE_KEY, calendar)
    spark.conf.set(_INT96_REBASE_WRITE_KEY, calendar)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", files: int | None = None,
                calendar: str | None = None, partition_by=None, format: str = "parquet") -> None:
    """Write a table; a full overwrite by default.

    ``files=n`` compacts the output to ``n`` data files with a shuffle, so the plan
    below keeps its parallelism and only the final write is narrowed (``coalesce``
    would pull the joins below it into ``n`` tasks too). Never write to a path the
    same plan reads. Failures are logged with the path and raised again.
    """
    if files is not None:
        df = df.repartition(files)
    writer = df.write.mode(mode).format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        with parquet_write_calendar(df.sparkSession, calendar if format == "parquet" else None):
            writer.save(path)
    except Exception:
        log.error("writing %s failed", path)
        raise
    log.info("wrote %s", path)


def store_once(rows: DataFrame, name: str) -> DataFrame:
    """Rows written once below the checkpoint folder; every later pass reads these."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


MOST_BUCKETS = 100_000  # more are refused by Spark


def bucket_count(spark: SparkSession) -> int:
    """As many buckets as the session has shuffle partitions, so that only the other side of a
    join moves; a session sized for more than Spark allows gets the most it does."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), MOST_BUCKETS)


def store_bucketed(spark: SparkSession, df: DataFrame, path: str, key: str | Sequence[str], buckets: int,
                   placed: bool = False, mode: str = "error") -> DataFrame:
    """Store ``df`` at ``path`` as a table bucketed and sorted by ``key``, and return it.

    Joins on ``key`` then read the table in place: only the other side is shuffled to
    match its buckets, which pays off when the table is joined again and again (each
    micro-batch of a stream, each batch of an upsert). Spark writes buckets for catalog tables
    only, so it is registered for the write and then dropped from the catalog; its files stay.
    With ``placed`` the rows are written where they are, as the result of a join with such a table
    is already divided like it. A table that lies at ``path`` is replaced only with ``mode='overwrite'``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    name = f"retail_layers_bucketed_{uuid.uuid4().hex[:12]}"
    df = df if placed else df.repartition(buckets, *keys)
    df.write.mode(mode).bucketBy(buckets, keys).sortBy(keys).option("path", path).saveAsTable(name)
    stored = spark.table(name)
    stored.schema  # resolves the table while the catalog still knows it
    spark.sql(f"DROP TABLE {name}")
    return stored
