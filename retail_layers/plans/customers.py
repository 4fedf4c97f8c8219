"""Customer domain: raw exports to processed customers, consents and addresses, and the
wide customer gold table.

Processed tables keep the raw rows (nothing is trimmed or deduplicated) under English
names. Gold is every cleaned customer left-joined to its consent rows and address
rows; matches multiply, so a customer with two consent rows and three addresses has
six gold rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from retail_layers.functions.columns import NOT_INFORMED, age_in_years
from retail_layers.operators.cleaning import conform, drop_null_keys, fill_defaults, fill_nulls_by_type
from retail_layers.operators.joins import enrich
from retail_layers.sources.tables import (
    CONTACT_CONSENTS, SHOPPER_ADDRESSES, SHOPPERS, read_source,
)

# Reference date of the age column in every published report.
REPORT_AS_OF = "2025-04-01"

CUSTOMER_COLUMNS = {"v_id_cli": "customer_id", "d_dt_nasc": "birth_date", "v_sx_cli": "sex",
                    "n_est_cvl": "marital_status"}
CONSENT_COLUMNS = {"v_id_cli": "customer_id", "b_push": "consent_push", "b_sms": "consent_sms",
                   "b_email": "consent_email", "b_call": "consent_call"}
ADDRESS_COLUMNS = {"v_id_cli": "customer_id", "v_uf": "state", "v_lcl": "city"}

CONSENT_FLAGS = ("consent_push", "consent_sms", "consent_email", "consent_call")
GOLD_COLUMNS = ("customer_id", "birth_date", "age", "sex", "state", "city", "marital_status",
                "consent_call", "consent_sms", "consent_email", "consent_push")


def clean_customers(raw: DataFrame, as_of=None) -> DataFrame:
    """Rename, drop null ids, default a missing sex to N/I, derive age.

    ``marital_status`` keeps its numeric type, so the text default leaves it null.
    Age is ``year(as_of) - year(birth_date)`` (current date when ``as_of`` is None).
    """
    df = drop_null_keys(conform(raw, CUSTOMER_COLUMNS), "customer_id")
    df = fill_defaults(df, {"sex": NOT_INFORMED, "marital_status": NOT_INFORMED})
    return df.withColumn("age", age_in_years("birth_date", as_of))


def clean_consents(raw: DataFrame) -> DataFrame:
    """Rename, drop null ids, read a missing consent flag as refusal (false).

    Flags delivered as text (JSON inference can produce that) are converted with
    ``try_cast``, so unreadable values also become false.
    """
    df = drop_null_keys(conform(raw, CONSENT_COLUMNS), "customer_id")
    df = df.select("customer_id", *[df[c].try_cast("boolean").alias(c) for c in CONSENT_FLAGS])
    return fill_defaults(df, {c: False for c in CONSENT_FLAGS})


def clean_addresses(raw: DataFrame) -> DataFrame:
    """Rename id, state and city; nothing is dropped, so null ids stay."""
    return conform(raw, ADDRESS_COLUMNS)


def customer_gold_typed(customers: DataFrame, consents: DataFrame, addresses: DataFrame) -> DataFrame:
    """The gold join before the final fill, with source types kept.

    Placeholder ids such as 'unknown' repeat in every export and multiply; ``enrich``
    splits them over many tasks.
    """
    return enrich(customers, [consents, addresses], "customer_id").select(*GOLD_COLUMNS)


def customer_gold(customers: DataFrame, consents: DataFrame, addresses: DataFrame) -> DataFrame:
    """Processed customers with consents and addresses, every gap filled.

    Flags default to false; every other column becomes text with N/I for null.
    """
    return fill_nulls_by_type(customer_gold_typed(customers, consents, addresses))


def delivered_consents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The consent export in the form it was delivered: Parquet, else JSON Lines."""
    try:
        return read_source(spark, source_dir, CONTACT_CONSENTS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_source(spark, source_dir, CONTACT_CONSENTS, format="json")


def load_raw_customers(spark: SparkSession, source_dir: str, consent_format: str | None = None):
    """The three raw customer sources, read by contract; the delivered file decides on the
    format of the consents unless it is given."""
    return (read_source(spark, source_dir, SHOPPERS),
            read_source(spark, source_dir, CONTACT_CONSENTS, format=consent_format) if consent_format
            else delivered_consents(spark, source_dir),
            read_source(spark, source_dir, SHOPPER_ADDRESSES))


def processed_customers(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF):
    """Cleaned customers, consents and addresses straight from the raw sources."""
    shoppers, consents, addresses = load_raw_customers(spark, source_dir)
    return clean_customers(shoppers, as_of), clean_consents(consents), clean_addresses(addresses)


def run_clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed customers from the shopper export (age as of the report date)."""
    return clean_customers(read_source(spark, source_dir, SHOPPERS), REPORT_AS_OF)


def run_clean_consents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed consents from the consent export."""
    return clean_consents(read_source(spark, source_dir, CONTACT_CONSENTS))


def run_clean_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed addresses from the address export."""
    return clean_addresses(read_source(spark, source_dir, SHOPPER_ADDRESSES))


def run_customer_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer gold table, composed lazily from the raw sources."""
    return customer_gold(*processed_customers(spark, source_dir))
