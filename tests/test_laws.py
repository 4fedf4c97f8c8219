"""Invariants the reports promise, checked on the smallest sample and the odd sample."""

import os

import pytest
from pyspark.sql import functions as F

from retail_layers.jobs import JOBS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} sample")
    return path


def _raw(spark, source, name):
    return spark.read.parquet(f"{source}/{name}.parquet")


def test_quarantine_plus_cleaned_rows_equal_source(spark, source):
    counts = {r.table_name: r.n_rows for r in JOBS["cleaning_quarantine"](spark, source).collect()}
    assert counts["shoppers"] + JOBS["clean_customers"](spark, source).count() == _raw(spark, source, "shoppers").count()
    assert counts["contact_consents"] + JOBS["clean_consents"](spark, source).count() == \
        _raw(spark, source, "contact_consents").count()
    assert counts["receipts"] + JOBS["clean_sales"](spark, source).count() == _raw(spark, source, "receipts").count()


def test_clean_consents_never_null_and_true_only_where_source_true(spark, source):
    clean = JOBS["clean_consents"](spark, source)
    assert clean.filter(" OR ".join(f"{c} IS NULL" for c in clean.columns)).count() == 0
    raw_true = _raw(spark, source, "contact_consents").filter("v_id_cli IS NOT NULL").agg(
        *[F.count_if(F.col(c)).alias(c) for c in ("b_push", "b_sms", "b_email", "b_call")]).first()
    clean_true = clean.agg(*[F.count_if(F.col(f"consent_{c[2:]}")).alias(c)
                             for c in ("b_push", "b_sms", "b_email", "b_call")]).first()
    assert raw_true == clean_true


def test_histograms_sum_to_their_populations(spark, source):
    lengths = {r.table_name: r.n for r in JOBS["length_histogram"](spark, source).groupBy("table_name").agg(
        F.sum("n_rows").alias("n")).collect()}
    assert lengths["contact_consents"] == _raw(spark, source, "contact_consents").count()
    assert lengths["shopper_addresses"] == _raw(spark, source, "shopper_addresses").count()
    baskets = JOBS["basket_size_histogram"](spark, source).agg(F.sum("n_receipts")).first()[0]
    numbers = _raw(spark, source, "receipts").select("n_id_vd_fil").dropna().distinct().count()
    assert baskets == numbers
    links = JOBS["order_link_multiplicity"](spark, source).agg(F.sum("n_receipts")).first()[0]
    assert links == _raw(spark, source, "receipts").filter("n_id_fil IS NOT NULL").count()


def test_gold_tables_have_no_nulls_where_promised(spark, source):
    profile = JOBS["gold_null_profile"](spark, source)
    customers = profile.filter("table_name = 'customers_gold' AND n_null > 0").count()
    sales = profile.filter("table_name = 'sales_gold' AND column_name IN ('branch_id', 'customer_id', 'channel') "
                           "AND n_null > 0").count()
    assert customers == 0 and sales == 0


def test_profiles_and_gold_keep_row_counts(spark, source):
    gold = JOBS["sales_gold"](spark, source).count()
    assert JOBS["sales_with_customer_profile"](spark, source).count() == gold
    assert JOBS["sales_gold_publish"](spark, source).count() == gold
    counts = {(r.layer, r.table_name): r.n_rows for r in JOBS["layer_row_counts"](spark, source).collect()}
    assert counts[("gold", "sales_gold")] == gold
    assert counts[("gold", "customers_gold")] == JOBS["customer_gold"](spark, source).count()


def test_cohort_offset_zero_is_the_whole_cohort(spark, source):
    rows = JOBS["cohort_retention"](spark, source).filter("month_offset = 0").collect()
    assert rows and all(r.n_customers == r.cohort_size for r in rows)


def test_running_spend_ends_at_customer_totals(spark, source):
    spend = JOBS["customer_running_spend"](spark, source)
    last = spend.groupBy("customer_id").agg(F.max("purchase_no").alias("n"),
                                             F.max_by("running_amount", "purchase_no").alias("total"))
    rfm = JOBS["customer_rfm"](spark, source).select("customer_id", "frequency", "monetary")
    mismatched = last.join(rfm, "customer_id", "full").filter(
        "n IS NULL OR frequency IS NULL OR n != frequency OR total != monetary")
    assert mismatched.count() == 0


def test_first_arrival_and_latest_version_cover_the_same_receipts(spark, source):
    latest = JOBS["receipt_dedup_latest"](spark, source).select("branch_id", "receipt_id")
    keyed = _raw(spark, source, "receipts").filter("n_id_fil IS NOT NULL AND n_id_vd_fil IS NOT NULL").select(
        F.col("n_id_fil").alias("branch_id"), F.col("n_id_vd_fil").alias("receipt_id")).distinct()
    assert latest.count() == keyed.count() == latest.join(keyed, ["branch_id", "receipt_id"]).count()


def test_customer_history_has_one_open_version_per_customer(spark, source):
    history = JOBS["customer_history_scd2"](spark, source)
    per = history.groupBy("customer_id").agg(F.count_if("is_current").alias("c"),
                                             F.count_if(F.col("valid_to").isNull()).alias("o"))
    assert per.filter("c != 1 OR o != 1").count() == 0
    ids = _raw(spark, source, "shoppers").select("v_id_cli").dropna().distinct().count()
    assert per.count() == ids
