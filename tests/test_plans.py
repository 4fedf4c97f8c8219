"""Plan shapes the scale design relies on: built-in expressions only, pruned scans,
and the shared receipt shuffle of sales gold."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from retail_layers.jobs import JOBS
from retail_layers.plans import customers as cust
from retail_layers.plans import sales as sal

# Jobs that run Python by design (Spark ML fitting) or store tables before returning.
SKIP = {"consent_propensity", "customer_segments", "repurchase_prediction", "frequent_itemsets",
        "item_pair_affinity", "customers_raw_to_processed", "sales_raw_to_processed", "customer_gold_publish",
        "sales_gold_publish", "cleaning_quarantine", "legacy_calendar_roundtrip", "receipt_dedup_latest",
        "customer_latest_upsert", "customer_history_scd2", "receipts_incremental_append", "sales_gold_upsert",
        "receipts_load_ledger"}
PYTHON_NODES = re.compile(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def _conf(spark, **settings):
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("name", sorted(set(JOBS) - SKIP))
def test_batch_jobs_stay_in_the_jvm(spark, data_root, name):
    assert not PYTHON_NODES.search(_plan(JOBS[name](spark, f"{data_root}/sf0.001")))


def test_sales_gold_shares_the_receipt_shuffle_and_prunes_scans(spark, data_root):
    with _conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1",
                         "spark.sql.requireAllClusterKeysForCoPartition": "false"}):
        plan = _plan(sal.run_sales_gold(spark, f"{data_root}/sf0.01"))  # no receipt number stands out
    shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    # receipts and order channels by receipt number, links and orders by order id, lines by receipt number
    assert sorted(shuffles) == ["order_id", "order_id", "receipt_id", "receipt_id", "receipt_id"]
    receipts_scan = [line for line in plan.splitlines() if "receipts.parquet" in line]
    assert receipts_scan and all("ts_ingest" not in line for line in receipts_scan)
    assert "PushedFilters: [IsNotNull(n_id_fil), IsNotNull(n_id_vd_fil)]" in plan


def test_customer_gold_joins_each_table_once_on_key_and_cell(spark, data_root):
    with _conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = _plan(cust.run_customer_gold(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"SortMergeJoin \[customer_id#\d+, _cell#\d+\]", plan)) == 2
    assert len(re.findall(r"Exchange hashpartitioning\(customer_id#\d+, _cell#\d+", plan)) == 3


def test_sales_gold_spreads_the_lines_of_a_busy_receipt_number(spark):
    sales = spark.createDataFrame([(1, i, None, "c") for i in range(20)],
                                  "branch_id long, receipt_id long, sale_date date, customer_id string")
    line = "item_id long, discount_type string, unit_price decimal(18,2), quantity int, receipt_id long"
    items = spark.createDataFrame([(i, None, None, 1, max(0, i - 4000)) for i in range(4020)], line)
    links = spark.createDataFrame([], "receipt_id long, order_id long, branch_id long")
    orders = spark.createDataFrame([], "channel string, order_id long")
    with _conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        gold = sal.sales_gold(sales, orders, items, links)
        tasks = gold.filter("receipt_id = 0").groupBy(F.spark_partition_id()).count().collect()
    assert gold.count() == 4020 and len(tasks) == 4 and max(r["count"] for r in tasks) < 1500
