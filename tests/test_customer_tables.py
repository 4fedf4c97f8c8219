"""Erasure, load ledger, sketches, single views and recommendations. Rows built here are made up."""

import datetime as dt
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from retail_layers.plans import receipt_loads, recommendations, returns, single_view, sketches
from retail_layers.plans.analytics import latest_receipts, purchases
from retail_layers.plans.history import RECEIPT_KEY
from retail_layers.session import checkpoint_root
from retail_layers.sources.tables import RECEIPT_LINES, bucket_count, read_source, store_bucketed

RECEIPT_DDL = "d_dt_vd date, n_id_fil bigint, n_id_vd_fil bigint, v_cli_cod string, ts_ingest timestamp"


class Stopped(Exception):
    pass


def _dir(spark, name):
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


# ---------------------------------------------------------------- erasure


WANT = [("customers", 5, 2, 0, 3), ("sales", 5, 0, 2, 5)]
CLEAN = {"customers": [("bob", 3), ("unknown", 4), (None, 5)],
         "sales": [("N/I", 1), ("N/I", 2), ("bob", 3), ("unknown", 4), (None, 5)]}


# ---------------------------------------------------------------- load ledger

def _landed(spark):
    t, day = dt.datetime, dt.date(2024, 1, 1)
    return spark.createDataFrame([
        (day, 1, 7, "a", t(2024, 1, 2)), (day, 1, 7, "a", t(2024, 1, 2)), (day, None, 7, "a", t(2024, 1, 3)),
        (day, 1, 8, None, t(2024, 1, 31, 23)), (day, 1, 7, "b", t(2024, 2, 1)), (day, 1, 8, "N/I", t(2024, 2, 2)),
        (day, 2, 7, "c", t(2024, 4, 1))], RECEIPT_DDL)


LEDGER = [(dt.date(2024, 1, 1), 4, 1, 2, 0, 0, 2), (dt.date(2024, 2, 1), 2, 0, 0, 1, 1, 2),
          (dt.date(2024, 4, 1), 1, 0, 1, 0, 0, 3)]


def test_loads_continue_and_repeat_without_change(spark):
    root, landed = _dir(spark, "loads"), _landed(spark)
    assert receipt_loads.loaded_receipts(spark, root) is None
    assert _rows(receipt_loads.load_months(spark, root, landed, until=dt.date(2024, 2, 9))) == LEDGER[:2]
    for _ in range(2):
        assert _rows(receipt_loads.load_months(spark, root, landed)) == LEDGER
        assert _rows(receipt_loads.loaded_receipts(spark, root)) == _rows(latest_receipts(landed))
    assert receipt_loads.load_months(spark, _dir(spark, "loads"), landed.limit(0)).count() == 0


def test_a_load_moves_only_landed_receipts(spark):
    landed = _landed(spark)
    stored = store_bucketed(spark, receipt_loads.merge_month(None, landed), _dir(spark, "stored"), RECEIPT_KEY,
                            bucket_count(spark))
    plan = receipt_loads.merge_month(stored, landed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_stop_before_the_ledger_records_the_month_once(spark, monkeypatch):
    root, landed = _dir(spark, "loads"), _landed(spark)
    receipt_loads.load_months(spark, root, landed, until=dt.date(2024, 1, 31))
    before = _rows(receipt_loads.loaded_receipts(spark, root))
    write = type(landed.write).parquet

    def stop(writer, path, *args, **options):
        if path.endswith("/ledger"):
            raise Stopped
        return write(writer, path, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(type(landed.write), "parquet", stop)
        with pytest.raises(Stopped):
            receipt_loads.load_months(spark, root, landed)
    assert _rows(receipt_loads.loaded_receipts(spark, root)) == before
    assert _rows(receipt_loads.load_months(spark, root, landed)) == LEDGER


# ---------------------------------------------------------------- sketches

def test_estimates_come_from_merged_sketches_alone(spark, data_root):
    receipts = spark.read.parquet(f"{data_root}/sf0.01/receipts.parquet")
    source, path = _dir(spark, "receipts"), _dir(spark, "sketches")
    receipts.write.parquet(source)
    landed = spark.read.parquet(source)
    for part in (0, 1):  # two loads share most months
        sketches.store_sketches(landed.filter(F.pmod(F.hash("n_id_vd_fil"), F.lit(2)) == part), path)
    receipts.limit(0).write.mode("overwrite").parquet(source)
    known = receipts.dropna(subset=["n_id_fil", "d_dt_vd", "v_cli_cod"]).select(
        F.col("n_id_fil").alias("branch_id"), F.trunc("d_dt_vd", "month").alias("month"), "v_cli_cod").toPandas()
    known["at"] = [m.year * 12 + m.month for m in known["month"]]
    merged = sketches.read_sketches(spark, path)
    found = sketches.monthly_estimates(merged).filter(F.col("branch_id") % 10 == 1).collect()
    errors = []
    for row in found:
        branch, at = known[known.branch_id == row.branch_id], row.month.year * 12 + row.month.month
        for first, estimate in ((at, row.n_month_est), (at - 11, row.n_year_est), (0, row.n_to_date_est)):
            exact = branch[(branch["at"] <= at) & (branch["at"] >= first)].v_cli_cod.nunique()
            errors.append(abs(estimate / exact - 1))
    assert len(found) > 300 and max(errors) <= 0.15
    assert sum(error <= 0.05 for error in errors) >= 0.95 * len(errors)
    span = known[known["month"].between(dt.date(2024, 3, 1), dt.date(2024, 9, 1)) & known.branch_id.isin([1001, 1002])]
    estimate = sketches.distinct_customers(merged, dt.date(2024, 3, 1), dt.date(2024, 9, 1), [1001, 1002])
    assert abs(estimate / span.v_cli_cod.nunique() - 1) < 0.05
    assert sketches.distinct_customers(merged, branches=[-1]) == 0


# ---------------------------------------------------------------- single views

def test_case_and_blanks_of_ids_change_nothing(spark, data_root):
    tables = [spark.read.parquet(f"{data_root}/odd/{name}.parquet")
              for name in ("shoppers", "contact_consents", "shopper_addresses")]
    receipts = latest_receipts(spark.read.parquet(f"{data_root}/odd/receipts.parquet"))
    plain = single_view.single_view(*tables, receipts)
    dressed = F.concat(F.lit("\t "), F.translate("v_id_cli", "abcdef", "ABCDEF"), F.lit("\r\n"))
    other = single_view.single_view(*(t.withColumn("v_id_cli", dressed) for t in tables), receipts)
    assert plain.exceptAll(other).isEmpty() and other.exceptAll(plain).isEmpty()


def test_line_facts_add_up_to_the_lines(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/receipt_lines.parquet")
    facts = single_view.sales_line_facts(spark, f"{data_root}/odd")
    assert facts.agg(F.count("*"), F.sum(F.col("unit_price") * F.col("quantity"))).first() == lines.agg(
        F.count("*"), F.sum(F.col("n_vlr_vd") * F.col("n_qtd"))).first()


# ---------------------------------------------------------------- returns and recommendations

def test_origin_of_a_return(spark):
    day = dt.date
    rows = [("a", 1, day(2024, 1, 1), 1, 10, 2, 0), ("a", 1, day(2024, 1, 5), 1, 11, 3, 1), ("a", 1, day(2024, 1, 5), 1, 9, 1, 0),
            ("a", 1, day(2024, 1, 9), 1, 12, 0, 4), ("a", 2, day(2024, 1, 9), 1, 12, 0, 1), ("b", 1, day(2024, 1, 9), 1, 13, 5, 5)]
    bought = spark.createDataFrame(rows, "customer_id string, item_id bigint, sale_date date, branch_id bigint, "
                                         "receipt_id bigint, sold bigint, returned bigint")
    found = {(r.receipt_id, r.item_id): (r.origin_receipt_id, r.units_bought, r.days_since)
             for r in returns.trace_returns(bought).collect()}
    assert found == {(11, 1): (9, 1, 0), (12, 1): (11, 3, 4), (12, 2): (None, None, None), (13, 1): (None, None, None)}


def test_recommendations_follow_common_buyers(spark):
    # 300 customers buy from items 0-19 and 300 from 20-39; all buy the bag, 99; one buys everything but item 7
    pick = np.random.default_rng(1)
    rows = [(f"c{c}", 20 * (c % 2) + int(i)) for c in range(600) for i in pick.choice(20, 6, replace=False)]
    rows += [(f"c{c}", 99) for c in range(600)] + [("all", i) for i in (*range(7), *range(8, 40), 99)]
    bought = spark.createDataFrame(rows, "customer_id string, item_id long").distinct()
    found = recommendations.recommend(bought, caution=1.0)
    assert found.join(bought, ["customer_id", "item_id"], "left_semi").isEmpty()
    ranks = found.groupBy("customer_id").agg(F.count("*"), F.count_distinct("item_id"), F.min("rank"), F.max("rank"))
    assert {tuple(r) for r in ranks.collect()} == {("all", 1, 1, 1, 1), *((f"c{c}", 10, 10, 1, 10) for c in range(600))}
    group = F.substring("customer_id", 2, 9).try_cast("int") % 2
    assert found.filter(F.floor(F.col("item_id") / 20) == group).count() > 0.9 * 6000


def test_candidates_of_a_customer_are_never_shuffled(spark):
    # item i is bought by all customers but every (i + 2)nd; with so few buyers nothing is associated
    rows = [(f"c{c}", i) for c in range(40) for i in range(12) if c % (i + 2)]
    bought = spark.createDataFrame(rows, "customer_id string, item_id long")
    found = recommendations.recommend(bought, top=3, known=5)
    assert "hashpartitioning(customer_id" not in found._jdf.queryExecution().executedPlan().toString()
    sellers = sorted(range(12), key=lambda item: (-sum(i == item for _, i in rows), item))
    want = {(customer, rank, item) for customer in {c for c, _ in rows}
            for rank, item in enumerate([i for i in sellers if (customer, i) not in set(rows)][:3], 1)}
    assert set(map(tuple, found.collect())) == want


def test_recommendations_hit_as_often_as_best_sellers(spark, data_root):
    source, day = f"{data_root}/sf0.01", dt.date(2025, 10, 2)
    lines = read_source(spark, source, RECEIPT_LINES)
    raw = spark.read.parquet(f"{source}/receipts.parquet").filter(F.col("d_dt_vd") <= F.lit(day))
    past = returns.bought_items(latest_receipts(raw).filter("customer_id != 'N/I'"), lines).select(
        "customer_id", "item_id").distinct().toPandas()
    later = returns.bought_items(purchases(spark, source).filter(F.col("sale_date") > F.lit(day)), lines)
    later = {(r.customer_id, r.item_id) for r in later.select("customer_id", "item_id").distinct().collect()}
    found = recommendations.recommend(spark.createDataFrame(past)).collect()
    counts = past.groupby("item_id").size()
    order = sorted(counts.index, key=lambda item: (-counts[item], item))
    best = 0
    for customer, items in past.groupby("customer_id").item_id:
        own, free = set(items), []
        for item in order:
            if item not in own:
                free.append(item)
                if len(free) == 10:
                    break
        best += sum((customer, item) in later for item in free)
    assert sum((r.customer_id, r.item_id) in later for r in found) >= 0.6 * best > 0
