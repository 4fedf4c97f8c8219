"""Stored layers, snapshots, incremental loads and streams: reruns change nothing and
restarts neither lose nor repeat rows. Rows built here are made up for the tests."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from retail_layers import jobs
from retail_layers.plans import customers, history
from retail_layers.plans import sales as sal
from retail_layers.session import checkpoint_root
from retail_layers.sources.tables import bucket_count, store_bucketed
from retail_layers.streaming import receipts as stream

RECEIPT_DDL = "d_dt_vd date, n_id_fil bigint, n_id_vd_fil bigint, v_cli_cod string, ts_ingest timestamp"


def _dir(spark, name):
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_latest_upsert_is_idempotent_and_keeps_latest(spark):
    root = _dir(spark, "latest")
    t = dt.datetime
    made_up = spark.createDataFrame([
        (dt.date(2024, 1, 1), 1, 7, "a", t(2024, 1, 2)),
        (dt.date(2024, 1, 1), 1, 7, "b", t(2024, 1, 5)),
        (dt.date(2024, 1, 3), 1, 8, None, t(2024, 1, 4)),
        (dt.date(2024, 1, 3), 1, 8, "c", t(2024, 1, 4)),
        (dt.date(2024, 1, 3), None, 9, "d", t(2024, 1, 4)),
    ], RECEIPT_DDL)
    history.upsert_receipts(spark, root, made_up.limit(2))
    history.upsert_receipts(spark, root, made_up)
    once = _rows(history.read_snapshot(spark, root))
    history.upsert_receipts(spark, root, made_up)
    assert _rows(history.read_snapshot(spark, root)) == once
    view = {(r.branch_id, r.receipt_id): r.customer_id for r in
            history.receipts_state_view(history.read_snapshot(spark, root)).collect()}
    assert view == {(1, 7): "b", (1, 8): "c"}


def test_incremental_append_resumes_without_gaps_or_repeats(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/receipts.parquet")
    root = _dir(spark, "incremental")
    micros = raw.agg(F.min(F.unix_micros("ts_ingest")), F.max(F.unix_micros("ts_ingest"))).first()
    middle = (micros[0] + micros[1]) // 2
    history.append_new_receipts(spark, root, raw, middle)
    history.append_new_receipts(spark, root, raw, middle)
    history.append_new_receipts(spark, root, raw)
    history.append_new_receipts(spark, root, raw)
    assert _rows(history.read_appended_sales(spark, root)) == _rows(sal.clean_sales(raw))


def test_incremental_append_is_exact_after_a_stop(spark, monkeypatch):
    t = dt.datetime
    day = dt.date(2024, 1, 1)
    # made-up receipts: two land, the run stops before storing its mark, one more lands
    rows = [(day, 1, i, "a", t(2024, 1, 1 + i)) for i in range(1, 4)]
    root = _dir(spark, "stopped")
    first, every = (spark.createDataFrame(rows[:n], RECEIPT_DDL) for n in (2, 3))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(RuntimeError):
            history.append_new_receipts(spark, root, first)
    history.append_new_receipts(spark, root, every)
    assert _rows(history.read_appended_sales(spark, root)) == _rows(sal.clean_sales(every))


def test_gold_upsert_of_the_same_batch_changes_nothing(spark):
    day, landed = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    # made-up receipts, two of them equal and without a number
    batch = spark.createDataFrame([(day, 1, 7, "a", landed), (day, 1, None, "b", landed), (day, 1, None, "b", landed)],
                                  RECEIPT_DDL)
    items = spark.createDataFrame([(1, None, None, 2, 7)], "item_id bigint, discount_type string, "
                                  "unit_price decimal(18,2), quantity int, receipt_id bigint")
    channels = sal.link_channels(spark.createDataFrame([], "receipt_id bigint, order_id bigint, branch_id bigint"),
                                 spark.createDataFrame([], "channel string, order_id bigint"))
    root = _dir(spark, "gold")
    once = _rows(history.upsert_sales_gold(spark, root, batch, items, channels))
    assert len(once) == 3
    assert _rows(history.upsert_sales_gold(spark, root, batch, items, channels)) == once


def test_gold_upsert_replaces_only_receipts_that_land_again(spark):
    day, t = dt.date(2024, 1, 1), dt.datetime
    # made-up receipts: 7 is corrected, 8 lands again in an older version, 9 is new, 6 stays away
    first = [(day, 1, n, "a", t(2024, 1, 3)) for n in (6, 7, 8)]
    second = [(day, 1, 7, "b", t(2024, 1, 5)), (day, 1, 8, "b", t(2024, 1, 1)), (day, 1, 9, "b", t(2024, 1, 5))]
    items = spark.createDataFrame([(i, None, None, 1, n) for n in (6, 7, 9) for i in (1, 2)], "item_id bigint, "
                                  "discount_type string, unit_price decimal(18,2), quantity int, receipt_id bigint")
    channels = spark.createDataFrame([(1, 7, "web")], "branch_id bigint, receipt_id bigint, channel string")
    root = _dir(spark, "gold")
    items, channels = (store_bucketed(spark, df, f"{root}/lookup/{name}", "receipt_id", bucket_count(spark))
                       for name, df in (("items", items), ("channels", channels)))
    for rows in (first, second):
        gold = history.upsert_sales_gold(spark, root, spark.createDataFrame(rows, RECEIPT_DDL), items, channels, bucketed=True)
    assert sorted((r.receipt_id, r.item_id or 0, r.customer_id, r.channel) for r in gold.collect()) == [
        (6, 1, "a", "N/I"), (6, 2, "a", "N/I"), (7, 1, "b", "web"), (7, 2, "b", "web"), (8, 0, "a", "N/I"),
        (9, 1, "b", "N/I"), (9, 2, "b", "N/I")]
    marks = {r.n_id_vd_fil: (r.landed, r.known) for r in history.read_snapshot(spark, f"{root}/receipts").collect()}
    assert marks == {6: (False, True), 7: (True, True), 8: (True, True), 9: (True, False)}


def test_late_export_splits_a_confirmed_version(spark):
    ddl = "v_id_cli string, d_dt_nasc date, v_sx_cli string, n_est_cvl int, ts_ingest timestamp"
    root = _dir(spark, "late_export")
    for sex, days in (("F", (1, 5)), ("M", (3,))):  # made-up: M lands after both F rows
        rows = [("a", None, sex, 1, dt.datetime(2024, 1, day)) for day in days]
        found = history.merge_history(spark, root, spark.createDataFrame(rows, ddl))
    assert [r.sex for r in found.orderBy("valid_from").collect()] == ["F", "M", "F"]


def test_landing_time_is_pushed_into_the_scan(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/receipts.parquet")
    plan = raw.filter(history.landed_between("ts_ingest", 1_700_000_000_000_000))._jdf.queryExecution().toString()
    assert "GreaterThan(ts_ingest" in plan


def test_rows_landing_out_of_order_are_counted(spark):
    landing, out = _dir(spark, "landing"), _dir(spark, "totals")
    day = dt.date(2024, 1, 1)
    for landed in (dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 10)):
        _land(spark, landing, [(day, 1, 7, "a", landed)])
        for query in stream.start_branch_daily_totals(spark, landing, out):
            query.awaitTermination()
    assert [tuple(r) for r in stream.read_branch_daily_totals(spark, out).collect()] == [(1, day, 2, 1)]
    assert spark.read.parquet(f"{out}/late").count() == 1


def test_history_marks_one_current_version_per_customer(spark, data_root):
    out = history.customer_history_scd2(spark, f"{data_root}/sf0.001")
    per = out.groupBy("customer_id").agg(F.count_if("is_current").alias("c"), F.count_if(F.col("valid_to").isNull()).alias("o"))
    assert per.filter("c != 1 OR o != 1").count() == 0


def _land(spark, landing, rows):
    spark.createDataFrame(rows, RECEIPT_DDL).coalesce(1).write.mode("append").parquet(landing)


def test_streams_restart_without_loss_or_repeats(spark):
    t = dt.datetime
    d = dt.date
    first = [(d(2024, 1, 1), 1, 7, "a", t(2024, 1, 1, 20)), (d(2024, 1, 1), 1, 7, "a", t(2024, 1, 1, 20)),
             (d(2024, 1, 1), None, 3, "z", t(2024, 1, 1, 21)), (d(2024, 1, 1), 2, 9, None, t(2024, 1, 2, 1))]
    second = [(d(2024, 1, 1), 1, 7, "b", t(2024, 1, 3)), (d(2024, 1, 1), 2, 10, "c", t(2024, 1, 12)),
              (d(2024, 1, 2), 2, 11, "c", t(2024, 1, 3))]
    landing, out = _dir(spark, "landing"), _dir(spark, "stream")
    # made-up order links, orders and lines for the gold enrichment
    links = spark.createDataFrame([(7, 70, 1), (10, 100, 2)], "receipt_id bigint, order_id bigint, branch_id bigint")
    orders = spark.createDataFrame([("APP", 70)], "channel string, order_id bigint")
    items = spark.createDataFrame([(1, None, None, 2, 7), (2, "X", None, 1, 7), (3, None, None, 1, 11)],
                                  "item_id bigint, discount_type string, unit_price decimal(18,2), quantity int, "
                                  "receipt_id bigint")
    _land(spark, landing, first)
    stream.start_sales_gold_enrich(spark, landing, items, links, orders, f"{out}/gold", f"{out}/gold_cp",
                                   lookup_dir=f"{out}/lookup", buckets=4).awaitTermination()
    stream.start_clean_receipts(spark, landing, f"{out}/clean", f"{out}/clean_cp").awaitTermination()
    stream.start_receipt_dedup(spark, landing, f"{out}/dedup", f"{out}/dedup_cp").awaitTermination()
    for q in stream.start_branch_daily_totals(spark, landing, f"{out}/totals"):
        q.awaitTermination()
    _land(spark, landing, second)
    stream.start_sales_gold_enrich(spark, landing, items, links, orders, f"{out}/gold", f"{out}/gold_cp",
                                   lookup_dir=f"{out}/lookup2", buckets=4).awaitTermination()
    stream.start_clean_receipts(spark, landing, f"{out}/clean", f"{out}/clean_cp").awaitTermination()
    stream.start_receipt_dedup(spark, landing, f"{out}/dedup", f"{out}/dedup_cp").awaitTermination()
    for q in stream.start_branch_daily_totals(spark, landing, f"{out}/totals"):
        q.awaitTermination()
    clean = spark.read.parquet(f"{out}/clean")
    assert clean.count() == 6
    dedup = {(r.n_id_fil, r.n_id_vd_fil): r.v_cli_cod for r in stream.read_first_arrivals(spark, f"{out}/dedup").collect()}
    assert dedup == {(1, 7): "a", (2, 9): None, (2, 10): "c", (2, 11): "c"}
    totals = {(r.branch_id, r.sale_date): (r.n_receipts, r.n_customers)
              for r in stream.read_branch_daily_totals(spark, f"{out}/totals").collect()}
    assert totals == {(1, d(2024, 1, 1)): (3, 2), (2, d(2024, 1, 1)): (1, 0), (2, d(2024, 1, 2)): (1, 1)}
    assert spark.read.parquet(f"{out}/totals/late").count() == 1
    all_rows = spark.createDataFrame(first + second, RECEIPT_DDL)
    want = sal.sales_gold(sal.clean_sales(all_rows.drop("ts_ingest")), orders.select(
        "channel", "order_id"), items, links.select("receipt_id", "order_id", "branch_id"))
    assert _rows(spark.read.parquet(f"{out}/gold")) == _rows(want)


def test_stages_run_one_by_one_from_the_command_line(spark, data_root, monkeypatch):
    layers, source = _dir(spark, "layers"), _dir(spark, "delivery")
    for name in ("shoppers", "shopper_addresses"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/contact_consents.parquet").write.json(f"{source}/contact_consents.json")
    monkeypatch.setattr("retail_layers.session.build_session", lambda: spark)
    jobs.main(["customers_raw_to_processed", source, "--layers", layers, "--show", "1"])
    jobs.main(["customers_processed_to_gold", source, "--layers", layers, "--show", "1"])
    want = customers.run_customer_gold(spark, f"{data_root}/sf0.001").drop("birth_date")
    assert _rows(spark.read.parquet(f"{layers}/gold/customers").drop("birth_date")) == _rows(want)


def test_append_of_no_receipts_gives_an_empty_table(spark, data_root):
    source = _dir(spark, "nothing")
    receipts = spark.read.parquet(f"{data_root}/sf0.001/receipts.parquet")
    for rows in (receipts.limit(0), receipts.withColumn("n_id_fil", F.lit(None).cast("bigint"))):
        rows.write.mode("overwrite").parquet(f"{source}/receipts.parquet")
        found = history.receipts_incremental_append(spark, source)
        assert found.count() == 0 and found.columns == ["sale_date", "branch_id", "receipt_id", "customer_id"]


def test_bucketed_tables_leave_the_catalog_but_keep_their_buckets(spark):
    rows = spark.range(1000).withColumnRenamed("id", "receipt_id")
    stored = store_bucketed(spark, rows, _dir(spark, "buckets"), "receipt_id", bucket_count(spark))
    assert not [t for t in spark.catalog.listTables() if "bucketed" in t.name]
    other = rows.selectExpr("receipt_id", "receipt_id * 2 AS x").repartition(3)
    joined = other.hint("merge").join(stored, "receipt_id")
    assert joined.count() == 1000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    spark.conf.set("spark.sql.shuffle.partitions", "400000")
    try:
        assert bucket_count(spark) == 100_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
