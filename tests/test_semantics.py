"""Hand-built edge cases of the cleaning, join and profiling rules. All rows here are
made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_layers.operators.cleaning import fill_defaults, fill_nulls_by_type
from retail_layers.operators.joins import complete_matches, enrich, key_splits, left_join, orphans
from retail_layers.operators.profiling import (
    character_probe, distinct_count, duplicate_check, id_audit, null_profile, pattern_violations,
)
from retail_layers.plans import customers as cust
from retail_layers.plans import sales as sal
from retail_layers.sources.tables import ContractError, read_table

D = dt.date
SHOPPER_DDL = "v_id_cli string, d_dt_nasc date, v_sx_cli string, n_est_cvl int"
CONSENT_DDL = "v_id_cli string, b_push boolean, b_sms boolean, b_email boolean, b_call boolean"
ADDRESS_DDL = "v_id_cli string, v_lcl string, v_uf string"
RECEIPT_DDL = "d_dt_vd date, n_id_fil bigint, n_id_vd_fil bigint, v_cli_cod string"
LINE_DDL = "n_id_it bigint, v_it_vd_conv string, n_vlr_vd decimal(18,2), n_qtd int, n_id_vd_fil bigint"
LINK_DDL = "n_id_vd_fil bigint, n_id_pdd bigint, n_id_fil bigint"
ORDER_DDL = "v_cnl_orig_pdd string, n_id_pdd bigint"


def test_age_ignores_birthday_and_can_be_negative(spark):
    raw = spark.createDataFrame([("a", D(2000, 12, 31), "F", 2), ("b", D(2030, 1, 1), None, None),
                                 ("c", None, "", 1), (None, D(1990, 1, 1), "M", 1)], SHOPPER_DDL)
    rows = {r.customer_id: r for r in cust.clean_customers(raw, "2025-04-01").collect()}
    assert set(rows) == {"a", "b", "c"}
    assert (rows["a"].age, rows["b"].age, rows["c"].age) == (25, -5, None)
    assert (rows["b"].sex, rows["c"].sex) == ("N/I", "")
    assert rows["b"].marital_status is None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_gold_fill_turns_values_into_text_in_both_ansi_modes(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        customers = cust.clean_customers(spark.createDataFrame(
            [("a", D(2000, 12, 31), "F", 2), ("b", None, None, None)], SHOPPER_DDL), "2025-04-01")
        consents = cust.clean_consents(spark.createDataFrame([("a", True, None, False, None)], CONSENT_DDL))
        addresses = cust.clean_addresses(spark.createDataFrame([("a", "Sao Paulo", "SP")], ADDRESS_DDL))
        gold = {r.customer_id: r for r in cust.customer_gold(customers, consents, addresses).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    a, b = gold["a"], gold["b"]
    assert (a.birth_date, a.age, a.marital_status, a.state) == ("2000-12-31", "25", "2", "SP")
    assert (a.consent_push, a.consent_sms, a.consent_email, a.consent_call) == (True, False, False, False)
    assert (b.birth_date, b.age, b.sex, b.state, b.city, b.marital_status) == ("N/I",) * 6
    assert (b.consent_push, b.consent_sms, b.consent_email, b.consent_call) == (False,) * 4


def test_text_default_on_number_keeps_null(spark):
    df = spark.createDataFrame([(None, None)], "n int, s string")
    row = fill_defaults(df, {"n": "N/I", "s": "N/I"}).first()
    assert row.n is None and row.s == "N/I"


def test_gold_multiplies_matches_and_keeps_unmatched(spark):
    customers = cust.clean_customers(spark.createDataFrame([("a", None, "F", 1)], SHOPPER_DDL))
    consents = cust.clean_consents(spark.createDataFrame(
        [("a", True, True, True, True), ("a", False, False, False, False), (None, True, True, True, True)],
        CONSENT_DDL))
    addresses = cust.clean_addresses(spark.createDataFrame(
        [("a", "X", "SP"), ("a", "Y", "RJ"), ("a", "Z", None), (None, "W", "MG")], ADDRESS_DDL))
    assert cust.customer_gold(customers, consents, addresses).count() == 6


def _sales_tables(spark, receipts, lines, links, orders):
    return (sal.clean_sales(spark.createDataFrame(receipts, RECEIPT_DDL)),
            sal.clean_orders(spark.createDataFrame(orders, ORDER_DDL)),
            sal.clean_sale_items(spark.createDataFrame(lines, LINE_DDL)),
            sal.clean_order_links(spark.createDataFrame(links, LINK_DDL)))


def test_sales_gold_joins_items_on_number_only(spark):
    receipts = [(D(2024, 1, 1), 1, 7, "c1"), (D(2024, 1, 2), 2, 7, None)]
    lines = [(10, None, Decimal("1.00"), 1, 7), (11, "PROMO", Decimal("2.50"), 2, 7)]
    sales, orders, items, links = _sales_tables(spark, receipts, lines, [], [])
    gold = sal.sales_gold(sales, orders, items, links).collect()
    assert len(gold) == 4
    assert {r.channel for r in gold} == {"N/I"}
    assert {r.customer_id for r in gold} == {"c1", "N/I"}


def test_sales_gold_repeats_lines_per_order_and_handles_null_keys(spark):
    receipts = [(D(2024, 1, 1), 1, 7, "c1"), (D(2024, 1, 1), None, 8, "c2"), (D(2024, 1, 1), 1, None, "c3")]
    lines = [(10, None, Decimal("1.00"), 1, 7), (11, None, Decimal("1.00"), 1, 7), (12, None, None, None, None)]
    links = [(7, 100, 1), (7, 101, 1), (None, 102, 1)]
    orders = [("APP", 100), (None, 101), ("WEB", None)]
    sales, orders_df, items, links_df = _sales_tables(spark, receipts, lines, links, orders)
    gold = sal.sales_gold(sales, orders_df, items, links_df).collect()
    numbered = [r for r in gold if r.receipt_id == 7]
    assert len(numbered) == 4
    assert sorted(r.channel for r in numbered) == ["APP", "APP", "N/I", "N/I"]
    unnumbered = [r for r in gold if r.receipt_id is None]
    assert len(unnumbered) == 1 and unnumbered[0].item_id is None and unnumbered[0].channel == "N/I"
    assert all(r.branch_id is not None for r in gold)


def test_left_join_keeps_null_keyed_rows_without_matching(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (None, "y")], "k int, w string")
    rows = sorted(left_join(left, right, "k").collect(), key=lambda r: r.v)
    assert [(r.k, r.v, r.w) for r in rows] == [(1, "a", "x"), (None, "b", None)]


def test_orphans_and_complete_matches_count_without_expanding(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",), ("z",)], "id string")
    b = spark.createDataFrame([("x",), ("x",), ("x",), ("y",), (None,)], "id string")
    c = spark.createDataFrame([("x",), ("y",), ("y",)], "id string")
    assert sorted(r.id for r in orphans(a, b, "id").collect()) == ["z"]
    row = complete_matches([a, b, c], "id").first()
    assert (row.n_rows, row.n_customers) == (2 * 3 * 1 + 1 * 1 * 2, 2)


def test_null_profile_counts_nulls_not_blanks_or_nan(spark):
    df = spark.createDataFrame([("", float("nan")), (None, None), ("N/I", 1.0)], "s string, d double")
    rows = {r.column_name: r for r in null_profile(df, "t").collect()}
    assert (rows["s"].n_null, rows["d"].n_null, rows["s"].n_rows) == (1, 1, 3)
    assert rows["s"].data_type == "string" and rows["d"].data_type == "double"
    empty = null_profile(spark.createDataFrame([], "s string"), "e").first()
    assert (empty.n_rows, empty.n_null) == (0, 0)


def test_duplicates_and_distinct_count_nulls_as_one_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "k string")
    assert distinct_count(df, "k").first().n_distinct == 2
    row = duplicate_check(df).first()
    assert (row.n_rows, row.n_distinct, row.has_duplicates) == (4, 2, True)
    empty = duplicate_check(spark.createDataFrame([], "k string")).first()
    assert (empty.n_rows, empty.n_distinct, empty.has_duplicates) == (0, 0, False)


def test_hex_id_rule_and_probes(spark):
    ids = ["0123456789abcdefABCD", "0123456789abcdefABC", None, "0123456789abcdefABCD\n",
           "0123456789abcdefABCD ", "0123456789abcdefABCD\r", "12345678901", "unknown", ""]
    df = spark.createDataFrame([(i,) for i in ids], "v string")
    assert pattern_violations(df, "v").first().n_violations == 5
    ends = ["\n", "\r", "\r\n", "\u0085", "\u2028", "\u2029", "\n\n", "\n\r", "\x0b", " \n"]
    ended = spark.createDataFrame([(ids[0] + end,) for end in ends], "v string")
    assert pattern_violations(ended, "v").first().n_violations == 4
    assert id_audit(ended, "v").first().n_violations == 9
    audit = id_audit(df, "v").first()
    assert (audit.n_rows, audit.n_null_id, audit.n_distinct_id, audit.n_violations) == (9, 1, 9, 6)
    assert (audit.n_no_letter, audit.n_no_digit) == (2, 2)
    probe = spark.createDataFrame([("123",), ("abc",), (None,), ("é1",)], "v string")
    got = [(r.value, r.first_letter, r.first_digit) for r in character_probe(probe, "v").collect()]
    assert got == [("123", "", "1"), ("abc", "a", ""), (None, None, None), ("é1", "", "1")]


def test_contract_read_names_missing_columns_and_ignores_extras(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([("a", 1, 2)], "v_id_cli string, extra int, n_est_cvl int").write.parquet(path)
    with pytest.raises(ContractError, match="d_dt_nasc"):
        read_table(spark, path, ["v_id_cli", "d_dt_nasc", "n_est_cvl"])
    assert read_table(spark, path, ["n_est_cvl", "v_id_cli"]).columns == ["n_est_cvl", "v_id_cli"]


def test_fill_nulls_by_type_is_idempotent(spark):
    df = spark.createDataFrame([(None, None, None)], "a string, b boolean, c date")
    once = fill_nulls_by_type(df)
    assert once.collect() == fill_nulls_by_type(once).collect()
    assert once.first() == ("N/I", False, "N/I")


def test_consent_flags_read_as_text_become_false_when_unreadable(spark):
    raw = spark.createDataFrame([("a", "true", "maybe", None, "false")],
                                "v_id_cli string, b_push string, b_sms string, b_email string, b_call string")
    row = cust.clean_consents(raw).first()
    assert (row.consent_push, row.consent_sms, row.consent_email, row.consent_call) == (True, False, False, False)


def test_sales_gold_plan_has_no_python_and_pushes_null_filters(spark, data_root):
    gold = sal.run_sales_gold(spark, f"{data_root}/sf0.001")
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(n_id_fil), IsNotNull(n_id_vd_fil)]" in plan or "IsNotNull(n_id_fil)" in plan


def test_enrich_from_a_lookup_equals_plain_left_join(spark):
    # made-up rows: one key holds most of the big side, some keys have no lookup row
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 != 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise((F.col("id") % 50).cast("string")).alias("k"), "id")
    lookup = spark.createDataFrame([("hot", 1), ("3", 2), ("9", 3), ("missing", 4)], "k string, v int")
    splits = key_splits([big], "k", parts=50)
    assert {r.k for r in splits.collect()} == {"hot"}
    got = sorted(enrich(big, [lookup], "k", splits).collect(), key=lambda r: r.id)
    want = sorted(big.join(lookup, "k", "left").collect(), key=lambda r: r.id)
    assert [(r.id, r.k, r.v) for r in got] == [(r.id, r.k, r.v) for r in want]


def test_enrich_splits_keys_that_multiply(spark):
    # made-up rows: 'unknown' repeats on every side and multiplies, 'z' has no matches, and
    # the lone customer 'c' has most of the addresses
    base = spark.createDataFrame([("unknown", i) for i in range(40)] + [("a", 1), ("b", 2), ("z", 3), ("a", 1), ("c", 4)],
                                 "k string, x int")
    consents = spark.createDataFrame([("unknown", i) for i in range(7)] + [("a", 10), (None, 11)], "k string, y int")
    addresses = spark.createDataFrame([("unknown", "s")] * 3 + [("b", "t"), ("a", None)] + [("c", "u")] * 200,
                                      "k string, z string")
    splits = {r.k: (r._side, r._splits) for r in key_splits([base, consents, addresses], "k", parts=20).collect()}
    assert splits == {"unknown": (0, 17), "c": (2, 4)}
    got = sorted(enrich(base, [consents, addresses], "k").collect(), key=str)
    want = sorted(base.join(consents, "k", "left").join(addresses, "k", "left").collect(), key=str)
    assert len(want) == 40 * 7 * 3 + 2 + 1 + 1 + 200
    assert got == want


def test_enrich_equals_plain_left_join_with_busy_details(spark):
    # made-up rows: receipt 7 carries most detail lines, 9 has none, 5 has a header only
    header = spark.createDataFrame([(7, "h1"), (7, "h2"), (5, "h3"), (8, "h4")], "receipt_id bigint, h string")
    detail = spark.createDataFrame([(7, i) for i in range(60)] + [(8, 1), (8, 1), (9, 2), (None, 3)],
                                   "receipt_id bigint, item bigint")
    got = sorted(enrich(header, [detail], "receipt_id").collect(), key=str)
    want = sorted(header.join(detail, "receipt_id", "left").collect(), key=str)
    assert len(want) == 120 + 1 + 2
    assert got == want
