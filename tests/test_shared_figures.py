"""Exports, anonymous figures and followed publications. Rows built here are made up."""

import datetime as dt
import gzip
import re
import uuid
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from retail_layers.plans import anonymous, exports, publications, reconciliation
from retail_layers.plans import sales as sal
from retail_layers.session import checkpoint_root
from retail_layers.sources.tables import RAW_SOURCES, read_source


def _dir(spark, name):
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def _bag(df):
    return Counter(map(tuple, df.collect()))


# ---------------------------------------------------------------- publications

@pytest.mark.parametrize("at_once", [10_000, 2])
def test_a_copy_follows_by_changes_alone(spark, monkeypatch, at_once):
    monkeypatch.setattr(publications, "COPIES_AT_ONCE", at_once)
    ddl = "a string, b decimal(18,2)"
    first = [("x", Decimal(1))] * 5 + [("y", None)] * 2 + [(None, None), ("same", Decimal(2))]
    second = [("x", Decimal(1))] * 2 + [("y", None)] * 7 + [("same", Decimal(2)), ("new", None)]
    root, copy = _dir(spark, "publications"), _dir(spark, "copy")
    publications.publish(spark, root, spark.createDataFrame(first, ddl))
    publications.publish(spark, copy, spark.createDataFrame(first, ddl))
    changes = publications.publish(spark, root, spark.createDataFrame(second, ddl))
    assert _bag(changes) == Counter([("x", Decimal(1), "removed", 3), ("y", None, "added", 5),
                                     (None, None, "removed", 1), ("new", None, "added", 1)])
    assert _bag(publications.update_copy(spark, copy, changes)) == Counter(second)
    assert _bag(spark.read.parquet(f"{root}/version_1")) == Counter(first)
    assert publications.publish(spark, root, spark.createDataFrame(second, ddl)).isEmpty()


def test_rows_that_lie_together_move_together(spark):
    ddl = "a string, b int"
    earlier = spark.createDataFrame([("x", 1), ("x", 1), ("x", 2), (None, 3)], ddl)
    later = spark.createDataFrame([("x", 1), ("x", 2), (None, 3), (None, 4)], ddl)
    changes = publications.table_changes(earlier, later, ("a",))
    assert _bag(changes) == Counter([("x", 1, "removed", 1), (None, 4, "added", 1)])
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", changes._jdf.queryExecution().executedPlan().toString())
    assert shuffles and not any("b#" in keys for keys in shuffles)
    assert _bag(publications.apply_changes(earlier, changes, ("a",))) == _bag(later)


# ---------------------------------------------------------------- anonymous figures

def test_small_groups_merge_or_are_withheld(spark):
    people = ([("f", 1984, "SP", "a")] * 3 + [("f", 1981, "SP", "b")] * 2 + [("f", None, None, None)] * 2
              + [("m", 1999, "RJ", "c")] * 1 + [(None, 1950, "RJ", "c")] * 1)
    rows = [(sex, dt.date(year, 1, 1) if year else None, state, city, i % 2 == 0, i)
            for i, (sex, year, state, city) in enumerate(people)]
    view = spark.createDataFrame(rows, "sex string, birth_date date, state string, city string, consent_email boolean, "
                                       "n_receipts long")
    # the four other women meet once only sex is shown; the last two people are too few even together
    assert _bag(anonymous.released_groups(view, least=3)) == Counter([
        (1, "f", 1980, "SP", "a", 3, 2, 3), (4, "f", None, None, None, 4, 2, 18)])


def test_anonymous_groups_count_everybody_once(spark, data_root):
    found = anonymous.k_anonymous_customers(spark, f"{data_root}/sf0.001")
    view = anonymous.customer_single_view(spark, f"{data_root}/sf0.001")
    least, total = found.agg(F.min("n_customers"), F.sum("n_customers")).first()
    assert least >= 20 and 0 <= view.count() - total < 20


# ---------------------------------------------------------------- data export

def _tables(spark, data_root, **made_up):
    raw = {spec.name: read_source(spark, f"{data_root}/sf0.001", spec, contracted=False) for spec in RAW_SOURCES}
    return {name: spark.createDataFrame(made_up.get(name, []), table.schema) for name, table in raw.items()}


def test_nobody_sees_what_may_be_anothers(spark, data_root):
    day, landed = dt.date(2025, 1, 2), dt.datetime(2025, 1, 3, 4, 5, 6, 789012)
    tables = _tables(
        spark, data_root,
        shoppers=[(" ANN\r\n", day, None, 1, landed), ("N/I", day, "F", 1, landed), (None, day, "F", 1, landed)],
        contact_consents=[("bob", None, None, None, None)] * 2,
        receipts=[(day, 1, 10, "Ann", landed), (day, 2, 10, "ann ", landed),  # one number, one customer
                  (day, 1, 11, "ann", landed), (day, 2, 11, "bob", landed),  # two customers
                  (day, 1, 12, "bob", landed), (day, 2, 12, None, landed),  # one of them unknown
                  (day, 1, None, "bob", landed)],
        receipt_lines=[(5, "line\nbreak", Decimal("1.10"), 2, number) for number in (10, 11, 12, 13, None)],
        order_receipts=[(10, 100, 1), (10, 101, 1), (11, 101, 1), (None, 102, 1)],
        purchase_orders=[("APP", 100), ("WEB", 101), ("WEB", 102), ("WEB", None)])
    path = _dir(spark, "export")
    found = exports.write_export(exports.customer_rows(tables), path)
    assert _bag(found) == _bag(exports.customer_rows(tables))
    assert Counter((r.customer_id, r.source) for r in found.collect()) == Counter({
        ("ann", "shoppers"): 1, ("bob", "contact_consents"): 2, ("ann", "receipts"): 3, ("bob", "receipts"): 3,
        ("ann", "receipt_lines"): 1, ("ann", "order_receipts"): 2, ("ann", "purchase_orders"): 1})
    line = found.filter("source = 'receipt_lines'").first()
    assert tuple(line.receipt_lines) == (5, "line\nbreak", Decimal("1.10"), 2, 10) and line.shoppers is None
    assert found.filter("source = 'shoppers'").first().shoppers.landed_at == landed
    texts = [gzip.decompress(file.read_bytes()).decode() for file in Path(path).glob("*.json.gz")]
    assert texts and all(text.startswith("{") for lines in texts for text in lines.splitlines())


# ---------------------------------------------------------------- reconciliation

@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_causes_add_up_to_gold(spark, data_root, sample):
    causes = {r.cause: (r.n_rows, r.revenue)
              for r in reconciliation.sales_gold_reconciliation(spark, f"{data_root}/{sample}").collect()}
    gold = sal.run_sales_gold(spark, f"{data_root}/{sample}")
    assert causes["gold"][1] == gold.agg(F.sum(F.expr("unit_price * quantity"))).first()[0]
    for place in (0, 1):
        assert sum(x[place] for name, x in causes.items() if name != "gold") == causes["gold"][place]


def test_no_lines_still_give_all_causes(spark, data_root):
    sales, items, links, orders = sal.processed_sales(spark, f"{data_root}/sf0.001")
    found = reconciliation.reconcile(items.limit(0), reconciliation.gold_copies(sales, links, orders)).collect()
    assert len(found) == 6 and all((r.n_rows, r.revenue) == (0, 0) for r in found)
