"""Baskets, sketches and models checked against brute force, exact counts or held-out
accuracy."""

import itertools
import math
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from retail_layers.plans import analytics, baskets


def _basket_sets(lines: pd.DataFrame):
    lines = lines[lines.n_id_vd_fil.notna()]
    return [set(int(i) for i in g.n_id_it.dropna()) for _, g in lines.groupby("n_id_vd_fil")]


def _brute_force_sets(sets, min_count, max_size):
    counts = Counter()
    for items in sets:
        for k in range(1, min(len(items), max_size) + 1):
            for combo in itertools.combinations(sorted(items), k):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_frequent_itemsets_equal_brute_force(spark, data_root):
    source = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{source}/receipt_lines.parquet").toPandas()
    sets = _basket_sets(lines)
    want = _brute_force_sets(sets, 0.01 * len(sets), 4)
    got = {tuple(r["items"]): r["n_receipts"] for r in baskets.frequent_itemsets(spark, source).collect()}
    assert got == want
    for items in got:
        for k in range(1, len(items)):
            assert all(sub in got for sub in itertools.combinations(items, k))


def test_item_pair_affinity_equals_brute_force(spark, data_root):
    source = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{source}/receipt_lines.parquet").toPandas()
    sets = _basket_sets(lines)
    n = len(sets)
    singles = Counter(i for s in sets for i in s)
    pairs = Counter(p for s in sets for p in itertools.combinations(sorted(s), 2))
    want = {p: c for p, c in pairs.items() if c >= 0.001 * n}
    got = {(r.item_a, r.item_b): r for r in baskets.item_pair_affinity(spark, source).collect()}
    assert set(got) == set(want)
    for (a, b), r in got.items():
        assert r.n_receipts == want[(a, b)]
        assert math.isclose(r.confidence, want[(a, b)] / singles[a])
        assert math.isclose(r.lift, (want[(a, b)] / n) / ((singles[a] / n) * (singles[b] / n)))


def test_approx_distinct_customers_within_tolerance(spark, data_root):
    source = f"{data_root}/sf0.01"
    est = analytics.approx_distinct_customers_by_branch(spark, source)
    raw = spark.read.parquet(f"{source}/receipts.parquet").filter("n_id_fil IS NOT NULL AND v_cli_cod IS NOT NULL")
    exact = raw.groupBy(F.col("n_id_fil").alias("branch_id"), F.trunc("d_dt_vd", "month").alias("month")).agg(
        F.count_distinct("v_cli_cod").alias("exact"), F.count(F.lit(1)).alias("rows"))
    joined = est.join(exact, ["branch_id", "month"], "full").toPandas()
    assert joined.exact.notna().all() and joined.n_customers_est.notna().all()
    assert (joined.rows == joined.n_rows).all()
    err = (joined.n_customers_est - joined.exact).abs() / joined.exact
    assert (err <= 0.05).mean() >= 0.95 and (err <= 0.15).all()


def test_approx_quantiles_within_one_percent_of_rank(spark, data_root):
    source = f"{data_root}/sf0.01"
    got = analytics.approx_item_price_quantiles(spark, source).toPandas().set_index("item_id")
    lines = spark.read.parquet(f"{source}/receipt_lines.parquet").toPandas()
    lines = lines[lines.n_id_it.notna() & lines.n_vlr_vd.notna()]
    for item, group in lines.groupby("n_id_it"):
        values = sorted(group.n_vlr_vd)
        n = len(values)
        tol = max(1, int(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(max(1, target - tol), min(n, target + tol) + 1)}
            assert got.loc[item, col] in allowed


def test_heavy_hitters_are_exactly_the_frequent_items(spark, data_root):
    source = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{source}/receipt_lines.parquet").toPandas()
    share = lines.n_id_it.value_counts() / len(lines)
    got = {r.item_id: r.share_est for r in analytics.heavy_hitter_items(spark, source).collect()}
    assert set(got) == set(share[share >= 0.01].index)
    assert all(math.isclose(got[i], share[i], rel_tol=0.05) for i in got)


def _auc(scores, labels):
    ranks = pd.Series(scores).rank(method="average").values
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
