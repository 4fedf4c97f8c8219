"""Randomised checks of the join operators against a plain Python left join. Rows are
generated for the test, with null and repeated keys."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retail_layers.operators.joins import complete_matches, enrich, key_splits, left_join, orphans

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "hot"]))
ROWS = st.lists(st.tuples(KEYS, st.integers(0, 3)), max_size=25)


def python_left_join(left, right):
    out = []
    for k, x in left:
        matches = [y for k2, y in right if k is not None and k2 == k]
        out.extend((k, x, y) for y in matches) if matches else out.append((k, x, None))
    return Counter(out)


def _df(spark, rows, value):
    return spark.createDataFrame(rows, f"k string, {value} int")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=ROWS, right=ROWS)
def test_left_join_matches_python(spark, left, right):
    got = Counter(tuple(r) for r in left_join(_df(spark, left, "x"), _df(spark, right, "y"), "k")
                  .select("k", "x", "y").collect())
    assert got == python_left_join(left, right)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=ROWS, right=ROWS)
def test_enrich_with_one_table_matches_python(spark, left, right):
    got = Counter(tuple(r) for r in enrich(_df(spark, left, "x"), [_df(spark, right, "y")], "k")
                  .select("k", "x", "y").collect())
    assert got == python_left_join(left, right)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=ROWS, first=ROWS, second=ROWS)
def test_enrich_with_two_tables_matches_python(spark, left, first, second):
    got = Counter(tuple(r) for r in enrich(_df(spark, left, "x"), [_df(spark, first, "y"), _df(spark, second, "z")],
                                           "k").select("k", "x", "y", "z").collect())
    want = Counter()
    for (k, x, y), n in python_left_join(left, first).items():
        for (_, _, z), m in python_left_join([(k, (x, y))], second).items():
            want[(k, x, y, z)] += n * m
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=ROWS, right=ROWS)
def test_lookup_and_orphans_match_plain_joins(spark, left, right):
    lookup = _df(spark, sorted({k: (k, y) for k, y in right if k is not None}.values()), "y")
    big = _df(spark, left, "x")
    got = Counter(tuple(r) for r in enrich(big, [lookup], "k", key_splits([big], "k")).collect())
    assert got == Counter(tuple(r) for r in big.join(lookup, "k", "left").collect())
    got = Counter(tuple(r) for r in orphans(big, _df(spark, right, "y"), "k").collect())
    assert got == Counter(tuple(r) for r in big.join(lookup, "k", "left_anti").collect())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=ROWS, b=ROWS, c=ROWS)
def test_complete_matches_counts_the_inner_join(spark, a, b, c):
    row = complete_matches([_df(spark, a, "x"), _df(spark, b, "y"), _df(spark, c, "z")], "k").first()
    count = Counter(k for k, _ in a), Counter(k for k, _ in b), Counter(k for k, _ in c)
    keys = {k for k in count[0] if k is not None and k in count[1] and k in count[2]}
    assert row.n_rows == sum(count[0][k] * count[1][k] * count[2][k] for k in keys)
    assert row.n_customers == len(keys)
