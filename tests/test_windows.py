"""neighbour_values against a plain ordered scan, on made-up rows with one hot key
spread over several buckets and ties inside buckets."""

import random

import pytest
from pyspark.sql import functions as F

from retail_layers.operators.windows import neighbour_values


@pytest.mark.parametrize("previous", [True, False])
def test_neighbours_match_plain_scan(spark, previous):
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c"]), rng.randrange(0, 40),
             rng.choice([None, 1, 2])) for _ in range(400)]
    rows = sorted(set(rows), key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2]))
    df = spark.createDataFrame(rows, "k string, t int, v int")
    out = neighbour_values(df, ["k"], ["t", "v"], ["t", "v"], (F.col("t") / 7).cast("int"), previous=previous)
    got = {(r.k, r.t, r.v): (None if r._neighbour is None else (r._neighbour.t, r._neighbour.v))
           for r in out.collect()}
    want = {}
    for key in {r[0] for r in rows}:
        seq = [r for r in rows if r[0] == key]
        for i, r in enumerate(seq):
            j = i - 1 if previous else i + 1
            want[r] = (seq[j][1], seq[j][2]) if 0 <= j < len(seq) else None
    assert got == want
