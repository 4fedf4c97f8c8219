import itertools
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_layers.llm.packing import bucket_bounds, pack, text_lengths
from retail_layers.llm.sharding import assign_shards, curve_places, text_cuts, write_shards


def padded(lengths, counts, bounds):
    return sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts))


def test_bounds_have_the_least_padding():
    pick = np.random.default_rng(1)
    for buckets in (1, 2, 3, 9):
        lengths, counts = np.arange(0, 56, 8), pick.integers(1, 50, 7)
        found = bucket_bounds(lengths, counts, buckets)
        possible = [x for n in range(1, buckets + 1) for x in itertools.combinations(range(8, 56, 8), n) if 48 in x]
        assert len(found) <= buckets
        assert padded(lengths, counts, found) == min(padded(lengths, counts, x) for x in possible)


def test_batches_hold_every_token_once(spark):
    lengths = [(i, (i * 37) % 900) for i in range(500)] + [(None, 5), (7, 259), (7, 259)]
    rows = pack(spark.createDataFrame(lengths, "doc_id long, n_tokens long"), max_length=256, budget=1024, buckets=4).toPandas()
    assert rows.n_tokens.sum() == sum(n for _, n in lengths)
    assert rows.n_tokens.max() <= 256 and (rows.n_tokens <= rows.padded_length).all()
    assert not rows.duplicated(["batch", "row"]).any()
    batches = rows.groupby("batch").agg({"padded_length": ["nunique", "sum"], "row": ["max", "size"]})
    assert (batches["padded_length"]["nunique"] == 1).all() and (batches["padded_length"]["sum"] <= 1024).all()
    assert (batches["row"]["max"] + 1 == batches["row"]["size"]).all()
    assert sorted(batches.index) == list(range(len(batches)))
    assert pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_lengths_are_those_of_the_vocabulary(spark, docs_of):
    # made up for the test: marks, blanks and letters in odd places, and a text that ends in very many blanks
    texts = ["it's  they'LL\n\n x", " a\t b3\u0663 ", "\u3000\u4e2d\u6587!? e\u0301 'd", "", None, "word" + " " * 1_500_000]
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k"
    library = Tokenizer.from_file(f"{ranks}.json")
    found = {row.doc_id: row.n_tokens for row in text_lengths(docs_of(texts), f"{ranks}.tiktoken").collect()}
    assert found == {i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(texts)}


def test_curve_steps_to_a_neighbour():
    for bits, dimensions in ((3, 2), (3, 3), (2, 4)):
        cells = np.argsort(curve_places(bits, dimensions))
        axes = [cells >> bits * i & (1 << bits) - 1 for i in range(dimensions)]
        assert (sum(np.abs(np.diff(axis)) for axis in axes) == 1).all()


def test_shards_are_even_and_narrow(spark):
    rows = spark.range(4000).select("id", (F.col("id") * 7919 % 1000).alias("a"), (F.col("id") * 104729 % 997).alias("b"),
                                    F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("source"), F.lit(1).alias("slot"))
    found = assign_shards(rows, [F.col("a"), F.col("b"), F.col("source")], [F.col("id")], shards=7)
    shards = found.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot"), F.max("slot"), F.count_distinct("slot"),
                                        (F.max("a") - F.min("a")).alias("a"), (F.max("b") - F.min("b")).alias("b")).collect()
    assert {r.n for r in shards} == {571, 572} and len(shards) == 7
    assert all(r[2] == 0 and r[3] == r.n - 1 and r[4] == r.n for r in shards)
    assert sum(r.a * r.b for r in shards) < 0.6 * 7 * 1000 * 997
    path = tempfile.mkdtemp() + "/shards"
    write_shards(found, path)
    assert spark.read.parquet(path).count() == 4000
    assert assign_shards(rows.limit(0), [F.col("a")], [F.col("id")]).count() == 0


def test_texts_that_begin_alike_are_told_apart(spark):
    rows = spark.range(6400).select("id", F.format_string("https://example.org/%04d", F.col("id") * 7919 % 640).alias("source"))
    assert text_cuts(rows, "source") == [f"https://example.org/{i:04d}" for i in range(19, 639, 20)]
    shards = assign_shards(rows, [F.col("source")], [F.col("id")]).groupBy("shard").agg(F.count_distinct("source").alias("n"))
    assert {r.n for r in shards.collect()} == {80}
    assert text_cuts(rows.limit(0), "source") == [] == text_cuts(rows.select(F.lit(None).cast("string").alias("s")), "s")


def test_copies_in_a_large_cell_stay_together(spark):
    rows = spark.range(60_000).select("id", (F.col("id") % 40).alias("copy"), F.lit("one").alias("source"))
    found = assign_shards(rows, [F.col("source")], [F.col("copy"), F.col("id")])
    split = found.groupBy("copy").agg(F.count_distinct("shard").alias("n")).where("n > 1").count()
    assert split <= 7  # at most one text at each border
