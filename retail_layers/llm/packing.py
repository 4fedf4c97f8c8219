"""Batches of like length with the least padding.

Texts are cut into pieces no longer than the model's context. Dynamic programming over the
histogram of all piece lengths finds the bucket boundaries with the least padding; in each
bucket, pieces fill batches up to a token budget.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.llm.common import map_batches, number_rows, read_table, stored

#: How the vocabulary of the rank file splits texts into words. Runs are taken whole (``++``), as
#: giving characters back would only cost time.
WORD_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def text_lengths(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text; a null text has none."""
    lines = Path(rank_file).read_bytes()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            # one call a text: calls for single words cost more than remembering words saves
            tokens = [len(encoding.encode_ordinary(text)) for text in batch["text"].fillna("")]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": tokens})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), count, f"doc_id {kind}, n_tokens long")


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int, multiple: int = 8) -> list[int]:
    """At most ``buckets`` padded lengths, multiples of ``multiple``, with the least padding in all."""
    steps = np.maximum(1, -(-np.asarray(lengths) // multiple))
    rows = np.bincount(steps, counts)
    used = np.flatnonzero(rows)
    bound, before = used * multiple, np.concatenate([[0], np.cumsum(rows[used])])
    # Tokens do not depend on the boundaries, so the padded size alone is minimised.
    best = np.full(len(used) + 1, np.inf)
    best[0] = 0
    came = []
    for _ in range(min(buckets, len(used))):
        size = best[None, :-1] + bound[:, None] * (before[1:, None] - before[None, :-1])
        size[np.triu_indices(len(used), 1)] = np.inf
        came.append(size.argmin(1))
        best = np.concatenate([[0], size.min(1)])
    out, end = [], len(used)
    for choice in reversed(came):
        if not end:
            break
        out.append(int(bound[end - 1]))
        end = int(choice[end - 1])
    return out[::-1]


def pack(lengths: DataFrame, max_length: int = 4096, budget: int = 65_536, buckets: int = 12) -> DataFrame:
    """Assign every piece of every text (``doc_id``, ``n_tokens``) to a padded batch.

    Returns one row a piece: ``doc_id``, ``piece`` and ``first_token`` in its text, ``n_tokens``,
    ``padded_length`` (its bucket), ``batch`` (unique over all buckets) and ``row`` in the batch.
    A batch holds ``budget // padded_length`` rows, the last of a bucket maybe fewer. Empty
    texts keep one piece of 0 tokens; repeated rows stay; ties in length share a bucket.
    """
    last = F.greatest(F.ceil(F.col("n_tokens") / max_length) - 1, F.lit(0))
    pieces = (lengths.select("doc_id", "n_tokens", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
              .withColumn("first_token", F.col("piece") * max_length)
              .withColumn("n_tokens", F.least(F.lit(max_length), F.col("n_tokens") - F.col("first_token"))))
    histogram = pieces.groupBy("n_tokens").count().toPandas()  # max_length + 1 rows at most
    bounds = bucket_bounds(histogram["n_tokens"].to_numpy(int), histogram["count"].to_numpy(), buckets) or [max_length]
    bucket = np.searchsorted(bounds, histogram["n_tokens"].to_numpy(int))
    rows = np.bincount(bucket, histogram["count"], len(bounds)).astype(int)
    per_batch = [max(1, budget // bound) for bound in bounds]
    first_batch = np.concatenate([[0], np.cumsum([-(-n // k) for n, k in zip(rows, per_batch)])])

    def by_bucket(values) -> Column:
        return F.element_at(F.array(*(F.lit(int(x)) for x in values)), F.col("bucket"))

    place = F.aggregate(F.array(*map(F.lit, bounds)), F.lit(1), lambda n, x: n + (F.col("n_tokens") > x).cast("int"))
    numbered = number_rows(pieces.withColumn("bucket", place), "bucket",
                           [F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("piece"), F.col("n_tokens")])
    return numbered.select(
        "doc_id", "piece", "first_token", "n_tokens", by_bucket(bounds).alias("padded_length"),
        (by_bucket(first_batch[:-1]) + F.floor(F.col("place") / by_bucket(per_batch))).alias("batch"),
        (F.col("place") % by_bucket(per_batch)).alias("row"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Batches over a table of (doc_id, text); ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    ranks = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return pack(stored(text_lengths(docs, ranks), "text-lengths"))


def document_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Padded batches over all documents."""
    return pack_documents(read_table(spark, source_dir, "documents"))
