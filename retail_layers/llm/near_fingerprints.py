"""Near-duplicate documents by their spot signatures.

Only sets of like length can be similar, so sets are partitioned by length and meet their own and the
next longer partition. There two sets are compared only if they share one of their rarest
signatures: similar sets cannot differ in all of these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_layers.llm.common import map_batches, stored
from retail_layers.llm.fingerprints import spot_signatures
from retail_layers.llm.jaccard_join import BLOCK, compare_cells, components

SLOTS = 1 << 16


def signature_sets(docs: DataFrame) -> DataFrame:
    """The signature set of every document: ``doc_id``, ``signatures`` (sorted 32-bit numbers), ``digest``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = spot_signatures(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "signatures": [x.astype("<u4").tobytes() for x in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(rows, read, f"doc_id {kind}, signatures binary").withColumn("digest", F.md5("signatures"))


def slot_counts(sets: DataFrame) -> np.ndarray:
    """How many signatures of all sets fall into each of 65,536 slots of their values.

    This tells frequent signatures from rare ones in a table that does not grow with the documents.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(SLOTS, np.int64)
        for batch in batches:
            n += np.bincount(np.frombuffer(b"".join(batch["signatures"]), "<u4") >> 16, minlength=SLOTS)
        yield pd.DataFrame({"slot": np.flatnonzero(n), "n": n[n > 0]})

    out = np.zeros(SLOTS, np.int64)
    for row in map_batches(sets.select("signatures"), count, "slot int, n long").groupBy("slot").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def meeting_places(signatures: np.ndarray, counts: np.ndarray, threshold: float) -> np.ndarray:
    """Cells in which a set meets all those it may be similar to: a length partition and a signature.

    Of two sets with a similarity of ``threshold`` at least that share of each is common, so both
    hold a common signature among the rarest ones that are left over, and one more.
    """
    size = len(signatures)
    if not size:
        return np.zeros(0, np.int64)
    rarest = signatures[np.lexsort((signatures, counts[signatures >> 16]))][:size - math.ceil(threshold * size - 1e-9) + 1]
    part = int(math.log(size) / -math.log(threshold) + 1e-9) if threshold < 1 else size
    return np.concatenate([np.int64(p) << 32 | rarest.astype(np.int64) for p in (part, part + 1)])


def near_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``class_id`` of every document: the least doc_id among all connected by similar fingerprints.

    Fingerprints are similar if their Jaccard similarity is at least ``threshold`` (above 0). Texts
    without words, null ones included, are alike. A class whose ids are all null has a null id.
    """
    found = stored(signature_sets(docs), "fingerprints")
    sets = stored(found.groupBy("digest", "signatures").agg(F.min("doc_id").alias("doc_id")), "signature-sets")
    counts = slot_counts(sets)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = [meeting_places(np.frombuffer(x, "<u4"), counts, threshold) for x in batch["signatures"]]
            yield pd.DataFrame({"digest": np.repeat(batch["digest"].to_numpy(), list(map(len, cells))),
                                "node": np.concatenate(cells)})

    met = stored(map_batches(sets.select("digest", "signatures"), place, "digest string, node long"), "meeting-places")
    members = F.bit_xor(F.xxhash64("digest")).alias("members")
    crowds = (met.groupBy("node").agg(F.count(F.lit(1)).alias("size"), members).where("size > 1")
              .groupBy("size", "members").agg(F.min("node").alias("node")))  # the same sets need to meet once only
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("digest"), blocks)
    cells = (met.join(crowds, "node").select("digest", "node", own.alias("own"), F.explode(
        F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
        .select("digest", F.lit(0).alias("tree"), "node", F.least("own", "other").alias("low"),
                F.greatest("own", "other").alias("high"), "own", F.array().cast("array<long>").alias("nodes")))
    links = stored(compare_cells(cells.join(sets.select("digest", F.col("signatures").alias("shingles")), "digest"),
                                 threshold).where("digest != other").select("digest", "other").distinct(), "links")

    roots = components(links.toDF("a", "b")).select(F.col("node").alias("digest"), "root")
    rooted = sets.select("digest", "doc_id").join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return found.select("doc_id", "digest").join(rooted.select("digest", "root"), "digest").join(classes, "root").select(
        "doc_id", "class_id")
