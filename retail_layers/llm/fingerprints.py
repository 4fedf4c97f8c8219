"""Document fingerprints from spot signatures.

A common word (an anchor) and the next content words after it form a signature. Running text
is full of anchors while menus, tables and headers have few, so the set of signatures stands
for what a page says. Where a stretch has no common word, as in lists and other languages, the
word with the least hash is its anchor, so every text is covered from end to end. Sets are
compared by Jaccard similarity.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.llm.common import map_batches, read_table
from retail_layers.llm.words import chain, split_words, text_groups

CHAIN = 2
STRETCH = 6
#: Common words of English, German, French and Spanish.
ANCHORS = """a an and are as at be by for from he in is it of on or that the this to was were with you
das dem den der des die ein eine für im in ist mit nicht sich sie und von zu
au aux dans de des du elle en est et il la le les ou par pas pour que qui sur un une
al como con del el en es la las los no para por que se su un una y""".split()


def anchor_places(rank: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words have the least rank in some stretch of six words of their text.

    Stretches are shorter at the end of a text.
    """
    least = rank.copy()
    for i in range(1, min(STRETCH, len(rank))):
        same = text[i:] == text[:-i]
        least[:-i][same] = np.minimum(least[:-i], rank[i:])[same]
    most = least.copy()
    for i in range(1, min(STRETCH, len(rank))):
        same = text[i:] == text[:-i]
        most[i:][same] = np.maximum(most[i:], least[:-i])[same]
    return rank == most


def spot_signatures(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct signatures (32 bits each) of every text.

    The beginning of a text is an anchor too. A text too short for any chain has one
    signature of all its words; a text without words has none.
    """
    out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
    anchors = split_words([" ".join(sorted(set(ANCHORS)))]).hashes()
    for group in text_groups(texts):
        words = split_words([texts[i] for i in group])
        value = words.hashes()
        content = ~np.isin(value, anchors)
        at = np.flatnonzero(content)
        before = np.concatenate([[0], np.cumsum(content)])  # content words up to each word
        begin = np.flatnonzero(np.diff(words.bounds))
        followed = before[1:] + CHAIN <= before[words.bounds[words.text + 1]]
        last = np.uint64(2**64 - 1)
        rank = np.where(followed, np.where(content, np.clip(value, 1, last - np.uint64(1)), np.uint64(0)), last)
        inner = np.flatnonzero(followed & anchor_places(rank, words.text))
        anchor = np.concatenate([value[inner], np.zeros(len(begin), np.uint64)])
        first = np.concatenate([before[inner + 1], before[words.bounds[begin]]])
        text = np.concatenate([words.text[inner], begin])
        whole = first + CHAIN <= before[words.bounds[text + 1]]
        anchor, first, text = anchor[whole], first[whole], text[whole]
        found = chain(anchor, *(value[at[first + i]] for i in range(CHAIN))) >> np.uint64(32)
        pairs = np.unique(text.astype(np.uint64) << np.uint64(32) | found)
        bounds = np.searchsorted(pairs >> np.uint64(32), np.arange(len(group) + 1))
        short = pairs.astype(np.uint32)
        for k, i in enumerate(group):
            a, b = words.bounds[k], words.bounds[k + 1]
            if bounds[k] < bounds[k + 1]:
                out[i] = np.sort(short[bounds[k]:bounds[k + 1]])
            elif a < b:
                out[i] = (chain(*value[a:b, None]) >> np.uint64(32)).astype(np.uint32)
    return out


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 if it is below ``least``.

    The shorter set's length over the longer's bounds it, so pairs of unlike length are
    settled without a comparison. Two empty sets are alike.
    """
    short, long = sorted((len(a), len(b)))
    if not long:
        return 1.0
    if not short or short / long < least:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    found = both / (short + long - both)
    return found if found >= least else 0.0


def to_text(signatures: np.ndarray) -> str:
    """A fingerprint as text: the set's length, then its signatures in base 64."""
    return f"{len(signatures)}:{base64.b64encode(signatures.astype('<u4').tobytes()).decode()}"


def with_next(docs: DataFrame) -> DataFrame:
    """Cut documents, by descending doc_id, into runs that each end with the next run's first.

    Returns ``run``, ``guest`` (is this the added row), ``place`` (sorts a run) and the columns
    of ``docs``, with each run in one partition and in order. Null ids come last; the last run
    ends with the very first document.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    placed = docs.select(place.alias("place"), place.cast("double").alias("near"), "*")
    runs = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = placed.approxQuantile("near", [i / runs for i in range(1, runs)], 0.1 / runs) or [0.0]
    own = Bucketizer(splits=[-math.inf, *sorted(set(cuts)), math.inf], inputCol="near", outputCol="run").transform(placed)

    heads = own.groupBy("run").agg(F.max("place").alias("head")).orderBy(F.desc("run")).collect()
    before = {row.head: heads[i - 1].run for i, row in enumerate(heads)}  # one entry a run
    lookup = docs.sparkSession.createDataFrame(list(before.items()), "head long, earlier double")
    return (own.withColumn("guest", F.lit(False)).join(F.broadcast(lookup), F.col("place") == F.col("head"), "left")
            .withColumn("copy", F.explode(F.when(F.col("head").isNull(), F.array(F.struct("run", "guest"))).otherwise(
                F.array(F.struct("run", "guest"), F.struct(F.col("earlier").alias("run"), F.lit(True).alias("guest"))))))
            .select("copy.*", "place", *docs.columns)
            .repartition("run").sortWithinPartitions("run", "guest", F.desc("place"), F.xxhash64("text")))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and the text with its second half replaced.

    The replacement comes from the beginning of the next document by descending doc_id.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and their likeness to
    each other (``near_edited``) and to the next document's (``near_next``). Null texts count as
    empty; rows with equal ids follow each other in an order fixed by their texts.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame()
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            rest = rows.iloc[-1:]  # its next document may be in the next batch
            texts = rows["text"].tolist()
            mine = [i for i, guest in enumerate(rows["guest"].iloc[:-1]) if not guest]
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in mine]
            own, changed = spot_signatures(texts), spot_signatures(edited)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].iloc[mine], "n_chars": [len(texts[i]) for i in mine],
                "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                "fingerprint": [to_text(own[i]) for i in mine], "edited_fingerprint": [to_text(x) for x in changed],
                "near_edited": [likeness(own[i], x) for i, x in zip(mine, changed)],
                "near_next": [likeness(own[i], own[i + 1]) for i in mine]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))), compare,
                       f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                       "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_edits(read_table(spark, source_dir, "documents"))
