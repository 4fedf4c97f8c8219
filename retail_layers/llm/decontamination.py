"""Benchmark questions in documents, found also when their values were changed.

Numbers, names and units become typed placeholders. Windows of the resulting templates are
joined between documents and benchmark; a benchmark text is taken as present when enough of
its windows are found and its slots are filled consistently: what was one value in the
benchmark is one value in the document. Windows where a value contradicts itself are left out;
those with the benchmark's own words and values always count.
Texts too short or too full of values for templates are looked for word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.llm.common import map_batches, read_table, stored
from retail_layers.llm.words import chain, char_tables, split_words, text_groups

WINDOW = 5
LEAST_PLAIN = 3
FILTER_BITS = 24
#: Words that count as units of measure.
UNITS = """mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer
kilometers g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons l ml liter liters litre
litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month months year
years cent cents dollar dollars euro euros usd eur percent degree degrees""".split()


def text_windows(texts: list[str], bits: np.ndarray | None = None, exact: list[int] | None = None) -> pd.DataFrame:
    """Every window of five template words: its text, place, hash and slot values.

    Digits are a number (1,000 and 2.5 are one), a capitalised word within a sentence is a
    name. Windows with fewer than three plain words say too little and are left out. A text
    left without any has windows of its very words: five, or all if it has fewer. ``exact`` asks
    instead for such windows of these lengths from every text. That length is in ``exact``, 0
    for templates; ``windows`` counts the text's. With ``bits``, only windows that the bit table
    may hold are returned.
    """
    _, word, lower = char_tables()
    words = split_words(texts)
    raw, end = words.raw, words.start + words.length
    value = words.hashes()
    first, second = raw[words.start], raw[np.minimum(words.start + 1, len(raw) - 1)]
    number = (first >= 48) & (first <= 57)
    stops = np.cumsum(np.isin(raw, [ord(c) for c in ".!?:\n\0"]))
    previous_end = np.concatenate([[0], end[:-1]])
    opens = stops[np.maximum(words.start - 1, 0)] > stops[previous_end] - np.isin(
        raw[previous_end], [ord(c) for c in ".!?:\n\0"])
    opens |= words.start == words.text_start[words.text]
    name = ~number & ~opens & (lower[first] != first) & word[second] & (lower[second] == second)
    unit = np.isin(value, split_words([" ".join(UNITS)]).hashes())
    kind = np.select([number, name, unit], [1, 2, 3])
    joined = np.zeros(len(value), bool)  # the digits after a point or comma belong to the number before
    joined[1:] = number[1:] & number[:-1] & (words.start[1:] == end[:-1] + 1) & np.isin(raw[end[:-1]], [44, 46])
    if joined.any():
        head = np.flatnonzero(~joined)
        value = np.add.reduceat(value * np.where(joined, np.uint64(31), np.uint64(1)), head)
        kind, text = kind[head], words.text[head]
    else:
        text = words.text
    template = np.where(kind > 0, kind.astype(np.uint64), value)
    slots = np.where(kind > 0, value, 0).astype(np.uint64).view(np.int64)
    begin = np.searchsorted(text, np.arange(len(texts) + 1))
    plain = np.concatenate([[0], np.cumsum(kind == 0)])

    def windows(length: int) -> np.ndarray:
        n = max(0, len(value) - length + 1)
        return np.flatnonzero(text[:n] == text[length - 1:])

    at = windows(WINDOW)
    at = at[plain[at + WINDOW] - plain[at] >= LEAST_PLAIN]
    found = [(0, at, chain(*(template[at + i] for i in range(WINDOW))))]
    bare = np.minimum(np.diff(begin), WINDOW)  # by text, the length of its exact windows
    bare[text[at]] = 0
    for length in range(1, WINDOW + 1) if exact is None else exact:
        at = windows(length)
        if exact is None:
            at = at[bare[text[at]] == length]
        found.append((length, at, chain(np.full(len(at), length, np.uint64), *(value[at + i] for i in range(length)))))
    out = []
    for length, at, window in found:
        count = np.bincount(text[at], minlength=len(texts))
        if bits is not None:
            spot = (window & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
            held = (bits[spot >> 3] >> (spot & 7) & 1).astype(bool)
            at, window = at[held], window[held]
        if len(at):
            values = np.zeros((len(at), 0 if length else WINDOW), np.int64)
            for i in range(values.shape[1]):
                values[:, i] = slots[at + i]
            out.append(pd.DataFrame({
                "text": text[at], "place": at - begin[text[at]], "window": window.view(np.int64), "slots": list(values),
                "exact": length, "windows": count[text[at]]}))
    return pd.concat(out) if out else pd.DataFrame()


def read_windows(texts: DataFrame, bits: np.ndarray | None = None, exact: list[int] | None = None) -> DataFrame:
    """The ``text_windows`` of every (key, text)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            content = batch["text"].fillna("").tolist()
            keys = batch["key"].to_numpy()
            for group in text_groups(content):
                found = text_windows([content[i] for i in group], bits, exact)
                if len(found):
                    found = found.assign(key=keys[group][found["text"].to_numpy(int)])
                    yield found[["key", "place", "window", "slots", "exact", "windows"]]

    return map_batches(texts.select("key", "text"), read, "key string, place long, window long, slots array<long>, "
                       "exact int, windows long")


def window_bits(windows: DataFrame) -> np.ndarray:
    """A table of 2^24 bits with one set for each window: 2 MB for a benchmark of any size."""
    spot = F.col("window").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = windows.groupBy(F.shiftright(spot, 3).alias("byte")).agg(
        F.bit_or(F.pow(F.lit(2), spot.bitwiseAND(7)).cast("int")).alias("bits")).toPandas()
    out = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    out[rows["byte"].to_numpy(int)] = rows["bits"].to_numpy(int)
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """Which benchmark texts each different document text holds.

    Takes documents and benchmark as (``text``) and (``item_id``, ``text``). Returns one row for
    each pair: ``digest`` (MD5 of the document's text), ``item_id`` (the least of equal texts),
    ``found`` (share of the item's windows, at least ``share``) and ``changed`` (are any slot
    values other than the benchmark's). Null and empty texts hold nothing.

    Where one value of the item is filled in two ways, the windows with another filling than
    the item's do not count. If several values are, the template says little, and only windows
    that repeat the item word for word count. Items without a template window, such as those under five words,
    are found where all their words follow each other; an item of one common word is thus found
    in every text with that word.
    """
    items = stored(read_windows(benchmark.where(F.col("text").isNotNull()).groupBy("text").agg(
        F.min("item_id").cast("string").alias("key"))), "benchmark-windows")
    exact = [row.exact for row in items.select("exact").where("exact > 0").distinct().collect()]  # five at most
    copies = docs.select(F.md5("text").alias("key"), "text")
    met = (read_windows(copies, window_bits(items), exact).select("key", "place", "window", "slots")
           .dropDuplicates(["key", "place", "window"]))
    right = items.select("window", F.col("key").alias("item_id"), F.col("place").alias("item_place"),
                         F.col("slots").alias("item_slots"), "exact", "windows")
    pairs = F.filter(F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b")), lambda x: x["a"] != 0)
    values = F.array_distinct(F.col("filled.a"))
    twice = F.filter(values, lambda a: F.size(F.filter("filled", lambda x: x["a"] == a)) > 1)
    kept = F.filter("met", lambda x: ~F.exists(x["pairs"], lambda y: (y["a"] != y["b"]) & (
        (F.size("twice") > 1) | F.array_contains("twice", y["a"]))))
    aligned = (met.join(right, "window").groupBy("key", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
               .agg(F.collect_set(F.struct("item_place", pairs.alias("pairs"))).alias("met"),
                    F.max("exact").alias("exact"), F.max("windows").alias("windows"))
               .where((F.col("exact") == 0) | (F.size("met") == F.col("windows")))
               .withColumn("filled", F.array_distinct(F.flatten("met.pairs")))
               .withColumn("twice", F.when(F.size("filled") > F.size(values), twice).otherwise(F.array().cast("array<long>")))
               .withColumn("kept", F.when(F.size("twice") > 0, kept).otherwise(F.col("met"))))
    return (aligned.withColumn("changed", F.exists("filled", lambda x: x["a"] != x["b"]))
            .select("key", "item_id", "windows", "changed", F.explode("kept.item_place").alias("item_place"))
            .groupBy("key", "item_id").agg(F.count_distinct("item_place").alias("n"), F.min("changed").alias("changed"),
                                           F.max("windows").alias("windows"))
            .withColumn("found", F.col("n") / F.col("windows")).where(F.col("found") >= share)
            .select(F.col("key").alias("digest"), F.col("item_id").cast(benchmark.schema["item_id"].dataType),
                    "found", "changed"))


def mark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with ``leaks``: the benchmark items each text holds.

    ``leaks`` lists (item_id, found, changed) by item and is empty for a clean text; an input
    column of that name is replaced.
    """
    by_text = stored(find_leaks(docs, benchmark).groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "found", "changed"))).alias("leaks")), "leaks")
    return (docs.drop("leaks").withColumn("digest_of_text", F.md5("text"))
            .join(by_text.withColumnRenamed("digest", "digest_of_text"), "digest_of_text", "left")
            .drop("digest_of_text")
            .withColumn("leaks", F.coalesce("leaks", F.array().cast(by_text.schema["leaks"].dataType))))


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the benchmark items it holds."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    marked = mark_leaks(docs, read_table(spark, source_dir, "benchmark"))
    return marked.select("doc_id", (F.size("leaks") > 0).alias("leaked"), "leaks")
