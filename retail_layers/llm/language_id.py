"""Language identification of whole and mixed-language texts.

A word's script leaves only the languages written in it. Character trigrams score the
word in each of these, and a Viterbi pass over the words of a text, with a penalty for
each change of language, labels spans. Trigram counts are learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.llm.common import bounded_sample, map_batches, read_table
from retail_layers.llm.words import Words, split_words, text_groups

#: First code points of Unicode's script blocks; a block lasts until the next begins.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew",
    0x0600: "arabic", 0x0900: "indic", 0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian", 0x1100: "hangul",
    0x1200: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x2C60: "latin", 0x2C80: "other",
    0x3040: "kana", 0x3100: "han", 0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han",
    0xFB00: "latin", 0xFB13: "other", 0x20000: "han",
}
SCRIPT_NAMES = sorted(set(SCRIPTS.values()))
TRIGRAMS = 1 << 16
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Trigram scores and scripts of each learned language."""

    languages: list[str]
    scores: np.ndarray   # by trigram and language: log probability
    written: np.ndarray  # by script and language: is the language written in it


def word_scripts(words: Words) -> np.ndarray:
    """Index in SCRIPT_NAMES of each word's script, taken from its first letter."""
    starts = np.array(list(SCRIPTS))
    names = np.array([SCRIPT_NAMES.index(name) for name in SCRIPTS.values()])
    return names[np.searchsorted(starts, words.codes[words.first], "right") - 1]


def trigrams(words: Words) -> np.ndarray:
    """For each letter, the hashed trigram around it; word edges count as a blank."""
    codes = words.codes.astype(np.uint32)
    before, after = np.roll(codes, 1), np.roll(codes, -1)
    before[words.first] = 0
    after[words.first + words.length - 1] = 0
    mixed = before * np.uint32(0x9E3779B1) ^ codes * np.uint32(0x85EBCA6B) ^ after * np.uint32(0xC2B2AE35)
    return (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count trigrams and scripts by language over rows of (text, lang).

    The counts are summed by Spark; one row for each language and trigram reaches the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                texts = rows["text"].tolist()
                for group in text_groups(texts):
                    words = split_words([texts[i] for i in group], digits=False)
                    if not len(words.first):
                        continue
                    grams = np.bincount(trigrams(words), minlength=TRIGRAMS)
                    scripts = np.bincount(word_scripts(words), minlength=len(SCRIPT_NAMES))
                    counts = np.concatenate([grams, scripts])
                    seen = np.flatnonzero(counts)
                    yield pd.DataFrame({"lang": lang, "item": seen, "n": counts[seen]})

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counted = (map_batches(rows, count, "lang string, item long, n long")
               .groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    table = np.zeros((TRIGRAMS + len(SCRIPT_NAMES), len(languages)))
    table[counted["item"], counted["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int)] = counted["n"]
    grams, scripts = table[:TRIGRAMS] + 0.1, table[TRIGRAMS:]
    written = scripts > 0.01 * scripts.sum(0, keepdims=True)
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), written)


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, for all texts in step.

    ``scores`` has a row for each word, ``bounds`` the words before each text; the texts
    are taken word by word together, so the loop is as long as the longest text.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    starts, counts = bounds[:-1][order], counts[order]
    steps = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(steps), "left")  # texts with a word at each step
    came = np.empty(scores.shape, np.int16)
    total = np.zeros((len(starts), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step in range(steps):
        n = active[step]
        at = starts[:n] + step
        now = total[:n]
        best = now.argmax(1)
        switched = now[np.arange(n), best] - penalty
        change = now < switched[:, None]
        came[at] = np.where(change, best[:, None], own)
        total[:n] = np.where(change, switched[:, None], now) + scores[at]
    path = np.empty(len(scores), np.int16)
    state = total.argmax(1)
    for step in range(steps - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return path


def label_spans(rows: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text",
                penalty: float = 12.0) -> DataFrame:
    """Label the language spans of every text.

    Returns ``key``, ``lang_pred`` (the language with most letters, the first by name on a
    tie), ``score`` (its share of the letters) and ``spans`` (start, end, lang; code points,
    end exclusive). Null, empty and letterless texts, and all texts when nothing was learned,
    get ``und``, 0 and no spans. Repeated rows are labelled alike; other columns are ignored.
    """
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            best, score, spans = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), [[] for _ in texts]
            for group in text_groups(texts, 4_000_000 // max(4, len(model.languages))):
                words = split_words([texts[i] for i in group], digits=False)
                if not len(words.first) or not model.languages:
                    continue
                by_word = np.add.reduceat(model.scores[trigrams(words)], words.first, axis=0)
                allowed = model.written[word_scripts(words)]
                allowed |= ~allowed.any(1, keepdims=True)
                by_word[~allowed] = -1e6
                path = best_path(by_word, words.bounds, penalty)
                letters = np.zeros((len(group), len(model.languages)))
                np.add.at(letters, (words.text, path), words.length)
                total = letters.sum(1)
                found = np.flatnonzero(total)
                rows_found = np.asarray(group)[found]
                best[rows_found] = letters[found].argmax(1)
                score[rows_found] = letters[found].max(1) / total[found]
                new = np.flatnonzero(np.diff(words.text, prepend=-1) | np.diff(path, prepend=-1))
                last = np.append(new[1:], len(path)) - 1
                offset = words.text_start[words.text[new]]
                begin, end = words.start[new] - offset, words.start[last] + words.length[last] - offset
                for i, a, b, k in zip(words.text[new].tolist(), begin.tolist(), end.tolist(), path[new].tolist()):
                    spans[group[i]].append({"start": a, "end": b, "lang": names[k]})
            yield pd.DataFrame({"key": batch["key"], "lang_pred": names[best], "score": score, "spans": spans})

    chosen = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return map_batches(chosen, label, f"key {kind}, lang_pred string, score double, "
                       "spans array<struct<start: long, end: long, lang: string>>").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, source_dir: str, sample: int = 20_000) -> DataFrame:
    """The language of every document, learned from two thirds of the documents.

    The model is fitted on at most ``sample`` labelled documents. ``held_out`` marks
    documents it never learns from; a null id is held out too.
    """
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    known = docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    model = learn_languages(known.join(F.broadcast(bounded_sample(known, "doc_id", sample)), "doc_id"))
    return label_spans(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
