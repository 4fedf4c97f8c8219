"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages; only the bag has a label. Every passage is encoded from
its word and character statistics, a gated attention net weighs the passages, and the
weighted sum is scored. One bad stretch can thus decide about a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.llm.common import labelled_sample, map_batches, read_table
from retail_layers.llm.words import char_tables, split_words, text_groups

PASSAGE_WORDS = 64
FITTED_PASSAGES = 256
HIDDEN = 16


def passage_statistics(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Statistics of every passage, and the passages before each text (one more entry).

    Passages cover the whole text: each holds 64 words, the last one the rest. A text without
    words is one passage.
    """
    letter, word, lower = char_tables()
    words = split_words(texts)
    counts = np.diff(words.bounds)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    bounds = np.concatenate([[0], np.cumsum(passages)])
    text = np.repeat(np.arange(len(texts)), passages)
    begin_word = words.bounds[text] + (np.arange(bounds[-1]) - bounds[text]) * PASSAGE_WORDS
    starts = np.append(words.start, len(words.raw))
    begin = np.where(np.arange(bounds[-1]) == bounds[text], words.text_start[text], starts[begin_word])

    raw = words.raw
    symbol = ~word[raw] & (raw > 32)
    mark = np.isin(raw, [ord(c) for c in ".,;:'\"?-()"])
    by_char = [symbol & ~mark, mark, raw == 33, raw == 10, letter[raw] & (lower[raw] != raw), word[raw] & ~letter[raw]]
    chars = np.diff(np.append(begin, len(raw)))
    shares = [np.add.reduceat(x.astype(np.int32), begin) / chars for x in by_char]

    hashes = words.hashes()
    passage = np.searchsorted(begin_word, np.arange(len(hashes)), "right") - 1
    passage = np.minimum(passage, bounds[-1] - 1)
    n_words = np.bincount(passage, minlength=bounds[-1])
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    order = np.lexsort((hashes, passage))
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[order][1:] == hashes[order][:-1]) & (passage[order][1:] == passage[order][:-1])
    by_word = [(again, passage), (same, passage[order]), (words.length <= 3, passage), (words.length > 12, passage),
               (words.length / 10, passage)]
    rates = [np.bincount(group, x, bounds[-1]) / np.maximum(1, n_words) for x, group in by_word]
    total = np.log1p(counts)[text]
    return np.column_stack([*shares, *rates, np.log1p(n_words), total]).astype(np.float32), bounds


@dataclass
class QualityModel:
    """Scaling of the statistics, then encoder, gated attention and output weights."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """All steps from passages to the probability of each document."""
        w, first = self.weights, bounds[:-1]
        count = np.diff(bounds)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(h @ w["view"]), 1 / (1 + np.exp(-h @ w["gate"]))
        logit = (view * gate) @ w["attend"]
        share = np.exp(logit - np.repeat(np.maximum.reduceat(logit, first), count))
        share /= np.repeat(np.add.reduceat(share, first), count)
        bag = np.add.reduceat(share[:, None] * h, first)
        out = 1 / (1 + np.exp(-np.clip(bag @ w["out"] + w["out_bias"][0], -30, 30)))
        return {"h": h, "view": view, "gate": gate, "share": share, "bag": bag, "out": out}

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text has label 1."""
        x, bounds = passage_statistics(texts)
        return self.forward((x - self.centre) / self.scale, bounds)["out"]


def gradients(model: QualityModel, x: np.ndarray, bounds: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Slope of the mean log loss by each weight."""
    w, f, count = model.weights, model.forward(x, bounds), np.diff(bounds)
    error = (f["out"] - label) / len(label)
    d_bag = np.repeat(error[:, None] * w["out"], count, axis=0)
    gain = (d_bag * f["h"]).sum(1)
    d_logit = f["share"] * (gain - np.repeat(np.add.reduceat(f["share"] * gain, bounds[:-1]), count))
    d_view = d_logit[:, None] * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
    d_gate = d_logit[:, None] * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
    d_h = (f["share"][:, None] * d_bag + d_view @ w["view"].T + d_gate @ w["gate"].T) * (1 - f["h"] ** 2)
    return {"encode": x.T @ d_h, "encode_bias": d_h.sum(0), "view": f["h"].T @ d_view, "gate": f["h"].T @ d_gate,
            "attend": (f["view"] * f["gate"]).T @ d_logit, "out": f["bag"].T @ error,
            "out_bias": error.sum(keepdims=True)}


def fit_quality(bags: list[np.ndarray], labels: np.ndarray, steps: int = 1500, batch: int = 256) -> QualityModel:
    """Fit by Adam on random batches of documents; the seed is fixed."""
    pick = np.random.default_rng(7)
    every = np.concatenate(bags)
    width = every.shape[1]
    shapes = {"encode": (width, HIDDEN), "encode_bias": (HIDDEN,), "view": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
              "attend": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
    weights = {k: pick.normal(0, 0.3, shape) for k, shape in shapes.items()}
    model = QualityModel(every.mean(0), every.std(0) + 1e-3, weights)
    scaled = [(x - model.centre) / model.scale for x in bags]
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    spread = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        rows = pick.integers(0, len(bags), batch)
        bounds = np.concatenate([[0], np.cumsum([len(scaled[i]) for i in rows])])
        slope = gradients(model, np.concatenate([scaled[i] for i in rows]), bounds, labels[rows])
        for k, g in slope.items():
            g = g + 1e-4 * weights[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.999 * spread[k] + 0.001 * g * g
            rate = 0.01 * (1 - step / (steps + 1))
            weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def fitting_bag(passages: np.ndarray) -> np.ndarray:
    """The passages of one document to fit on: all, or a random 256 of a longer one.

    Fitted documents meet on the driver, so each has a bounded size there. Scoring reads all.
    """
    if len(passages) <= FITTED_PASSAGES:
        return passages
    return passages[np.sort(np.random.default_rng(7).choice(len(passages), FITTED_PASSAGES, replace=False))]


def learn_quality(labelled: DataFrame) -> QualityModel | None:
    """Fit on rows of (text, quality); None without any. The rows' statistics go to the driver."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for group in text_groups(texts):
                x, bounds = passage_statistics([texts[i] for i in group])
                bags = [fitting_bag(x[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pd.DataFrame({"quality": batch["quality"].iloc[group].to_numpy(), "bag": bags})

    rows = map_batches(labelled.select("text", F.col("quality").cast("double")), encode,
                       "quality double, bag binary").toPandas()
    if not len(rows):
        return None
    width = passage_statistics([""])[0].shape[1]
    rows = rows.sort_values(["bag", "quality"])  # the same fit whatever order the tasks end in
    bags = [np.frombuffer(bag, np.float32).reshape(-1, width).astype(float) for bag in rows["bag"]]
    return fit_quality(bags, rows["quality"].to_numpy(float))


def score_quality(rows: DataFrame, model: QualityModel | None, key: str = "doc_id", text: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """Score every whole text: ``key``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``).

    Null texts are scored as empty ones; without a model every score is 0.5. Repeated rows
    get equal scores; other columns are ignored.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            out = np.full(len(texts), 0.5)
            for group in text_groups(texts) if model else ():
                out[group] = model.score([texts[i] for i in group])
            yield pd.DataFrame({"key": batch["key"], "score": out})

    chosen = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return (map_batches(chosen, score, f"key {kind}, score double").withColumnRenamed("key", key)
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, source_dir: str, sample: int = 8_000) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones.

    The model is fitted on at most about ``sample`` documents. ``held_out`` marks documents
    it never learns from; a null id is held out too.
    """
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = learn_quality(labelled_sample(docs, labels.where(~held_out), ["quality"], sample))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
