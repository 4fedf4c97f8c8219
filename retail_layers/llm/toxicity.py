"""Toxicity by a classifier chain.

Categories are predicted one after the other. Each is a linear model over the words of a
text, their beginnings and its share of symbols; later models also see the probabilities of
earlier categories. In training these come from models fitted on other folds, so a later
model learns how far it can trust them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.llm.common import in_slices, labelled_sample, map_arrow, map_batches, read_table
from retail_layers.llm.words import char_tables, split_words, text_groups

SLOTS = 1 << 20
PREFIXES = (5, 7)
MOST_FEATURES = 2_000
LEAST_TEXTS = 3
LEAST_GAIN = 12  # chi-squared
FOLDS = 5
SYMBOL_STEPS = 20


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: their slots, and the features before each text.

    Features are words, word beginnings (hashed) and the share of symbols in steps of 5%.
    """
    _, word, _ = char_tables()
    words = split_words(texts)
    kinds = [words.hashes(), *(words.hashes(prefix) + np.uint64(prefix) for prefix in PREFIXES)]
    slots = np.concatenate([kind >> np.uint64(44) for kind in kinds]).astype(np.int64)
    text = np.tile(words.text, len(kinds))
    symbols = np.add.reduceat((~word[words.raw] & (words.raw > 32)).astype(np.int64), words.text_start[:-1])
    step = symbols * SYMBOL_STEPS // np.diff(words.text_start)
    pairs = np.unique(np.concatenate([text * (SLOTS + SYMBOL_STEPS) + slots,
                                      np.arange(len(texts)) * (SLOTS + SYMBOL_STEPS) + SLOTS + step]))
    text, slots = np.divmod(pairs, SLOTS + SYMBOL_STEPS)
    return slots, np.searchsorted(text, np.arange(len(texts) + 1))


@dataclass
class LinearModel:
    """Logistic weights by feature slot, by earlier category, and a constant."""

    by_slot: np.ndarray
    by_earlier: np.ndarray
    constant: float

    def predict(self, text: np.ndarray, slots: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Probability of each text; ``text`` and ``slots`` list the features present."""
        logit = np.bincount(text, self.by_slot[slots], len(earlier)) + earlier @ self.by_earlier + self.constant
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_linear(text: np.ndarray, slots: np.ndarray, earlier: np.ndarray, label: np.ndarray,
               rows: np.ndarray) -> LinearModel:
    """Fit on the texts marked in ``rows``, with the features that tell the label best."""
    width = SLOTS + SYMBOL_STEPS
    used = rows[text]
    n, positive = rows.sum(), label[rows].sum()
    seen = np.bincount(slots[used], minlength=width)
    hits = np.bincount(slots[used], label[text[used]], width)
    expected = seen * positive / max(1, n)
    gain = (hits - expected) ** 2 / (expected * (1 - seen / max(1, n)) + 0.5)
    gain[(seen < LEAST_TEXTS) | (gain < LEAST_GAIN)] = 0
    chosen = np.sort(np.argsort(-gain, kind="stable")[:MOST_FEATURES])
    chosen = chosen[gain[chosen] > 0]
    index = np.full(width, -1)
    index[chosen] = np.arange(len(chosen))
    keep = used & (index[slots] >= 0)
    at, feature = text[keep], index[slots[keep]]
    weights = np.zeros(len(chosen) + earlier.shape[1] + 1)
    weights[-1] = np.log((positive + 0.5) / (n - positive + 0.5))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 301):
        logit = np.bincount(at, weights[feature], len(label)) + earlier @ weights[len(chosen):-1] + weights[-1]
        error = np.where(rows, 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label, 0) / max(1, n)
        slope = np.concatenate([np.bincount(feature, error[at], len(chosen)), earlier.T @ error, [error.sum()]])
        slope[:-1] += 1e-4 * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    by_slot = np.zeros(width)
    by_slot[chosen] = weights[:len(chosen)]
    return LinearModel(by_slot, weights[len(chosen):-1], float(weights[-1]))


@dataclass
class ToxicityChain:
    """One model and one cut-off for each category, in order."""

    categories: list[str]
    models: list[LinearModel]
    cuts: list[float]

    def predict(self, texts: list[str]) -> np.ndarray:
        """Probabilities by text and category."""
        slots, bounds = text_features(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        out = np.zeros((len(texts), len(self.models)))
        for i, model in enumerate(self.models):
            out[:, i] = model.predict(text, slots, out[:, :i])
        return out


def best_cut(label: np.ndarray, probability: np.ndarray) -> float:
    """The cut-off with the best F1, in the middle between the probabilities it parts."""
    order = np.argsort(-probability, kind="stable")
    hits = np.cumsum(label[order])
    f1 = 2 * hits / (np.arange(1, len(label) + 1) + label.sum())
    best = int(f1.argmax())
    following = probability[order[best + 1]] if best + 1 < len(order) else 0.0
    return float(probability[order[best]] + following) / 2 if label.any() else 1.1


def learn_chain(labelled: DataFrame, categories: list[str]) -> ToxicityChain | None:
    """Fit on rows of (text, a 0/1 column for each category); None without any.

    The distinct features of these texts go to the driver, so pass a bounded sample.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for group in text_groups(texts):
                slots, bounds = text_features([texts[i] for i in group])
                found = [slots[a:b].astype(np.int32).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield batch[categories].iloc[group].assign(features=found)

    columns = ", ".join(f"{name} double" for name in categories)
    rows = map_batches(labelled.select("text", *(F.col(x).cast("double") for x in categories)), encode,
                       f"{columns}, features binary").toPandas()
    if not len(rows):
        return None
    rows = rows.sort_values(["features", *categories])  # the same fit whatever order the tasks end in
    slots = np.frombuffer(b"".join(rows["features"]), np.int32)
    text = np.repeat(np.arange(len(rows), dtype=np.int32), rows["features"].str.len() // 4)
    labels = rows[categories].to_numpy()
    del rows["features"]
    useful = np.bincount(slots)[slots] >= LEAST_TEXTS  # rarer features are never chosen
    text, slots = text[useful], slots[useful]
    fold = np.random.default_rng(7).permutation(len(rows)) % FOLDS
    honest = np.zeros_like(labels)
    models, cuts = [], []
    for i in range(len(categories)):
        for k in range(FOLDS):
            part = fit_linear(text, slots, honest[:, :i], labels[:, i], fold != k)
            honest[fold == k, i] = part.predict(text, slots, honest[:, :i])[fold == k]
        models.append(fit_linear(text, slots, honest[:, :i], labels[:, i], np.ones(len(rows), bool)))
        cuts.append(best_cut(labels[:, i], honest[:, i]))
    return ToxicityChain(categories, models, cuts)


def score_toxicity(rows: DataFrame, chain: ToxicityChain | None, categories: list[str]) -> DataFrame:
    """All columns of ``rows`` with ``p_<category>`` and ``is_<category>`` for each category.

    Every whole ``text`` is read; a null text is scored as an empty one. Without a chain the
    probabilities are 0 and nothing is flagged. Repeated rows stay and score alike; an input
    column named like a result is replaced.
    """
    names = [f"p_{x}" for x in categories]
    rows = rows.drop(*names, *(f"is_{x}" for x in categories))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            out = np.zeros((len(texts), len(names)))
            for group in text_groups(texts) if chain else ():
                out[group] = chain.predict([texts[i] for i in group])
            # all other columns are handed on as they came
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, out.T)], [*batch.schema.names, *names])

    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in rows.schema)
    scored = map_arrow(rows, score, ", ".join([fields, *(f"{name} double" for name in names)]))
    cuts = chain.cuts if chain else [1.1] * len(categories)
    return scored.withColumns({f"is_{x}": F.col(f"p_{x}") >= cut for x, cut in zip(categories, cuts)})


#: What the labels table marks, in the order of the chain: spam-like text, then abuse.
CATEGORIES = ["junk", "toxic"]


def document_chain(spark: SparkSession, source_dir: str, sample: int = 10_000) -> ToxicityChain | None:
    """The chain for the source folder's labels, fitted on at most about ``sample`` documents."""
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return learn_chain(labelled_sample(docs, labels, CATEGORIES, sample), CATEGORIES)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category probabilities and flags of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, document_chain(spark, source_dir), CATEGORIES).drop("text")
