"""Python stages hand on what they do not compute: a null beside a large integer changes neither."""

import os

import pytest

from retail_layers.llm import fingerprints, jaccard_join, packing, simhash, token_counts, toxicity

LARGE = (1 << 60) + 1
TOKENIZERS = os.environ["TOKENIZER_DIR"]
STAGES = {
    "tokens": lambda docs: token_counts.count_tokens(docs, f"{TOKENIZERS}/byte_bpe_50k.json"),
    "lengths": lambda docs: packing.text_lengths(docs, f"{TOKENIZERS}/byte_bpe_50k.tiktoken"),
    "fingerprints": fingerprints.fingerprint_edits,
    "simhash": simhash.near_duplicates,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, None, ["toxic"]),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(LARGE, "one text", LARGE), (None, "another text", None), (LARGE + 2, None, 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, other long").coalesce(1)


@pytest.mark.parametrize("stage", STAGES)
def test_ids_stay_exact(docs, stage):
    found = STAGES[stage](docs)
    assert {r.doc_id for r in found.collect()} == {LARGE, None, LARGE + 2}


def test_other_columns_stay_exact(docs):
    found = toxicity.score_toxicity(docs, None, ["toxic"]).select("doc_id", "text", "other")
    assert found.exceptAll(docs).isEmpty() and found.count() == 3


def test_classes_keep_exact_ids(docs):
    assert {r.class_id for r in jaccard_join.text_classes(docs).collect()} == {LARGE, None, LARGE + 2}
