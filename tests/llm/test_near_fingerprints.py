import random

import pytest

from retail_layers.llm import near_fingerprints
from retail_layers.llm.fingerprints import likeness, spot_signatures
from retail_layers.llm.near_fingerprints import near_classes


def brute_force(texts, threshold):
    sets = spot_signatures([text or "" for text in texts])
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if likeness(sets[i], sets[j]) >= threshold and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    return dict(enumerate(root))


@pytest.mark.parametrize("block, threshold", [(512, 0.8), (4, 0.5)])
def test_same_classes_as_brute_force(spark, docs_of, monkeypatch, block, threshold):
    monkeypatch.setattr(near_fingerprints, "BLOCK", block)
    pick = random.Random(5)
    words = ["the", "of", "and", *(f"w{i}" for i in range(300))]
    texts = [None, "", "?!", "one", "one", "the one", "word " * 5000]
    for size in (8, 30, 30, 120, 120, 400):
        base = pick.choices(words, k=size)
        for changes in (0, 1, 2, 4, 8, 16):
            copy = list(base)
            for _ in range(changes):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy[:size - changes // 2]))
    want = brute_force(texts, threshold)
    assert len(set(want.values())) < len(texts) - 10
    docs = docs_of(texts).selectExpr("*", "1 as digest", "2 as class_id", "3 as signatures")
    assert {r.doc_id: r.class_id for r in near_classes(docs, threshold).collect()} == want


def test_empty_table_repeated_rows_and_null_ids(spark, docs_of):
    assert near_classes(docs_of([])).count() == 0
    twice = docs_of(["a b c", "x y z"]).unionByName(docs_of(["a b c"])).selectExpr("nullif(doc_id, 1) as doc_id", "text")
    assert sorted(map(tuple, near_classes(twice).collect()), key=str) == [(0, 0), (0, 0), (None, None)]
