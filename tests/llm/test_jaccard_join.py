import random

import pytest
from pyspark.sql import functions as F

from retail_layers.llm import jaccard_join
from retail_layers.llm.jaccard_join import components, drop_near_duplicates, prefix_levels, text_classes


def sets(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Links between different texts, and the least index connected with each row."""
    different = sorted({text or "" for text in texts})
    found = {a: {b for b in different if a != b and sets(a) and len(sets(a) & sets(b)) >= 0.8 * len(sets(a) | sets(b))}
             for a in different}
    out = {}
    for text in different:
        seen, todo = {text}, [text]
        while todo:
            new = found[todo.pop()] - seen
            seen |= new
            todo += new
        out[text] = (min(i for i, x in enumerate(texts) if (x or "") in seen), len(found[text]))
    return [out[text or ""] for text in texts]


@pytest.mark.parametrize("block, recall", [(512, 0.995), (512, 0.9999), (4, 0.9999)])
def test_same_classes_and_links_as_brute_force(spark, docs_of, monkeypatch, block, recall):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one", "one", "ONE two", "...", "..."]
    for _ in range(12):
        base = [pick.choice(words) for _ in range(120)]
        for _ in range(pick.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(pick.choice([0, 1, 2, 3, 4])):
                copy[pick.randrange(120)] = pick.choice(words)
            texts.append(" ".join(copy))
    docs = docs_of(texts).selectExpr("*", "1 as digest", "2 as class_id")
    classes = {r.digest: r for r in text_classes(docs, recall=recall).collect()}
    digests = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("d")).collect()
    got = {r.doc_id: (classes[r.d].class_id, classes[r.d].n_links) for r in digests}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c, _ in brute_force(texts)})


def test_long_chains_are_one_component(spark):
    names = [f"n{i:03}" for i in range(301)]
    random.Random(1).shuffle(names)
    edges = [*zip(names, names[1:]), ("x", "y")]
    rows = components(spark.createDataFrame(edges, "a string, b string")).collect()
    assert {r.root for r in rows} == {"n000", "x"} and len(rows) == 303


def test_prefix_is_shortened_until_the_recall():
    assert prefix_levels(0.8, 0.5) == 8
    assert 1 - (1 - 0.8 ** prefix_levels(0.8, 0.995)) ** 20 >= 0.995


def test_prefixes_are_shortened_where_there_is_room(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    prefixes = [0x101, 0x102, 0x103, 0x201, 0x201, 0x202, 0x203, 0x301]  # the nodes above hold 3, 4 and 1 texts
    met = spark.createDataFrame([(str(i), 0, x) for i, x in enumerate(prefixes)], "digest string, tree int, prefix long")
    found = {r.prefix: (r.node, r["size"]) for r in jaccard_join.shared_nodes(met).collect()}
    assert found == {0x101: (0x100, 3), 0x102: (0x100, 3), 0x103: (0x100, 3), 0x201: (0x201, 2)}
    again = met.unionByName(met.selectExpr("digest", "1 as tree", "prefix"))
    assert {r.tree for r in jaccard_join.shared_nodes(again).collect()} == {0}


def test_empty_table_and_repeated_rows(spark, docs_of):
    assert text_classes(docs_of([])).count() == 0
    same = docs_of(["a b c d e f g"]).unionByName(docs_of(["a b c d e f g"]))
    assert drop_near_duplicates(same).count() == 1
