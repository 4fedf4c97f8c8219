import re

import numpy as np
import xxhash

from retail_layers.llm.simhash import near_duplicates, near_links, simhash


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def sets_of(members, links):
    """The least member connected with each member, by repeated relabelling."""
    least = {x: x for x in members}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_fingerprint_of_whole_texts():
    texts = [None, "", " \n\t", "One", "one TWO", "Öl und ÖL im Haus hier", "a b c d e f " * 30, "x y z\x0bz y x"]
    for text in texts:
        assert simhash(text) % (1 << 64) == plain_simhash(text)
    long = " ".join(str(i * i % 977) for i in range(5000))
    assert simhash(long, at_once=700) % (1 << 64) == plain_simhash(long)


def test_links_equal_those_of_all_pairs(spark):
    pick = np.random.default_rng(3)
    centres = pick.integers(0, 1 << 63, 40)
    flips = [1 << int(a) ^ 1 << int(b) for a, b in pick.integers(0, 63, (1200, 2))]
    # a crowd around one value, and scattered small groups
    values = sorted({int(centres[0]) ^ flip for flip in flips[:400]} | {int(centres[i % 40]) ^ x for i, x in enumerate(flips)}
                    | {0, 1, -1, -8})
    pairs = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) % (1 << 64)).bit_count() <= 3]
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = sets_of(values, pairs)
    for size in (16, 8192):  # many trees for one crowd, and a single shard
        found = [(r.a, r.b) for r in near_links(rows, tree_size=size).collect()]
        assert sets_of(values, found) == want


def test_components_of_odd_rows(spark, docs_of):
    text = "the quick brown fox jumps over the lazy dog near the old river bank today"
    docs = docs_of([None, "", text, text.upper(), "another text entirely, with words of its own", " "])
    extra = docs.selectExpr("*", "1 AS fingerprint", "'x' AS component_id", "text AS node")
    found = {r.doc_id: r.component_id for r in near_duplicates(extra).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 0}
    nobody = docs.selectExpr("cast(null AS long) AS doc_id", "text")
    assert {tuple(r)[::2] for r in near_duplicates(nobody.union(docs.select("doc_id", "text"))).collect()} == {
        (None, 0), (None, 2), (None, 4), (0, 0), (1, 0), (2, 2), (3, 2), (4, 4), (5, 0)}
    assert near_duplicates(docs.limit(0)).count() == 0
