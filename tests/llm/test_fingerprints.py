import hashlib

from retail_layers.llm.fingerprints import fingerprint_edits, likeness, spot_signatures


def test_signatures_follow_anchors():
    texts = ["At a rally the Obama camp spoke", "Home | Obama camp | Login", "the Obama camp", "", "?!", "lonely"]
    found = spot_signatures(texts)
    shared = set(found[0].tolist()) & set(found[2].tolist())
    assert len(shared) == 1 and not set(found[0].tolist()) & set(found[1].tolist())
    assert [len(x) for x in found[3:]] == [0, 0, 1]
    assert likeness(found[0], found[0]) == 1 and likeness(found[0], found[3]) == 0
    assert likeness(found[0], found[2], least=0.9) == 0 < likeness(found[0], found[2])


def test_texts_without_common_words_are_covered():
    words = [f"w{i}" for i in range(60)]
    changed = [" ".join([*words[:i], *(f"x{j}" for j in range(6)), *words[i + 6:]]) for i in range(0, 55, 6)]
    own, *others = spot_signatures([" ".join(words), *changed])
    assert len(own) > 10
    assert all(0.4 < likeness(own, x) < 1 for x in others)


def test_every_document_meets_the_next_one(spark, docs_of):
    texts = [f"the word{i} other{i} of thing{i} and more{i} words{i} " * (i % 7) + "é🙂"[:i % 3] for i in range(300)]
    texts[5] = None
    rows = {r.doc_id: r for r in fingerprint_edits(docs_of(texts).selectExpr("*", "1 as run", "2 as guest")).collect()}
    assert len(rows) == 300
    for i, row in rows.items():
        own, following = texts[i] or "", texts[i - 1] or ""  # after document 0 comes the last one
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert row.n_chars == len(own)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_next == likeness(*spot_signatures([own, following]))
        assert row.near_edited == likeness(*spot_signatures([own, edited]))


def test_odd_tables(spark, docs_of):
    assert fingerprint_edits(docs_of([])).count() == 0
    one = fingerprint_edits(docs_of(["a b c d"])).collect()
    assert len(one) == 1 and one[0].near_next == 1
    twice = docs_of(["the same text", "x"]).unionByName(docs_of(["the same text"])).selectExpr(
        "nullif(doc_id, 1) as doc_id", "text")
    rows = fingerprint_edits(twice).collect()
    assert len(rows) == 3 and len({r.fingerprint for r in rows}) == 2
