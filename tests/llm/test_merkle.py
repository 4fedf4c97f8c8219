import hashlib

import numpy as np
from pyspark.sql import functions as F

from retail_layers.llm.merkle import height, missing_nodes, prove, row_hash


def digest(*nodes):
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def test_row_hash_tells_null_from_text_and_columns_apart(spark):
    row = spark.createDataFrame([(7, "é", None)], "a long, b string, c string")
    assert row.select(row_hash("a", "b", "c")).first()[0] == digest("1:7", "2:é", "-")


def test_missing_nodes_are_all_siblings_that_cannot_be_derived():
    pick = np.random.default_rng(5)
    for size in (1, 2, 3, 7, 12, 33):
        for count in {1, size // 2 or 1, size}:
            places = pick.choice(size, count, replace=False)
            wanted, derived = set(), {(0, int(p)) for p in places}
            for level in range(height(size)):
                derived |= {(level + 1, p >> 1) for at, p in derived if at == level}
            for place in places.tolist():
                wanted |= {(level, place >> level ^ 1) for level in range(height(size))
                           if place >> level ^ 1 < -(-size >> level)}
            found = missing_nodes(places, size)
            assert set(found) == wanted - derived and len(found) == len(set(found))


def test_proofs_equal_those_of_the_whole_tree(spark):
    # one group of three blocks, small ones, one row alone, and rows without group or key
    group = F.when(F.col("id") < 9000, "en").when(F.col("id") < 9005, "é").when(F.col("id") == 9005, "z")
    key = F.when(F.col("id") != 9008, F.col("id") * 7919 % 9011 + (1 << 60))
    claimed = F.when(F.col("id") % 5 == 0, F.sha2(F.lit("something else"), 256))
    leaves = spark.range(9010).select(key.alias("key"), group.alias("group"), row_hash("id").alias("leaf"),
                                      claimed.alias("claimed"), F.lit(1).alias("tree")).union(
        spark.createDataFrame([(5, "en", "a" * 64, None, 1)] * 2, "key long, `group` string, leaf string, claimed string, tree int"))
    rows = sorted(leaves.collect(), key=lambda r: (r.group is not None, (r.group or "").encode(), r.key is not None,
                                                   r.key or 0, r.leaf))
    groups = sorted({r.group for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([r.leaf for r in rows if r.group == g]) for g in groups}
    top = levels([trees[g][-1][0] for g in groups])
    want, place = [], dict.fromkeys(groups, 0)
    for r in rows:
        node, proof = r.claimed or r.leaf, ""
        for tree, at in ((trees[r.group], place[r.group]), (top, groups.index(r.group))):
            for nodes in tree[:-1]:
                beside = nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
                node, proof, at = digest(beside, node) if at & 1 else digest(node, beside), proof + beside, at >> 1
        place[r.group] += 1
        want.append((r.key, r.leaf, trees[r.group][-1][0], top[-1][0], proof, node, r.claimed is None))
    found = [(r.key, r.leaf, r.subroot, r.root, r.proof.hex(), r.folded_root, r.verified) for r in prove(leaves).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_single_row_and_no_rows(spark):
    leaves = spark.createDataFrame([(1, None, "ab", None)], "key long, `group` string, leaf string, claimed string")
    row = prove(leaves).first()
    assert (row.subroot, row.root, row.folded_root, bytes(row.proof), row.verified) == ("ab", "ab", "ab", b"", True)
    assert prove(leaves.limit(0)).count() == 0
