"""Near-duplicate texts by SimHash fingerprints, found in Burkhard-Keller trees.

Fingerprints of 64 bits that differ in at most three share one of their four 16-bit quarters.
So they are sharded by quarter, and the fingerprints with an equal quarter form a tree whose
children are keyed by their distance to the parent. The trees of a shard are built once and sent to
every task that holds fingerprints to look up in it, and a lookup follows only the edges within
its radius. Shards are bounded at any size of the data: a quarter that very many fingerprints share has
several trees. Equal fingerprints are one entry, so copies cost nothing.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.llm.common import group_arrow, map_arrow, map_groups, read_table, stored
from retail_layers.llm.jaccard_join import components

SHINGLE_WORDS = 3
HASH_SEED = 42
RADIUS = 3
TREE_SIZE = 8192  # fingerprints in a shard, and at most in one tree
PAIRS_AT_ONCE = 2_000_000


def simhash(text: str | None, at_once: int = 100_000) -> int:
    """The signed 64-bit SimHash of a text's word 3-grams, repeats included.

    Words are parted by ASCII white space, and A-Z count as a-z. A text of one or two words
    has one shingle; a text without words, like null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(SHINGLE_WORDS, len(words))
    grams = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(width))))
    hashes = (xxhash.xxh64_intdigest(gram, HASH_SEED) for gram in grams)
    count, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for begin in range(0, count, at_once):
        part = np.fromiter(itertools.islice(hashes, at_once), ">u8", min(at_once, count - begin))
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([simhash(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", F.col("text").cast("string")), read, f"doc_id {kind}, fingerprint long")


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits differ."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def grow_trees(tree: np.ndarray, fingerprint: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Several BK-trees at once: the order of the nodes, and the parent and edge of each.

    The first fingerprint of a tree is its root (parent -1). All others hang under it by their
    distance to it; the first at each distance is a child, and so on below. Nodes are ordered by
    parent and edge, roots first and by tree, so the children of a node lie side by side.
    """
    rest = np.lexsort((fingerprint, tree))
    parent, edge = np.full(len(rest), -1), tree[rest]
    nodes, parents, edges, done = [], [], [], 0
    while len(rest):
        order = np.lexsort((edge, parent))
        rest, parent, edge = rest[order], parent[order], edge[order]
        first = np.concatenate([[True], (parent[1:] != parent[:-1]) | (edge[1:] != edge[:-1])])
        nodes.append(rest[first])
        parents.append(parent[first])
        edges.append(edge[first])
        above = done + np.cumsum(first) - 1
        done += int(first.sum())
        parent, rest = above[~first], rest[~first]
        edge = distance(fingerprint[np.concatenate(nodes)[parent]], fingerprint[rest])
    return np.concatenate(nodes), np.concatenate(parents), np.concatenate(edges)


def look_up(tree: np.ndarray, fingerprint: np.ndarray, trees: dict[str, np.ndarray],
            radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (lookup, node) no further apart than the radius, each lookup in its own tree.

    From a node at distance d only children with an edge from d - radius to d + radius can lead
    to a match, as distances obey the triangle inequality.
    """
    parent, edge, node = trees["parent"], trees["edge"], trees["fingerprint"]
    roots = int(np.searchsorted(parent, 0))
    ids = edge[:roots]
    place = parent[roots:] * 128 + edge[roots:]  # ascending: children by parent, then edge
    root = np.searchsorted(ids, tree)
    known = np.flatnonzero(ids[np.minimum(root, roots - 1)] == tree)
    step = max(1, PAIRS_AT_ONCE // max(1, len(node)))
    for begin in range(0, len(known), step):
        lookup = known[begin:begin + step]
        at = root[lookup]
        while len(at):
            away = distance(fingerprint[lookup], node[at])
            near = away <= radius
            yield lookup[near], at[near]
            low = np.searchsorted(place, at * 128 + np.maximum(away - radius, 0))
            high = np.searchsorted(place, at * 128 + away + radius, "right")
            count = high - low
            lookup = np.repeat(lookup, count)
            skipped = np.repeat(np.cumsum(count) - count, count)
            at = roots + np.repeat(low, count) + np.arange(len(lookup)) - skipped


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of the linked members a[i] and b[i]; every member points at its set's least."""
    while True:
        one, other = root[a], root[b]
        if (one == other).all():
            return root
        root = root.copy()
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root != root[root]).any():
            root = root[root]


def link_shard(rows: pa.Table, trees: pa.Table) -> pa.Table:
    """Edges that connect the fingerprints of one shard wherever chains of links do."""
    tree, fingerprint = (rows.column(name).to_numpy() for name in ("tree", "fingerprint"))
    nodes = {name: np.frombuffer(trees.column(name)[0].as_py(), np.int64) if len(trees) else np.zeros(0, np.int64)
             for name in ("parent", "edge", "node")}
    nodes["fingerprint"] = nodes.pop("node")
    members, place = np.unique(np.concatenate([fingerprint, nodes["fingerprint"]]), return_inverse=True)
    root = np.arange(len(members))
    if len(tree) and len(trees):
        for lookup, node in look_up(tree, fingerprint, nodes):
            root = merge_roots(root, place[lookup], place[len(tree) + node])
    moved = root != np.arange(len(members))
    return pa.table({"a": members[moved], "b": members[root[moved]]})


def build_shard(rows: pa.Table) -> pa.Table:
    """The trees of one shard as a single row."""
    tree, fingerprint = (rows.column(name).to_numpy() for name in ("tree", "fingerprint"))
    nodes, parent, edge = grow_trees(tree, fingerprint)
    return pa.table({"shard": rows.column("shard")[:1], "parent": [parent.astype(np.int64).tobytes()],
                     "edge": [edge.astype(np.int64).tobytes()], "node": [fingerprint[nodes].tobytes()]})


def near_links(fingerprints: DataFrame, tree_size: int = TREE_SIZE) -> DataFrame:
    """Edges (a, b) among distinct ``fingerprint`` values: two of them are connected by edges
    exactly if a chain of links (at most three bits each) leads from one to the other."""
    quarters = F.array(*(F.struct(F.lit(i).alias("quarter"), F.shiftrightunsigned("fingerprint", 16 * i)
                                  .bitwiseAND(F.lit(0xFFFF)).alias("bits")) for i in range(RADIUS + 1)))
    placed = stored(fingerprints.select("fingerprint", F.inline(quarters)), "fingerprint-quarters")
    shards = 1 + placed.count() // tree_size
    crowds = placed.groupBy("quarter", "bits").agg(F.count(F.lit(1)).alias("crowd"))  # at most 4 x 65,536 rows
    trees = F.ceil(F.col("crowd") / tree_size).cast("int")
    dealt = (placed.join(F.broadcast(crowds.where("crowd > 1")), ["quarter", "bits"])
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), trees).cast("int")))

    def in_tree(number: str) -> list:
        tree = F.xxhash64("quarter", "bits", number)
        return [F.pmod(tree, F.lit(shards)).cast("int").alias("shard"), tree.alias("tree"), "fingerprint"]

    ship = "shard int, parent binary, edge binary, node binary"
    built = stored(group_arrow(dealt.select(*in_tree("own")), "shard", build_shard, ship), "fingerprint-trees")
    # each pair of trees of a crowd meets once: fingerprints of the lower are looked up in the higher
    asked = (dealt.withColumn("other", F.explode(F.sequence(F.col("own"), trees - 1)))
             .select(*in_tree("other"), F.col("own").alias("batch")))
    sent = asked.select("shard", "batch").distinct().join(built, "shard")
    return map_groups(asked, sent, ["shard", "batch"], link_shard, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    Texts link if their fingerprints differ in at most three bits. ``component_id`` is the least
    doc_id that links lead to, the own one included; null if all of them are null. Other columns are not read.
    """
    marked = stored(with_fingerprints(docs), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = components(stored(near_links(distinct), "fingerprint-links"))
    rooted = stored(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "fingerprint-roots")
    heads = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = stored(rooted.join(heads, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return marked.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
