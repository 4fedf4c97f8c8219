"""A Merkle tree over a dataset: one root hash for all rows, and a proof for each row.

The rows of a group (a language, say) are the leaves of a binary tree in key order; the groups'
own roots are the leaves of one more tree. The leaves are cut into aligned blocks. Each block
works out, once for all its leaves, which nodes outside it their proofs need (an octopus
multiproof), fetches these few nodes in one join, derives all nodes inside from the leaves, and
writes out each leaf's own proof. Only nodes above the blocks are ever stored.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_layers.llm.common import arrow_table, group_arrow, map_groups, stored

BLOCK_LEVELS = 12  # a block holds up to 4,096 leaves
TOP = -1  # number of the tree over the groups' roots
NODES = "tree long, level long, place long, size long, node string"


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 (lower-case hex) of several values, each written as its UTF-8 length, a colon and
    the value, or as ``-`` where it is null: no two different rows give the same input."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def join_hash(nodes: list[str]) -> str:
    """The node above a run of nodes: SHA-256 of their digests, written as hex text."""
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def height(size: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves; none for a single leaf."""
    return (size - 1).bit_length()


def missing_nodes(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """What the proofs of these leaves need besides the leaves: (level, place) of each node, once.

    Level by level, a node lacks its sibling unless that is among the known ones; the parents of all
    known nodes are known on the next level.
    """
    out, known = [], np.unique(places)
    for level in range(height(size)):
        width = -(-size >> level)
        beside = known ^ 1
        absent = beside[~np.isin(beside, known) & (beside < width)]
        out += [(level, int(place)) for place in absent]
        known = np.unique(known >> 1)
    return out


def levels_above(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of an aligned run of leaves, level by level from the leaves up."""
    out = [leaves]
    for _ in range(levels):
        out.append([join_hash(out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def climb(rows: pa.Table) -> pa.Table:
    """All nodes above one aligned run of nodes of one level, up to where a single one is left."""
    rows = rows.sort_by("place")
    tree, level, first, size = (rows.column(name)[0].as_py() for name in ("tree", "level", "place", "size"))
    found = levels_above(rows.column("node").to_pylist(), min(BLOCK_LEVELS, height(size) - level))
    out = [(tree, level + i, (first >> i) + k, size, node)
           for i, nodes in enumerate(found) if i for k, node in enumerate(nodes)]
    return arrow_table(NODES, *(zip(*out) if out else [[]] * 5))


def is_root() -> Column:
    """Is a node the last one of its tree? (The height of a tree is the bit length of its size less one.)"""
    return F.col("level") == F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)


def grow(leaves: DataFrame, tallest: int, lowest: int) -> DataFrame:
    """The nodes of several trees from level ``lowest`` up, and all roots, as ``NODES``.

    ``tallest`` is the height of the highest tree. A round climbs twelve levels, so two or three do.
    """
    kept = (F.col("level") >= lowest) | is_root()
    rows, out = leaves, leaves.where(kept)
    for start in range(0, tallest, BLOCK_LEVELS):
        run = F.struct("tree", F.shiftright("place", BLOCK_LEVELS)).alias("run")
        found = stored(group_arrow(rows.select(run, "*"), "run", climb, NODES).where(kept), "merkle-nodes")
        out = out.unionByName(found)
        rows = found.where(F.col("level") == start + BLOCK_LEVELS)
    return out


def number_leaves(leaves: DataFrame) -> DataFrame:
    """Leaves with the ``tree`` of their group, its ``size`` and their ``place`` in it, both from 0.

    Rows are sorted by range, so a group of any size is spread over many tasks; only the row counts
    of each group in each partition are summed up in order afterwards.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("")).alias("name")
    order = ["name", F.col("key").asc_nulls_first(), "leaf"]
    ranged = stored(leaves.select(name, "key", "leaf", "claimed").repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("row", F.monotonically_increasing_id()), "merkle-leaves")
    ranged = ranged.withColumn("part", F.shiftright("row", 33))  # the upper bits count partitions
    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = ranged.groupBy("name", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    trees = runs.groupBy("name").agg(F.sum("n").alias("size")).withColumn(  # one row a group
        "tree", F.row_number().over(Window.orderBy("name")).cast("long") - 1)
    runs = runs.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).join(trees, "name")
    return stored(ranged.join(runs, ["name", "part"]).select(
        "tree", "size", (F.col("start") + F.col("row") - F.col("first")).alias("place"), "key", "leaf", "claimed"),
        "merkle-places")


def fold(node: str, steps: list[tuple[int, str | None]]) -> str:
    """The root that follows from a leaf and, level by level, its side (1: right) and sibling."""
    for right, sibling in steps:
        node = join_hash([node] if sibling is None else [sibling, node] if right else [node, sibling])
    return node


def wanted_nodes(rows: pa.Table, groups: int) -> pa.Table:
    """The nodes outside one block of leaves that its rows need, and the roots above it."""
    tree, size, first = (rows.column(name)[0].as_py() for name in ("tree", "size", "place"))
    nodes = [(tree, *node) for node in missing_nodes(rows.column("place").to_numpy(), size)]
    nodes += [(TOP, *node) for node in missing_nodes(np.array([tree]), groups)]
    nodes += [(TOP, 0, tree), (TOP, height(groups), 0)]
    same = [[value] * len(nodes) for value in (tree, first >> BLOCK_LEVELS)]
    return arrow_table("home long, block long, tree long, level long, place long", *same, *zip(*nodes))


def expand_proofs(rows: pa.Table, fetched: pa.Table, groups: int, schema: str) -> pa.Table:
    """The proof of every leaf of one block, from the leaves and the fetched nodes."""
    rows = rows.sort_by("place")
    tree, size, first = (rows.column(name)[0].as_py() for name in ("home", "size", "place"))
    outside = {tuple(node): digest for *node, digest in zip(
        *(fetched.column(name).to_pylist() for name in ("tree", "level", "place", "node")))}
    inner = min(BLOCK_LEVELS, height(size))
    inside = levels_above(rows.column("leaf").to_pylist(), inner)
    block = first >> inner
    above = [(block >> i & 1, outside.get((tree, inner + i, block >> i ^ 1))) for i in range(height(size) - inner)]
    above += [(tree >> i & 1, outside.get((TOP, i, tree >> i ^ 1))) for i in range(height(groups))]
    proofs, folded = [], []
    for place, claimed in enumerate(rows.column("claimed").to_pylist()):
        steps = [(place >> i & 1, nodes[place >> i ^ 1] if place >> i ^ 1 < len(nodes) else None)
                 for i, nodes in enumerate(inside[:inner])] + above
        proofs.append(bytes.fromhex("".join(sibling for _, sibling in steps if sibling)))
        folded.append(fold(claimed or inside[0][place], steps))
    roots = [[outside[node]] * len(rows) for node in ((TOP, 0, tree), (TOP, height(groups), 0))]
    return arrow_table(schema, rows.column("key"), rows.column("leaf"), *roots, proofs, folded)


def prove(leaves: DataFrame) -> DataFrame:
    """The proof of every row of a dataset, and whether a claimed version of the row fits it.

    ``leaves`` has ``key``, ``group``, ``leaf`` (``row_hash`` of the row) and ``claimed`` (the hash
    somebody presents for the row; null means ``leaf``). Groups are ordered bytewise, null first;
    rows by key, null first, and equal keys by hash. Returns key, leaf, the ``subroot`` of the
    group, the ``root``, the ``proof`` (siblings from the leaf up, 32 bytes each), the
    ``folded_root`` that the claimed hash and the siblings give, and ``verified``: is it the root.
    No rows give no rows.
    """
    placed = number_leaves(leaves)
    groups, largest = placed.agg(F.max("tree") + 1, F.max("size")).first()
    groups, level = groups or 1, F.lit(0).cast("long").alias("level")
    nodes = grow(placed.select("tree", level, "place", "size", F.col("leaf").alias("node")), height(largest or 1),
                 BLOCK_LEVELS)
    subroots = nodes.where(is_root()).select(F.lit(TOP).cast("long").alias("tree"), level, F.col("tree").alias("place"),
                                             F.lit(groups).cast("long").alias("size"), "node")
    known = nodes.unionByName(grow(stored(subroots, "merkle-subroots"), height(groups), 0)).drop("size")

    block = F.shiftright("place", BLOCK_LEVELS).alias("block")
    in_blocks = placed.select(F.col("tree").alias("home"), block, "*")
    asked = group_arrow(in_blocks.select(F.struct("home", "block").alias("run"), "tree", "size", "place"), "run",
                        partial(wanted_nodes, groups=groups),
                        "home long, block long, tree long, level long, place long")
    schema = (f"key {placed.schema['key'].dataType.simpleString()}, leaf string, subroot string, root string, "
              "proof binary, folded_root string")
    found = map_groups(in_blocks, asked.join(known, ["tree", "level", "place"]), ["home", "block"],
                       partial(expand_proofs, groups=groups, schema=schema), schema)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
