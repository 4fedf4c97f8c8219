"""Near-duplicate texts: an n-gram Jaccard join over a MinHash LSH forest.

Every text's word 5-grams give a path in each of twenty prefix tries. Texts that share a long
enough prefix in any trie are compared exactly. The prefix is shortened level by level until a
pair right at the threshold is met with the target probability, and by one more level wherever
the node above holds few texts. Crowded trie nodes are compared block by block; a task sends on
one row a text, with its number of links and the first text it hangs together with, never the
pairs themselves.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_layers.llm.common import map_batches, read_table, stored
from retail_layers.llm.words import chain, split_words, text_groups

SHINGLE_WORDS = 5
TREES = 20
LEVELS = 8  # of eight bits each: a path is one long
BLOCK = 512


def prefix_levels(threshold: float, recall: float, trees: int = TREES, levels: int = LEVELS) -> int:
    """The longest prefix at which a pair at the threshold meets in some trie with ``recall``."""
    while levels > 1 and 1 - (1 - threshold ** levels) ** trees < recall:
        levels -= 1
    return levels


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word 5-grams of each text, and the shingles before each text.

    A text of one to four words has one shingle of all its words; one without words has none.
    """
    words = split_words(texts)
    counts = np.diff(words.bounds)
    value = np.concatenate([words.hashes(), np.zeros(SHINGLE_WORDS, np.uint64)])
    grams = np.where(counts > 0, np.maximum(1, counts - SHINGLE_WORDS + 1), 0)
    bounds = np.concatenate([[0], np.cumsum(grams)])
    text = np.repeat(np.arange(len(texts)), grams)
    at = words.bounds[text] + np.arange(bounds[-1]) - bounds[text]
    end = words.bounds[text + 1]
    return chain(*(np.where(at + i < end, value[at + i], 0).astype(np.uint64) for i in range(SHINGLE_WORDS))), bounds


def trie_paths(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """By text and tree, eight levels of one byte, each taken from a MinHash of the shingles."""
    pick = np.random.default_rng(11)
    factors = pick.integers(1, 1 << 32, (TREES, LEVELS), dtype=np.uint32) | np.uint32(1)
    shifts = pick.integers(0, 1 << 32, (TREES, LEVELS), dtype=np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(bounds) - 1, TREES), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    for tree in range(TREES):
        for level in range(LEVELS):
            least = np.minimum.reduceat(short * factors[tree, level] + shifts[tree, level], bounds[:-1][full])
            byte = (least ^ least >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(24)
            out[full, tree] = out[full, tree] << np.uint64(8) | byte
    return out.view(np.int64)


def read_texts(rows: DataFrame, schema: str, exact: bool) -> DataFrame:
    """Replace ``text`` by its trie ``paths`` (null without words) or, if ``exact``, by its ``shingles``.

    Those are the upper 32 bits of the distinct shingle hashes, sorted. Other columns stay.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("text").tolist()
            for group in text_groups(texts):
                values, bounds = shingles([texts[i] for i in group])
                out = batch.iloc[group].copy()
                if exact:
                    short = (values >> np.uint64(32)).astype(np.uint32)
                    out["shingles"] = [np.unique(short[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
                else:
                    full = np.diff(bounds) > 0
                    paths = trie_paths(values, bounds) if len(values) else np.zeros((len(group), 0))
                    out["paths"] = [path if words else None for path, words in zip(paths, full)]
                yield out

    return map_batches(rows, read, schema)


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """By pair of sets, how many members they share."""
    sizes = [len(x) for x in sets]
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[sizes[0], both], [both, sizes[1]]])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = seen[column] > 1
    row, column = row[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        present = np.zeros((len(sets), min(width, int(column[-1]) + 1 - begin)), np.float32)
        present[row[a:b], column[a:b] - begin] = 1
        out += present @ present.T
    return out


def compare_cell(cell: pd.DataFrame, threshold: float) -> pd.DataFrame | None:
    """Links among the texts of one cell, each pair only in the first trie where it meets.

    A cell of two blocks counts pairs from different blocks; pairs within a block have their own.
    """
    sets = [np.frombuffer(x, np.uint32) for x in cell["shingles"]]
    sizes = np.array([len(x) for x in sets])
    shared = common_counts(sets)
    linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
    np.fill_diagonal(linked, False)
    if cell["low"].iat[0] != cell["high"].iat[0]:
        own = cell["own"].to_numpy()
        linked &= own[:, None] != own[None, :]
    for node in np.stack(cell["nodes"].to_numpy())[:, :cell["tree"].iat[0]].T:
        linked &= node[:, None] != node[None, :]
    links = linked.sum(1)
    if not links.any():
        return None
    root, before = np.arange(len(sets)), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root[None, :], len(sets)).min(1))
        root = root[root]
    digest = cell["digest"].to_numpy()
    return pd.DataFrame({"digest": digest, "other": digest[root], "links": links})[links > 0]


def compare_cells(cells: DataFrame, threshold: float) -> DataFrame:
    """By text and cell: ``links`` found, and one ``other`` text it hangs together with."""
    key = ["tree", "node", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame()
        for batch in itertools.chain(batches, [None]):
            rows = rest if batch is None else pd.concat([rest, batch], ignore_index=True)
            if not len(rows):
                continue
            starts = np.flatnonzero((rows[key] != rows[key].shift()).any(axis=1).to_numpy()).tolist()
            ends = [*starts[1:], len(rows)]
            if batch is not None:  # the last cell may go on in the next batch
                rest = rows.iloc[starts.pop():]
                ends.pop()
            found = [compare_cell(rows.iloc[a:b], threshold) for a, b in zip(starts, ends) if b - a > 1]
            yield from (x for x in found if x is not None)

    return map_batches(cells.repartition(*key).sortWithinPartitions(*key), compare,
                       "digest string, other string, links long")


def components(edges: DataFrame) -> DataFrame:
    """The least node connected with each node: (node, root) from edges (a, b).

    Each round takes the least root among a node's neighbours, hands it to the node's own root
    too, and then follows roots one step, so the rounds grow with the logarithm of the longest
    chain. Every round is stored.
    """
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    both = stored(edges.select("a", "b").unionByName(back), "edges")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        offered = (both.join(roots, both["b"] == roots["node"]).groupBy(F.col("a").alias("node"))
                   .agg(F.min("root").alias("least")))
        joined = roots.join(offered, "node").withColumn("least", F.least("least", "root"))
        handed = joined.select("node", "least").unionByName(joined.select(F.col("root").alias("node"), "least"))
        new = stored(handed.groupBy("node").agg(F.min("least").alias("least")), "roots-offered")
        above = new.select(F.col("node").alias("least"), F.col("least").alias("top"))
        moved = stored(new.join(above, "least").join(roots, "node").select(
            "node", F.col("top").alias("root"), (F.col("top") != F.col("root")).alias("changed")), "roots")
        roots = moved.select("node", "root")
        if moved.where("changed").isEmpty():
            return roots


def shared_nodes(met: DataFrame) -> DataFrame:
    """Where the texts of each trie prefix meet others: ``node`` and its ``size``.

    ``met`` holds (digest, tree, prefix). A node is the prefix itself, or the one a level shorter if
    that holds a block of texts at most; its last level is 0 then, which is unambiguous as none of the
    longer ones is a node. Nodes of one text are left out, and of tries that hold the same texts
    together the first is enough.
    """
    whole = met.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("digest")).alias("members"))
    above = whole.withColumn("above", F.shiftleft(F.shiftright("prefix", 8), 8))
    siblings = Window.partitionBy("tree", "above")  # at most 256 rows, as a level has one byte
    joint = above.withColumns({"joint_size": F.sum("size").over(siblings), "joint_members": F.bit_xor("members").over(siblings)})
    roomy = F.col("joint_size") <= BLOCK
    nodes = joint.select("tree", "prefix", F.when(roomy, F.col("above")).otherwise(F.col("prefix")).alias("node"),
                         F.when(roomy, F.col("joint_size")).otherwise(F.col("size")).alias("size"),
                         F.when(roomy, F.col("joint_members")).otherwise(F.col("members")).alias("members")).where("size > 1")
    same = Window.partitionBy("size", "members")  # at most 256 rows a trie
    return (nodes.withColumn("first", F.min(F.struct("tree", "node")).over(same))
            .where(F.col("first") == F.struct("tree", "node")).select("tree", "prefix", "node", "size"))


def text_classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """One row for each different text of ``docs`` (doc_id, text), by its MD5 ``digest``.

    ``class_id`` is the least doc_id among all texts connected by links; ``n_links`` counts the
    other texts with a Jaccard similarity of at least ``threshold``; ``n_copies`` the documents
    with this very text; ``first`` marks one text in each class. Null texts count as empty;
    texts without words have no links. A class whose ids are all null has a null id.
    """
    levels = prefix_levels(threshold, recall)
    content = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.md5(content).alias("digest"), content.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    texts = stored(read_texts(rows, f"doc_id {kind}, digest string, paths array<long>", exact=False)
                   .groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_copies"),
                                          F.first("paths").alias("paths")), "texts")

    met = (texts.select("digest", F.posexplode("paths").alias("tree", "path"))
           .select("digest", "tree", F.shiftright("path", 8 * (LEVELS - levels)).alias("prefix")))
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("digest"), blocks)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(
        "tree", "node", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), own.alias("own")))
    by_text = met.join(shared_nodes(met), ["tree", "prefix"]).groupBy("digest").agg(
        F.flatten(F.collect_list(cells)).alias("cells"), F.map_from_entries(F.collect_list(F.struct("tree", "node"))).alias("at"))
    alone = F.xxhash64("digest")  # equals nobody's node
    by_text = by_text.select("digest", "cells", F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.coalesce(F.try_element_at("at", tree), alone)).alias("nodes"))
    candidates = rows.select("digest", "text").dropDuplicates(["digest"]).join(by_text, "digest")
    cell = by_text.schema["cells"].dataType.simpleString()
    encoded = read_texts(candidates, f"digest string, cells {cell}, nodes array<long>, shingles binary", exact=True)
    in_cells = encoded.select("digest", "nodes", "shingles", F.inline("cells"))
    links = stored(compare_cells(in_cells, threshold), "links")

    roots = components(links.select(F.col("digest").alias("a"), F.col("other").alias("b")).where("a != b"))
    linked = stored(links.groupBy("digest").agg(F.sum("links").alias("n_links"))
                    .join(roots.withColumnRenamed("node", "digest"), "digest")
                    .join(texts.drop("paths"), "digest"), "linked-texts")
    heads = linked.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", "digest")).alias("head"))
    classes = linked.join(heads, "root").select(
        "digest", "class_id", "n_links", (F.col("head.digest") == F.col("digest")).alias("first"))
    return stored(texts.join(classes, "digest", "left").select(
        "digest", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "n_copies", F.coalesce("first", F.lit(True)).alias("first")), "text-classes")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one document of each class, with all its columns: the one with the least doc_id."""
    keep = text_classes(docs, threshold).where("first").select("digest")
    row = F.struct(F.col("doc_id").isNull(), "doc_id", F.struct("*").alias("row"))
    return (docs.groupBy(F.md5(F.coalesce("text", F.lit(""))).alias("digest")).agg(F.min(row).alias("least"))
            .join(keep, "digest", "left_semi").select("least.row.*"))


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document, with its links to other texts and its copies."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return (docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
            .join(text_classes(docs), "digest").select("doc_id", "class_id", "n_links", "n_copies"))
