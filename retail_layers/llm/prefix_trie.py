"""The prefix trie of all conversations: which openings they share, and what sharing saves.

Every turn becomes a key of 20 bytes and every conversation the path of its keys. Paths are
sorted into range shards, so what begins alike lies together. Each shard numbers the keys it
holds and builds a ternary search tree, inserting middle paths first to keep it balanced; one pass
from the last node to the first sums up members, leaves and savings. A shard knows the last path
before it and the first after it. So it can tell which nodes it shares with its neighbours, and only
those are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_layers.llm.common import arrow_table, map_arrow, map_groups, stored

KEY_BYTES = 20  # 16 of a digest, then the number of words
TURNS_PER_SHARD = 200_000
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends binary, node binary, parent binary")
NO_ENDS = hashlib.sha256().digest()


def turn_keys(turns: DataFrame) -> DataFrame:
    """One row a conversation: ``conv_id`` and the ``keys`` of its turns in order, 40 hex digits each.

    ``turns`` has conv_id, turn, role and text; null role or text counts as empty. Turns follow
    their number, null first; equal numbers follow their role and then their key.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    key = F.concat(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)),
                   F.lpad(F.lower(F.hex(words)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), key.alias("key")).alias("turn"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).getField("key").alias("keys"))


def merge_equal_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal paths: its conversations, the least of them, and the hash of all.

    The hash is fed as rows stream by, so a path that very many conversations share takes no memory.
    """
    schema = "path binary, n_convs long, conv_id long, ends binary"
    path, count, least, ends = None, 0, None, None
    for batch in batches:
        done = []
        for new, conv_id in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
            if new != path:
                if count:
                    done.append((path, count, least, ends.digest()))
                path, count, least, ends = new, 0, conv_id, hashlib.sha256()
            ends.update((b"," if count else b"") + str("" if conv_id is None else conv_id).encode())
            least = conv_id if least is None else least
            count += 1
        if done:
            yield from arrow_table(schema, *zip(*done)).to_batches()
    if count:
        yield from arrow_table(schema, [path], [count], [least], [ends.digest()]).to_batches()


def middle_first(size: int) -> Iterator[int]:
    """0 to ``size`` - 1: the middle, then the middles of both halves, and so on."""
    halves = deque([(0, size)])
    while halves:
        low, high = halves.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            halves += [(low, middle), (middle + 1, high)]


class Trie:
    """A ternary search tree over numbered turns; node 0 is the root of all conversations.

    ``below`` leads to the next turn of a conversation, ``lower`` and ``higher`` to other turns
    at the same place. A node always comes after its parent.
    """

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.below, self.lower, self.higher = [-1], [-1], [-1]

    def child(self, node: int, turn: int, add: bool) -> int:
        """The node of a turn that follows ``node``, made if need be; -1 if there is none."""
        links, at = self.below, node
        while links[at] >= 0:
            at = links[at]
            if self.turn[at] == turn:
                return at
            links = self.lower if turn < self.turn[at] else self.higher
        if not add:
            return -1
        links[at] = len(self.turn)
        for values, value in ((self.turn, turn), (self.parent, node), (self.depth, self.depth[node] + 1),
                              (self.below, -1), (self.lower, -1), (self.higher, -1)):
            values.append(value)
        return links[at]

    def walk(self, turns: list[int], add: bool = False) -> list[int]:
        """The nodes along a conversation, as far as there are any; the root first."""
        nodes = [0]
        for turn in turns:
            node = self.child(nodes[-1], turn, add)
            if node < 0:
                break
            nodes.append(node)
        return nodes


def split_path(path: bytes) -> list[bytes]:
    """The keys of a path."""
    return [path[i:i + KEY_BYTES] for i in range(0, len(path), KEY_BYTES)]


def build_shard(rows: pa.Table, beside: pa.Table) -> pa.Table:
    """The trie nodes of one shard, with what this shard adds to each.

    A node that the path ``before`` the shard also has was counted there; it has no leaf if the path
    ``after`` the shard goes on from it. Nodes on either path get an identity, to be merged by.
    """
    rows = rows.sort_by("path")
    paths = [split_path(path) for path in rows.column("path").to_pylist()]
    keys = sorted({key for path in paths for key in path})
    number = {key: i for i, key in enumerate(keys)}
    words = [int.from_bytes(key[16:]) for key in keys] + [0]  # the last is the root's
    trie, last = Trie(), {}
    for i in middle_first(len(paths)):
        last[trie.walk([number[key] for key in paths[i]], add=True)[-1]] = i

    identity: dict[int, bytes] = {}
    seen: dict[str, set[int]] = {}
    for side in ("before", "after"):
        path = beside.column(side)[0].as_py()
        seen[side] = set()
        if path is not None:
            digest = hashlib.sha256()
            turns = split_path(path)
            for node in trie.walk([number.get(key, -1) for key in turns]):
                if node:
                    digest.update(turns[trie.depth[node] - 1])
                identity[node] = digest.digest()
                seen[side].add(node)

    size = len(trie.turn)
    convs, least, ends = [0] * size, [None] * size, [None] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    counts, ids, hashes = (rows.column(name).to_pylist() for name in ("n_convs", "conv_id", "ends"))
    for node, i in last.items():
        convs[node], least[node], ends[node] = counts[i], ids[i], hashes[i]
    for node in range(size - 1, -1, -1):
        new = node not in seen["before"]
        leaves[node] += trie.below[node] < 0 and node not in seen["after"]
        saved[node] += (convs[node] - new) * words[trie.turn[node]]
        above = trie.parent[node]
        if above >= 0:
            convs[above] += convs[node]
            children[above] += new
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            if least[above] is None or least[node] is not None and least[node] < least[above]:
                least[above] = least[node]
    return arrow_table(
        NODES, least, trie.depth, [None if p < 0 or p in identity else least[p] for p in trie.parent],
        convs, children, leaves, saved, ends, [identity.get(node) for node in range(size)],
        [identity.get(p) for p in trie.parent])


def prefix_trie(paths: DataFrame, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """Every distinct opening of any length among conversations, from ``conv_id`` and ``keys``.

    One row a node: ``conv_id`` (its smallest member), ``depth`` in turns, ``parent_conv_id``,
    ``n_convs`` that begin so, ``n_children``, ``n_leaves`` below it, ``saved_tokens`` (words
    that need not be stored or read again if shared turns are kept once, in the whole subtree), and
    ``ends_sha256`` of the comma-joined ids of conversations that end here. Conversations without
    turns end at the root. A null conv_id counts as a conversation with an empty id. No
    conversations give no nodes.
    """
    rows = paths.select(F.unhex(F.array_join("keys", "")).alias("path"), F.col("conv_id").cast("long"))
    sorted_rows = rows.repartition("path").sortWithinPartitions("path", "conv_id")
    entries = stored(map_arrow(sorted_rows, merge_equal_paths, "path binary, n_convs long, conv_id long, ends binary"),
                     "conversation-paths")
    turns = (entries.agg(F.sum(F.octet_length("path"))).first()[0] or 0) // KEY_BYTES
    sharded = stored(entries.repartitionByRange(1 + turns // turns_per_shard, "path")
                     .withColumn("shard", F.spark_partition_id()), "conversation-shards")
    order = Window.orderBy("shard")  # one row a shard
    edges = sharded.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    beside = edges.select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    nodes = stored(map_groups(sharded, beside, ["shard"], build_shard, NODES), "trie-nodes")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = stored(nodes.where(F.col("node").isNotNull()).groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"), *sums), "trie-shared-nodes")
    whole = nodes.where(F.col("node").isNull()).drop("node").unionByName(
        merged.drop("node").withColumn("parent_conv_id", F.lit(None).cast("long")))
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    below = whole.where(F.col("parent").isNotNull()).join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    found = whole.where(F.col("parent").isNull()).unionByName(below.drop("above"))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.lower(F.hex(F.coalesce("ends", F.lit(NO_ENDS)))).alias("ends_sha256"))
