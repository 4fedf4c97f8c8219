import hashlib
from collections import defaultdict

import pytest

from retail_layers.llm.prefix_trie import middle_first, prefix_trie, turn_keys

SCHEMA = "conv_id long, turn long, role string, text string, keys string"
# made-up chat turns
CHATS = {
    1: [("user", "hello there"), ("bot", "hi"), ("user", "bye now")],
    2: [("user", "hello there"), ("bot", "hi")],
    3: [("user", "hello there"), ("bot", "hi")],
    4: [("user", "hello there"), ("bot", "what do you need")],
    5: [("bot", "hello there")],
    6: [(None, None)],
    7: [("", ""), ("user", "word " * 20_000)],
    8: [("user", f"step {i % 3}") for i in range(300)],
    9: [("user", f"step {i % 3}") for i in range(299)] + [("user", "stop")],
}


def nodes_of(chats):
    """All openings with their members, found by listing every opening of every conversation."""
    members = defaultdict(list)
    for conv_id, turns in chats.items():
        turns = [(role or "", text or "") for role, text in turns]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns)))
    below = defaultdict(list)
    for opening in members:
        if opening:
            below[opening[:-1]].append(opening)
    leaves, saved = {}, {}
    for opening in sorted(members, key=len, reverse=True):
        leaves[opening] = sum(leaves[x] for x in below[opening]) or 1
        words = len(opening[-1][1].split()) if opening else 0
        saved[opening] = sum(saved[x] for x in below[opening]) + (len(members[opening]) - 1) * words
    return sorted((min(found)[0], len(opening), min(members[opening[:-1]])[0] if opening else -1, len(found),
                   len(below[opening]), leaves[opening], saved[opening], hashlib.sha256(",".join(
                       str(i) for i, n in sorted(found) if n == len(opening)).encode()).hexdigest())
                  for opening, found in members.items())


@pytest.mark.parametrize("turns_per_shard", [3, 200_000])
def test_nodes_equal_all_openings(spark, turns_per_shard):
    rows = [(conv_id, turn or None, role, text, "x") for conv_id, turns in CHATS.items()
            for turn, (role, text) in enumerate(turns)]
    keys = turn_keys(spark.createDataFrame(rows[::-1], SCHEMA))
    silent = spark.createDataFrame([(0, [])], "conv_id long, keys array<string>")
    found = prefix_trie(keys.unionByName(silent), turns_per_shard).na.fill(-1).collect()
    assert sorted(map(tuple, found)) == nodes_of(CHATS | {0: []})


def test_equal_turn_numbers_have_a_fixed_order(spark):
    rows = [(1, 0, "user", "b", ""), (1, 0, "user", "a", ""), (2, 0, "user", "a", ""), (2, 0, "user", "b", "")]
    found = prefix_trie(turn_keys(spark.createDataFrame(rows, SCHEMA)))
    assert [r.n_convs for r in found.orderBy("depth").collect()] == [2, 2, 2]


def test_conversations_without_id_and_no_conversations(spark):
    rows = spark.createDataFrame([(None, 0, "user", "a", ""), (4, 0, "user", "a", "")], SCHEMA)
    found = prefix_trie(turn_keys(rows)).orderBy("depth").collect()
    assert [(r.conv_id, r.n_convs) for r in found] == [(4, 2), (4, 2)]
    assert found[1].ends_sha256 == hashlib.sha256(b",4").hexdigest()
    assert prefix_trie(turn_keys(rows.limit(0))).count() == 0


def test_middle_first_names_every_place_once():
    for size in (0, 1, 2, 7, 100):
        assert sorted(middle_first(size)) == list(range(size))
    assert next(middle_first(9)) == 4
