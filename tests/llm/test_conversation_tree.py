"""The tree of conversation beginnings against a plain version of it."""

import random
from collections import defaultdict

import pytest

from payrisk.llm import conversation_tree
from payrisk.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node int, depth int"


def chats() -> dict[int, list[tuple[str, str]]]:
    """Invented chats that begin alike, made up for the test: copies, one inside another, a long one."""
    rng = random.Random(8)
    pool = [("user", "hi"), ("assistant", "hello"), ("user", "hello"), ("", ""), ("user", "ça va ?")]
    found = {i: [rng.choice(pool) for _ in range(rng.randrange(1, 7))] for i in range(60)}
    found |= {100 + i: [pool[0], pool[1]] for i in range(30)}
    found[200] = [pool[0]] * 3000
    return found


def plain(chats):
    members = defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(min(len(turns), 300) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for beginning in members:
        if beginning:
            children[beginning[:-1]].append(beginning)
    leaves, saved = {}, {}
    for b in sorted(members, key=len, reverse=True):
        leaves[b] = sum(leaves[c] for c in children[b]) or 1
        own = (len(members[b]) - 1) * len(b[-1][1].encode()) if b else 0
        saved[b] = own + sum(saved[c] for c in children[b])
    return sorted((len(b), min(m), len(m), len(children[b]), leaves[b], saved[b]) for b, m in members.items())


@pytest.mark.parametrize("block_turns", [5, 200_000])
def test_nodes_are_those_of_a_plain_tree(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversation_tree, "BLOCK_TURNS", block_turns)
    known = chats()
    rows = [(c, n, role or None, text or None, 1, 2) for c, turns in known.items() for n, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation", 1, 2)]
    bare = spark.createDataFrame([(300,), (0,)], "conv_id long")
    tree = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), bare)
    found = tree.nodes.cache()
    short = found.filter("depth < 300 OR n_convs > 1")
    got = sorted((r.depth, r.conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in short.collect())
    assert got == [r for r in plain({**known, 300: []}) if r[0] < 300]
    assert found.filter("depth >= 300").count() == 2701
    assert found.join(found.selectExpr("node AS parent", "depth + 1 AS next"), "parent").filter("depth <> next").isEmpty()
    ended = tree.ends.join(found, "node").select(tree.ends.conv_id, "depth").collect()
    assert sorted(ended) == sorted((c, len(t)) for c, t in {**known, 300: []}.items())


def test_turns_follow_their_number_null_first(spark):
    rows = [(1, 2, "b"), (1, None, "a"), (1, 2, "b"), (2, 0, "a"), (2, 5, "b"), (2, 9, "b")]
    turns = spark.createDataFrame([(c, t, "user", x, 0, 0) for c, t, x in rows], SCHEMA)
    assert [r.n_convs for r in prefix_tree(turns).nodes.orderBy("depth").collect()] == [2, 2, 2, 2]
    empty = prefix_tree(turns.limit(0))
    assert empty.nodes.count() == 0 and empty.ends.count() == 0
