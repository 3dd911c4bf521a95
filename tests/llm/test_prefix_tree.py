import hashlib
import random

import pytest

from edrscope.llm import prefix_tree as tree


def by_hand(conversations):
    """Nodes of {conv_id: [(role, text), ...]}, keyed by depth and smallest member."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in below if n}
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        out[len(node), min(ids)] = (
            min(members[node[:-1]]) if node else None,
            len(ids),
            sum(1 for n in members if n and n[:-1] == node),
            sum(n not in inner for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None,
        )
    return out


def found(spark, conversations):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    steps = tree.conversation_steps(turns.repartition(5), ids)
    nodes = tree.prefix_tree(steps).join(tree.end_digests(steps), "node", "left").collect()
    columns = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256")
    result = {(r.depth, r.conv_id): tuple(r[c] for c in columns) for r in nodes}
    assert len(result) == len(nodes)
    return result


@pytest.mark.parametrize("weight", [1, 60, 4_000])
def test_totals_over_subtrees(spark, monkeypatch, weight):
    monkeypatch.setattr(tree, "PART_WEIGHT", weight)
    draw = random.Random(weight)
    conversations = {c: [(draw.choice("ua"), draw.choice(["hi", "é", ""])) for _ in range(draw.randrange(5))] for c in range(60)}
    conversations |= {100 + c: [("u", "long")] * 30 for c in range(20)}  # many copies of one, and a turnless one
    assert found(spark, conversations) == by_hand(conversations | {7: conversations[7]})


def test_long_conversation_runs_over_slices(spark):
    conversations = {1: [("u", str(i)) for i in range(3_000)], 2: [("u", str(i)) for i in range(1_500)]}
    nodes = found(spark, conversations)
    assert nodes[1_500, 1][1] == 2 and nodes[3_000, 1][:4] == (1, 1, 0, 1) and len(nodes) == 3_001


def test_odd_turns(spark):
    schema = "conv_id long, turn int, role string, text string, depth string"
    rows = [(1, None, None, None, "x"), (1, 1, "u", "a", "x"), (1, 1, "u", "a", "x"), (2, 0, "", "", "y")]  # made up for the test
    turns = spark.createDataFrame(rows, schema)
    nodes = tree.prefix_tree(tree.conversation_steps(turns)).orderBy("depth").collect()
    assert [(r.depth, r.conv_id, r.n_convs) for r in nodes] == [(0, 1, 2), (1, 1, 2), (2, 1, 1), (3, 1, 1)]
    assert tree.prefix_tree(tree.conversation_steps(turns.limit(0))).count() == 0
