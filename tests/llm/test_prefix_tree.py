"""The tree of common beginnings against brute force."""

import hashlib
import random
from collections import defaultdict

import pytest

from rookery.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"  # a name that the operator uses itself


def brute_force(conversations):
    """Rows of the tree of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below[node] = (own + sum(below[k][0] for k in children[node]), sum(below[k][1] for k in children[node]) or 1)
    return {(members[node][0], len(node)): (
        members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), below[node][1], below[node][0],
        hashlib.sha256(",".join(str(c) for c in members[node] if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node in members}


def rows_of(tree):
    rows = tree.collect()
    found = {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"],
                                          r["ends_sha256"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def conversations():
    # Invented chats: a few openings that many share, copies, one very long chat and its long copy with another end.
    rng = random.Random(4)
    made = {k: [(rng.choice(["user", "bot"]), rng.choice(["hi there", "", "a b c", "x"])) for _ in range(rng.randrange(1, 12))]
            for k in range(-5, 200)}
    made |= {300 + k: made[k] for k in range(40)}
    made[5000] = [("user", f"turn number {k}") for k in range(300)]
    made[9000] = made[5000][:290] + [("bot", "end")]
    return made


def test_tree_equals_brute_force(spark, conversations):
    rows = [(c, d, r or None, t or None, "x") for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in (7, 7, 8888, 9999)], "conv_id long")
    tree = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), ids)
    assert rows_of(tree) == brute_force(conversations | {8888: [], 9999: []})


def test_order_of_missing_and_equal_turn_numbers(spark):
    rows = [(1, 2, "u", "last", None), (1, None, "u", "first", None), (1, 1, "u", "b", None), (1, 1, "u", "b", None)]
    rows += [(2, k, "u", t, None) for k, t in enumerate(["first", "b", "b", "last"])]
    found = rows_of(prefix_tree(spark.createDataFrame(rows, SCHEMA)))
    assert [found[1, d][1] for d in range(5)] == [2] * 5


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
