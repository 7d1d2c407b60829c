"""The prefix tree of conversations against a plain version over all prefixes."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from stopaudit.llm.prefix_tree import TernaryTree, conversation_paths, medians_first, prefix_tree, with_end_digests

WORD = re.compile("[^\x20\x09-\x0d]+")
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
TURNS = "conv_id bigint, turn bigint, role string, text string"


def plain_tree(talks):
    """One row per prefix of the given {conv_id: [(role, text)]}."""
    members = defaultdict(set)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
    below = defaultdict(set)
    for path in members:
        for d in range(len(path) + 1):
            below[path[:d]].add(path)
    rows = Counter()
    for path, convs in members.items():
        kids = [x for x in below[path] if len(x) == len(path) + 1]
        leaves = [x for x in below[path] if len(below[x]) == 1]
        saved = sum((len(members[x]) - 1) * len(WORD.findall(x[-1][1])) for x in below[path] if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(path))
        rows[(min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(kids), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())] += 1
    return rows


def found(df):
    return Counter(tuple(r[c] for c in COLUMNS) for r in df.collect())


@pytest.mark.parametrize("per_shard", [1, 10, 100_000])
def test_tree_equals_plain_version(spark, per_shard):
    """Made-up chats of few different turns, so that many share openings; some are equal, one is very long."""
    draw = random.Random(3)
    talks = {c: [(draw.choice("ua"), draw.choice(["", "one", "one two", "a b\tc d"])) for _ in range(draw.randrange(6))] for c in range(150)}
    talks |= {c: talks[7] for c in range(200, 260)} | {-5: [("u", "one")] * 400}
    rows = [(c, i, *turn) for c, turns in talks.items() for i, turn in enumerate(turns)]
    draw.shuffle(rows)
    paths = conversation_paths(spark.createDataFrame(rows, TURNS))
    assert found(with_end_digests(prefix_tree(paths, per_shard), block=7)) == plain_tree({c: x for c, x in talks.items() if x})


def test_odd_turns(spark):
    """Nulls are empty or first, rows without conversation are none, repeated rows are turns, further columns do not matter."""
    rows = [(1, None, "u", "first"), (1, 0, None, None), (2, 5, "", ""), (2, -1, "u", "first"), (None, 1, "u", "x"), (3, 1, "u", "b"), (3, 1, "u", "a"), (3, 1, "u", "a"), (4, 1, "u", "word " * 50_000)]
    turns = spark.createDataFrame([(*r, "mine", "mine") for r in rows], TURNS + ", path string, code string")
    talks = {1: [("u", "first"), ("", "")], 2: [("u", "first"), ("", "")], 3: [("u", "a"), ("u", "a"), ("u", "b")], 4: [("u", "word " * 50_000)]}
    assert found(with_end_digests(prefix_tree(conversation_paths(turns)))) == plain_tree(talks)
    assert with_end_digests(prefix_tree(conversation_paths(turns.limit(0)))).count() == 0


def test_conversations_without_turns_end_at_the_root(spark):
    paths = spark.createDataFrame([(3, []), (2, []), (9, [(b"x", 4)])], "conv_id bigint, path array<struct<code: binary, words: bigint>>")
    got = {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"]) for r in prefix_tree(paths).nodes.collect()}
    assert got == {(2, 0): (None, 3, 1, 1), (9, 1): (2, 1, 0, 1)}


def test_search_tree_finds_equal_paths_and_stays_level():
    tree = TernaryTree()
    assert sorted(medians_first(1000)) == list(range(1000))
    nodes = {i: tree.insert([i]) for i in medians_first(1000)}
    assert all(tree.insert([i]) == node and tree.way(node) == [0, node] for i, node in nodes.items())

    def height(node):
        return 1 + max(height(tree.low[node]), height(tree.high[node])) if node else 0
    assert height(tree.down[0]) == 10
