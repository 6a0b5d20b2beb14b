"""The trie of conversation beginnings against a plain version. All turns are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from herdlake.llm import prefix_trie
from herdlake.llm.prefix_trie import Shard, prefix_trie as trie, splitters

TURNS = "conv_id long, turn long, role string, text string, shard string, path string"
R = random.Random(5)
NODE = [*prefix_trie.NODE, "ends_sha256"]


def plain(conversations):
    """Rows of all nodes, from lists of turns by id."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def totals(path):
        below = [totals(child) for child in children[path]]
        saved = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        return max(1, sum(b[0] for b in below)), saved + sum(b[1] for b in below)

    for path, own in members.items():
        parent = min(members[path[:-1]]) if path else None
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        yield (len(path), min(own), parent, len(own), len(children[path]), *totals(path), hashlib.sha256(ends.encode()).hexdigest())


def made_up(count):
    """Conversations that share beginnings, a third of which are copies of one."""
    said = [("user", "a"), ("user", "bb"), ("assistant", "a"), ("", ""), ("user", "long é")]
    hot = [R.choice(said) for _ in range(30)]
    found = {c: [R.choice(said[: 2 + c % 4]) for _ in range(R.randint(0, 6))] for c in range(-3, count)}
    found |= {c: hot for c in range(1, count, 3)}
    return found | {c: hot[: R.randint(0, 30)] + [R.choice(said)] for c in range(2, count, 7)}


@pytest.mark.parametrize("shards", [1, 2, 7, 60])
def test_equals_a_plain_version(spark, shards, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK", 5)
    conversations = made_up(300)
    turns = [(c, n, role or None, text or None, "x", None) for c, said in conversations.items() for n, (role, text) in enumerate(said)]
    R.shuffle(turns)
    turns = spark.createDataFrame(turns, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(row) for row in trie(turns, ids, shards=shards).select(NODE).collect()]
    expected = list(plain(conversations))
    assert len(got) == len(expected) and set(got) == set(expected)


def test_odd_rows(spark):
    rows = [
        (1, 2, "user", "then", None, None),
        (1, None, "user", "first", None, None),  # a null turn comes first
        (2, 0, "user", "first", None, None),
        (2, 0, "user", "first", None, None),  # a repeated row is a turn of its own
        (None, 0, "user", "first", None, None),  # belongs to no conversation
    ]
    got = {(r.depth, r.conv_id): r.n_convs for r in trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {(0, 1): 2, (1, 1): 2, (2, 1): 1, (2, 2): 1}
    assert trie(spark.createDataFrame([], TURNS)).count() == 0


def test_long_unshared_paths_do_not_grow_the_skeleton():
    paths = sorted((bytes([n]) * 16 * 500, n) for n in range(50))
    cuts = splitters(paths, 10)
    assert len(cuts) == 9 and {len(path) for path, _ in cuts} == {16}


def test_a_shard_holds_only_waiting_nodes():
    shard = Shard(0, [])
    for n in range(1000):
        shard.add(n, n.to_bytes(16, "big"), [1])
        assert sum(len(node.waiting) for node in shard.open) <= 1
