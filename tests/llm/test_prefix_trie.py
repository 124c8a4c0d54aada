"""The trie of conversations against one built from plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from clickstar.llm import prefix_trie


def plain(conversations):
    """Nodes as a set of rows, from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        path = tuple((r or "", t or "") for r, t in turns)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    ends, out = defaultdict(list), set()
    for conv, turns in conversations.items():
        ends[tuple((r or "", t or "") for r, t in turns)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, who in members.items():
        own = (len(who) - 1) * len(path[-1][1].split()) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += own
    for path, who in members.items():
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        out.add((min(who), len(path), min(members[path[:-1]]) if path else None, len(who), children[path], leaves[path],
                 saved[path], digest))
    return out


def frame(spark, conversations):
    rows = [(c, "clash", t if t or c % 2 else None) for c, t in conversations.items()]
    return spark.createDataFrame(rows, "conv_id long, size string, turns array<struct<role: string, text: string>>")


@pytest.fixture(scope="module")
def conversations():
    """Chats made up for the test: a few openings recur, one whole chat very often."""
    rng = random.Random(4)
    turns = [("user", "hello there"), ("assistant", "hi, how can I help"), ("user", "my order is late"), (None, None),
             ("", "a b  c"), ("user", "thanks")]
    chats = {i: [rng.choice(turns[:2 + i % 5]) for _ in range(rng.randint(0, 6))] for i in range(300)}
    chats |= {i: turns[:3] for i in range(1000, 1200)}
    return chats | {5000: [("user", f"line {i % 3}") for i in range(150)], 5001: [("user", f"line {i % 3}") for i in range(140)]}


@pytest.mark.parametrize("cells, shard", [(1_000_000, 20_000), (40, 60), (7, 100)])
def test_trie_equals_plain_dictionaries(spark, conversations, cells, shard, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK_CELLS", cells)
    rows = prefix_trie.prefix_trie(frame(spark, conversations), shard=shard).collect()
    got = {tuple(r) for r in rows}
    assert len(rows) == len(got) and got == plain(conversations)


def test_trie_of_odd_tables(spark):
    assert prefix_trie.prefix_trie(frame(spark, {})).count() == 0
    assert {tuple(r) for r in prefix_trie.prefix_trie(frame(spark, {7: []})).collect()} == plain({7: []})


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 0, None, None), (1, 2, "user", "b"), (2, 0, "user", "x")]
    got = prefix_trie.conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got.collect()} == {
        1: [("user", "a"), ("", ""), ("user", "b"), ("user", "c")], 2: [("user", "x")]}
