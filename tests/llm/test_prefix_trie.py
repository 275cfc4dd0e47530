"""The conversation trie against a plain dictionary of all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from seatlens.llm import prefix_trie


def plain_trie(conversations):
    """{conv_id: [(role, text), ...]} -> rows as prefix_trie returns them."""
    members, children = defaultdict(list), defaultdict(int)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for k in members:
        if k:
            children[k[:-1]] += 1
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += children[k] == 0
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1].encode().split()) if k else 0
    rows = []
    for k, m in members.items():
        ends = ",".join(str(c) for c in m if len(conversations[c]) == len(k))
        parent = members[k[:-1]][0] if k else None
        rows.append((m[0], len(k), parent, len(m), children[k], leaves[k], saved[k], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def chats():
    # Made-up chats; many begin alike, some are copies, one is long.
    rng = random.Random(4)
    turns = [("user", f"question {k} about  seats") for k in range(4)] + [("bot", "yes"), ("bot", ""), ("", "no")]
    found = {c: [rng.choice(turns) for _ in range(rng.randrange(7))] for c in range(150)}
    found[200] = [("user", str(k)) for k in range(700)]
    found[201] = found[200][:350] + [("bot", "stop")]
    found[202] = found[200][:350]
    return found | {300 + c: [turns[0], turns[4]] for c in range(60)}


def table(spark, chats):
    rows = [(c, t, role or None, text or None, b"x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key binary")


def test_trie_equals_a_plain_dictionary(spark, chats, monkeypatch):
    chats = {c: t for c, t in chats.items() if t}
    want = plain_trie(chats)
    turns = prefix_trie.conversation_turns(table(spark, chats))
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns).collect()), key=str) == want
    monkeypatch.setattr(prefix_trie, "TRIE_KEYS", 20)
    monkeypatch.setattr(prefix_trie, "JOINED_IDS", 3)
    monkeypatch.setattr("seatlens.llm.batches.ROWS", 16)
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns).collect()), key=str) == want


def test_conversations_without_turns_belong_to_the_root(spark):
    turns = spark.createDataFrame([(5, []), (3, [])], "conv_id long, turns array<struct<hash: binary, words: long>>")
    (row,) = prefix_trie.prefix_trie(turns).collect()
    assert tuple(row) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())
    assert prefix_trie.prefix_trie(turns.where("conv_id < 0")).count() == 0


def test_turns_without_a_number_come_first(spark):
    # Made-up turns; two share a number.
    rows = [(1, 2, "b", "x"), (1, None, "z", "x"), (1, 2, "a", "y z"), (None, 1, "a", "x")]
    (row,) = prefix_trie.conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [t["words"] for t in row["turns"]] == [1, 2, 1] and row["turns"][0]["hash"] != row["turns"][2]["hash"]


def test_handles_find_the_deepest_node(chats):
    trie, seen = prefix_trie.ZFastTrie(), set()
    for c, turns in chats.items():
        keys = prefix_trie.beginning_keys([str(t).encode() for t in turns])
        nodes = {n.keys[n.length] for n in trie.handles.values()} | {prefix_trie.ROOT}
        assert trie.deepest(keys).keys[trie.deepest(keys).length] == [k for k in keys if k in nodes][-1]
        trie.insert(c, keys, [0] * len(keys))
        seen.update(keys)
    assert {row[0] for row in trie.expanded()} == seen
    assert prefix_trie.two_fattest(0, 5) == 4 and prefix_trie.two_fattest(4, 7) == 6 and prefix_trie.two_fattest(6, 7) == 7
