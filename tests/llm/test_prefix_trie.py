"""The conversation trie against a plain walk over all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from rivalry.llm.prefix_trie import conversation_turns, prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, path string, saved long"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node, ids in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(n) == len(node) + 1 for n in subtree), sum(n not in parents for n in subtree),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def made_up():
    """Invented conversations that share beginnings, with copies, one very long one and one that extends another."""
    rng = random.Random(7)
    talks = {i: [("user", rng.choice("ab")), *((rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "é" * 5])) for _ in range(rng.randint(0, 5)))]
             for i in range(-3, 300)}
    talks.update({i: [("user", "hello"), ("assistant", "good day")] for i in range(1000, 1400)})
    talks[2000] = [("user", "hello"), ("assistant", "good day"), *[("user", str(i)) for i in range(60)]]
    return talks


@pytest.mark.parametrize("turns_per_task", [100, 200_000])
def test_trie_equals_brute_force(spark, made_up, turns_per_task):
    rows = [(i, t, role, text, "x", 1) for i, turns in made_up.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    trie = prefix_trie(conversation_turns(spark.createDataFrame(rows, COLUMNS)), turns_per_task)
    assert sorted(map(tuple, trie.collect()), key=repr) == brute_force(made_up)


def test_odd_rows(spark):
    # nulls, repeated rows, equal turns and a conversation without turns
    rows = [(1, None, None, "first", "", 0), (1, 0, "user", None, "", 0), (1, 0, "user", None, "", 0), (2, 5, "b", "x", "", 0), (2, 5, "a", "y", "", 0),
            (None, 0, "user", "lost", "", 0), (3, None, "", "first", "", 0)]
    turns = conversation_turns(spark.createDataFrame(rows, COLUMNS))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in turns.collect()} == \
        {1: [("", "first"), ("user", ""), ("user", "")], 2: [("a", "y"), ("b", "x")], 3: [("", "first")]}
    silent = spark.createDataFrame([(9, [])], turns.schema)
    expected = {r.conv_id: [tuple(t) for t in r.turns] for r in turns.collect()} | {9: []}
    assert sorted(map(tuple, prefix_trie(turns.union(silent)).collect()), key=repr) == brute_force(expected)
    assert prefix_trie(turns.limit(0)).count() == 0
