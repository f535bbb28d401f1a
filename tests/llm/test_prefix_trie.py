"""The conversation trie against a plain one, on small made-up conversations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from starloom.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """``conversations``: id to list of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, rows = defaultdict(list), []
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("container_turns", [1, 7, 100, 10_000])
def test_trie_equals_a_plain_one(spark, container_turns):
    rng = random.Random(container_turns)
    said = [("user", "hi"), ("user", ""), ("", "hi"), ("assistant", "two words"), ("system", "be\tvery brief ")]
    convs = {i: rng.choices(said, k=rng.randint(0, 5)) for i in range(150)}
    convs |= {10_000 + 5000 * i: [said[0]] * 4 for i in range(40)}       # copies, far apart
    convs |= {i: [said[3]] * 30 + rng.choices(said, k=2) for i in range(200, 230)}  # a long common start
    rows = [(c, k, *turn, "kept out") for c, turns in convs.items() for k, turn in enumerate(turns)]
    odd = [(900, None, None, None, ""), (900, 1, "user", "last", ""), (None, 0, "user", "no conversation", "")]
    convs[900] = [("", ""), ("user", "last")]
    rng.shuffle(rows)
    got = prefix_trie(spark.createDataFrame(rows + odd, TURNS).repartition(4),
                      spark.createDataFrame([(c,) for c in convs], "conv_id long"), container_turns=container_turns)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_trie(convs)


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 0, "user", "again", "")] * 2, TURNS)
    assert sorted(r.depth for r in prefix_trie(rows).collect()) == [0, 1, 2]
    assert prefix_trie(rows.limit(0)).count() == 0
