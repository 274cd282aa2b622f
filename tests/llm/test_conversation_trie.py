"""Tries of small made-up conversations against a plain version built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from grantlake.llm.conversation_trie import conversation_trie, prefix_node_report

SCHEMA = "conv_id long, turn long, role string, text string, path string, row string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, found in members.items():
        worth = (len(found) - 1) * len(node[-1][1].split()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += worth
    return sorted(
        (min(found), len(node), min(members[node[:-1]]) if node else -1, len(found), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, found in members.items()
    )


def frame(spark, conversations):
    rows = [(c, i, *turn, "x", "y") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def rows(df):
    return sorted(tuple(-1 if x is None else x for x in r) for r in df.collect())


@pytest.mark.parametrize("seed", range(3))
def test_equals_plain_version(spark, seed):
    r = random.Random(seed)
    conversations = {}
    for conv_id in r.sample(range(-5000, 20000), 60):
        start = r.choice(list(conversations.values())) if conversations and r.random() < 0.8 else []
        turns = [(r.choice("ua"), r.choice(["yes", "no no", "", "what  is\tit"])) for _ in range(r.choice([0, 1, 3, 8, 9, 30]))]
        conversations[conv_id] = start[: r.randint(0, len(start))] + turns
    turns, ids = frame(spark, conversations)
    assert rows(prefix_node_report(turns, ("turn",), ids)) == plain(conversations)


def test_odd_rows(spark):
    data = [(1, None, None, "b"), (1, None, "", "a"), (1, 5, "u", None), (2, 0, "", "a"), (2, 1, "", "b"), (2, 1, "", "b")]
    turns = spark.createDataFrame(data, "conv_id long, turn long, role string, text string")
    same = {1: [("", "a"), ("", "b"), ("u", "")], 2: [("", "a"), ("", "b"), ("", "b")]}
    found = conversation_trie(turns).nodes.drop("path")
    assert rows(found) == [x[:-1] for x in plain(same)]
    assert conversation_trie(turns.where("false")).nodes.count() == 0
