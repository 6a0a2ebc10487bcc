"""The prefix trie against plain dictionaries. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from vellum.llm.conversations import identify_turns, prefix_trie


def content(role, text):
    return hashlib.sha256(f"{len(role or '')}:{role or ''}{text or ''}".encode()).digest()


def in_order(rows):
    """Each conversation's (role, text) pairs from (conv_id, turn, role, text) rows."""
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        found[conv].append((turn is not None, turn or 0, content(role, text), role or "", text or ""))
    return {conv: [turn[3:] for turn in sorted(turns)] for conv, turns in found.items() if conv is not None}


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        out.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                    len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def made_up(seed=5):
    rng = random.Random(seed)
    rows = []
    for conv in range(80):
        length = rng.choice([1, 2, 4, 5, 8, 9, 30])
        for turn in range(length):
            same = turn < conv % 10
            rows.append((conv - 3, turn, "user" if turn % 2 else None, f"turn {turn}" if same else rng.choice("äbc")))
    rows += [(500, None, "user", "late"), (500, None, "user", None), (500, 1, None, ""), (500, 1, "", None),
             (501, 0, "a", "bc"), (502, 0, "ab", "c"), (502, 0, "ab", "c"), (None, 0, "user", "nobody's")]
    return [(*row, "own", 1) for row in rows]


@pytest.mark.parametrize("width", [1, 4])
def test_trie_equals_plain_dictionaries(spark, width):
    rows = made_up()
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, a string, depth int")
    silent = spark.createDataFrame([(900,), (901,)], "conv_id long")
    everyone = turns.select("conv_id").union(silent)
    got = rows_of(prefix_trie(identify_turns(turns.repartition(5)), everyone, width))
    assert got == plain_trie(in_order(rows) | {900: [], 901: []})


def test_one_long_conversation_runs_over_many_parts(spark):
    rows = [(conv, turn, "user", f"{turn % 7} {conv if turn > 900 else ''}") for conv in (4, 9) for turn in range(1000)]
    rows += [(conv, 0, "user", "short") for conv in range(10, 20)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert rows_of(prefix_trie(identify_turns(turns))) == plain_trie(in_order(rows))


def test_empty_tables_and_conversations_without_turns(spark):
    nothing = identify_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert prefix_trie(nothing).collect() == []
    silent = spark.createDataFrame([(3,), (1,)], "conv_id long")
    assert rows_of(prefix_trie(nothing, silent)) == plain_trie({1: [], 3: []})
