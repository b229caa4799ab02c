"""The conversation trie against a plain dictionary of all openings."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.llm.prefix_trie import build_trie, with_end_digests

TURNS = "turn long, role string, extra int, conv_id long, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """By smallest member and depth: parent, members, children, leaves, saved characters, digest of ends."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = defaultdict(list)
    for opening in members:
        if opening:
            below[opening[:-1]].append(opening)
    leaves, saved = {}, {}
    for opening in sorted(members, key=len, reverse=True):
        children = below[opening]
        leaves[opening] = sum(leaves[c] for c in children) or 1
        own = (len(members[opening]) - 1) * len(opening[-1][1]) if opening else 0
        saved[opening] = own + sum(saved[c] for c in children)
    return {(min(convs), len(o)): (
        min(members[o[:-1]]) if o else None, len(convs), len(below[o]), leaves[o], saved[o],
        hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(o)).encode()).hexdigest())
        for o, convs in members.items()}


def trie_of(spark, conversations, shard_turns):
    rows = [(n, role, 7, conv, text) for conv, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng = np.random.default_rng(1)
    rows = [rows[i] for i in rng.permutation(len(rows))]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = with_end_digests(build_trie(spark.createDataFrame(rows, TURNS), ids, shard_turns)).collect()
    assert len(got) == len({(r["conv_id"], r["depth"]) for r in got})
    return {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
                                         r["saved_characters"], r["ends_sha256"]) for r in got}


@pytest.mark.parametrize("shard_turns", [9, 60, 1 << 20])
def test_trie_equals_plain_dictionary(spark, shard_turns):
    """Made-up chats of few different turns; ranges cut through nodes of every depth."""
    rng = np.random.default_rng(5)
    turns = [("user", "hé"), ("user", ""), ("", "ok then"), ("assistant", "a 🙂 b")]
    chats = {int(c): [turns[i] for i in rng.integers(0, 4, rng.integers(0, 7)) ** 2 // 3] for c in rng.permutation(200)}
    chats |= {1000 + c: [turns[0]] * 5 for c in range(60)} | {2000: [turns[0]] * 100, 2001: [turns[0]] * 70 + [turns[1]]}
    assert trie_of(spark, chats, shard_turns) == plain_trie(chats)


def test_conversations_without_turns(spark):
    assert trie_of(spark, {}, 9) == {}
    assert trie_of(spark, {4: [], 2: []}, 9) == plain_trie({4: [], 2: []})


def test_nulls_and_order(spark):
    """A null turn comes first, null texts are empty, repeated turns count, rows without an id don't."""
    rows = [(2, "user", 1, 1, "b"), (None, None, 1, 1, None), (1, "user", 1, 1, "a"), (1, "user", 1, None, "x"), (1, "user", 1, 1, "a")]
    nodes = build_trie(spark.createDataFrame(rows, TURNS)).nodes.orderBy("depth").collect()
    assert [r["n_convs"] for r in nodes] == [1] * 5
    same = plain_trie({1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]})
    assert trie_of(spark, {1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]}, 9) == same
