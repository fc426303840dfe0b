"""The prefix tree equals one built conversation by conversation."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from shoplake.llm import prefix_tree as pt

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def by_prefixes(conversations):
    """Node rows from a dictionary of conversation id to its turns."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)

    def below(p):
        return [p, *(x for c in children[p] for x in below(c))]

    out = []
    for p, found in members.items():
        tree = below(p)
        saved = sum((len(members[x]) - 1) * len(re.findall("[^ \t-\r]+", x[-1][1])) for x in tree if x)
        ends = ",".join(map(str, sorted(c for c in found if len(conversations[c]) == len(p))))
        parent = min(members[p[:-1]]) if p else None
        leaves = sum(not children[x] for x in tree)
        out.append((min(found), len(p), parent, len(found), len(children[p]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def found_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("shard, piece", [(400_000, 50_000), (60, 3)])
def test_tree_equals_prefixes(spark, monkeypatch, shard, piece):
    monkeypatch.setattr(pt, "TURNS_PER_SHARD", shard)
    monkeypatch.setattr(pt, "IDS_PER_PIECE", piece)
    random.seed(7)
    said = [("user", "hi there"), ("user", ""), ("", "user"), ("assistant", "one\ttwo three  four"), ("a", "bc"), ("ab", "c")]
    conversations = {c: [random.choice(said[: 2 + c % 5]) for _ in range(random.choice([0, 1, 2, 3, 3, 9]))] for c in range(-20, 180)}
    conversations |= {c: said[:4] for c in range(1000, 1150)}  # a large group of equal conversations
    conversations[5000] = said * 30
    rows = [(c, k if k else None, r or None, t or None, 1) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    random.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 1)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found_rows(pt.prefix_tree(df, ids)) == by_prefixes(conversations)


def test_turns_with_equal_numbers_have_one_order(spark):
    rows = [(c, 1, "user", t, 0) for c, order in ((1, "abb"), (2, "bab")) for t in order]
    found = found_rows(pt.prefix_tree(spark.createDataFrame(rows, SCHEMA)))
    assert [(r[1], r[3]) for r in found] == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_no_conversations(spark):
    assert found_rows(pt.prefix_tree(spark.createDataFrame([], SCHEMA))) == []
