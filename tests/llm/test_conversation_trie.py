"""The conversation trie against a plain one in dictionaries; all turns are made up."""

import hashlib
import random
from collections import defaultdict

from parcelscope.llm import conversation_trie


def plain_trie(turns, silent):
    said = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in said.items()}
    members = defaultdict(list)
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[said[conv][:depth]].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def totals(path):
        below = [totals(c) for c in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    for path, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(said[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        yield convs[0], len(path), parent, len(convs), len(children[path]), *totals(path), hashlib.sha256(ends.encode()).hexdigest()


def odd_turns():
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "é", None, ""])) for c in range(-20, 90) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "the same") for c in range(100, 140) for t in range(12)]
    rows += [(500, t, "user", str(t % 3)) for t in range(1500)]
    return [*rows, *rows[:5], (None, 0, "user", "nobody's"), (7, None, "user", "a"), (7, None, None, "b")]


def check(spark):
    turns, silent = odd_turns(), [7, 300, 300, 301]
    frame = spark.createDataFrame([(*t, "mine") for t in turns], "conv_id long, turn long, role string, text string, depth string").repartition(4)
    more = spark.createDataFrame([(c,) for c in silent], "conv_id long")
    rows = conversation_trie.trie_report(spark, frame, more).collect()
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    key = lambda row: row[:2]
    assert sorted((tuple(r[n] for n in names) for r in rows), key=key) == sorted(plain_trie(turns, silent), key=key)


def test_matches_plain_trie(spark):
    import sys

    sys.setrecursionlimit(5000)
    check(spark)


def test_many_shards(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SMALLEST_SHARD", 3)
    monkeypatch.setattr(conversation_trie, "ENDS_IN_BLOCK", 7)
    check(spark)


def test_queue_spills():
    rng = random.Random(9)
    queue = conversation_trie.SpillingQueue(most=10)
    keys = [rng.randint(0, 50) for _ in range(3000)]
    for i, key in enumerate(keys):
        queue.push((key, i))
    assert queue.runs
    for key in sorted(set(keys)):
        assert sorted(queue.take(key)) == [(key, i) for i, k in enumerate(keys) if k == key]
    assert not queue.held and not queue.runs


def test_no_conversations(spark):
    assert conversation_trie.trie_report(spark, spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
