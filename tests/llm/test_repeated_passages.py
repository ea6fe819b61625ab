"""Removing repeated passages, against counting every string of the given length."""

import random
from collections import Counter

from parcelscope.llm import repeated_passages
from tests.llm.corpus import empty_documents, odd_documents, odd_texts


def plain_removal(texts, length):
    """(bytes left, stretches removed) of each text."""
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    for body in bodies:
        gone = [False] * len(body)
        for i in range(len(body) - length + 1):
            if seen[body[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(body) + 1) if (i > 0 and gone[i - 1]) != (i < len(body) and gone[i])]
        yield bytes(b for b, g in zip(body, gone) if not g), edges


def check(spark, texts, length):
    rows = repeated_passages.remove_repeated(spark, odd_documents(spark, texts), length=length).collect()
    # The helper repeats the first two rows.
    wanted = list(plain_removal([*texts, *texts[:2]], length))
    assert len(rows) == len(wanted)
    for row in rows:
        kept, removed = wanted[row["doc_id"]]
        assert (bytes(row["kept"]), row["removed"], row["n_bytes"]) == (kept, removed, len((row["text"] or "").encode()))


def test_matches_counting(spark):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh ", k=150))
    periodic = ["ab" * 400, "a" * 1500, "a" * 1490 + "b", "x" + "a" * 99, passage * 3]
    shared = [f"{rng.random()}{passage[rng.randint(0, 60):]}{rng.random()}" for _ in range(40)]
    check(spark, [*odd_texts()[:6], *odd_texts()[7:], *periodic, *shared], 100)


def test_crowded_anchors_are_cut_again(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", 5)
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh ", k=110))
    texts = [f"{rng.choice('xyz')}{rng.choice('uvw')}{passage[rng.randint(0, 20):]}{rng.choice('xyz') * rng.randint(0, 3)}{rng.random()}" for _ in range(60)]
    check(spark, texts, 100)


def test_strings_are_dealt_by_anchor_after_a_join_on_it(spark):
    """Without a repartition of its own, a join that turns into a broadcast scatters an anchor's strings."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        strings = spark.range(9).selectExpr("id as anchor", "binary('a') as content", "1L as copies", "binary('a') as text")
        joined = strings.join(spark.range(3).toDF("anchor"), "anchor", "left_anti")
        plan = repeated_passages.sorted_strings(joined, 100)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "REPARTITION_BY_COL" in plan


def test_no_documents(spark):
    assert repeated_passages.remove_repeated(spark, empty_documents(spark)).count() == 0
