"""Periodic runs against trying every period of every text."""

import hashlib
import random

from parcelscope.llm import periodic_runs
from tests.llm.corpus import empty_documents, odd_documents, odd_texts


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)  # the smallest comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    return b" ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def stuttering_texts():
    """Made-up texts of few different words with phrases said many times."""
    rng = random.Random(6)
    for _ in range(300):
        letters = rng.choice(["ab", "abc", "abcdefgh"])
        words = rng.choices(letters, k=rng.randint(0, 50))
        at = rng.randint(0, len(words))
        phrase = rng.choices(letters, k=rng.randint(1, 13))
        yield " ".join(words[:at] + (phrase * 9)[: rng.randint(0, 9 * len(phrase))] + words[at:])


def test_matches_trying_every_period(spark):
    texts = [*(t for t in odd_texts() if len(t or "") < 10_000), *stuttering_texts(), "x y " * 9, "a" + "\x0b\x0c a" * 7]
    rows = periodic_runs.find_periodic_runs(odd_documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs
        assert (row["n_words"], row["collapsed"].encode()) == (len(words), plain_collapse(words, runs))


def test_long_text_and_no_documents(spark):
    text = "so it goes " * 30_000
    row = periodic_runs.find_periodic_runs(odd_documents(spark, [text, None])).where("doc_id = 0").first()
    assert [tuple(r) for r in row["runs"]] == [(0, 90_000, 3)] and row["collapsed"] == "so it goes"
    assert periodic_runs.find_periodic_runs(empty_documents(spark)).count() == 0


def test_digests(spark):
    found = periodic_runs.find_periodic_runs(odd_documents(spark, ["a a a a a a b c b c b c b c b", "none here"]), keep=["doc_id"])
    rows = {r["doc_id"]: r.asDict() for r in periodic_runs.run_digests(found).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[0] == dict(doc_id=0, n_runs=2, start=6, length=9, period=2, exponent_milli=4500, runs_sha256=sha("0,6,1\n6,9,2\n"), collapsed_sha256=sha("a b c"))
    assert rows[1] == dict(doc_id=1, n_runs=0, start=None, length=None, period=None, exponent_milli=None, runs_sha256=sha(""), collapsed_sha256=sha("none here"))
