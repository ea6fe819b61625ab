"""Texts made to be slow: each operator ends within seconds, not in quadratic time."""

import time

from parcelscope.llm import decontaminate, secret_scan, url_rules


def seconds(run):
    start = time.perf_counter()
    run()
    return time.perf_counter() - start


def test_heads_that_follow_each_other():
    # Made up: no credential, only the word before one.
    scanner = secret_scan.SecretScanner(secret_scan.BASE_RULES + secret_scan.MORE_RULES)
    text = b"token=" * 170_000
    assert scanner.scan(text)[0] == ("assign", 0, len(text))
    assert seconds(lambda: scanner.scan(text)) < 20


def test_item_and_document_of_one_word():
    index = decontaminate.WindowIndex([("a", [b"so"] * 200), ("b", [b"so"] * 9 + [b"what"])], {b"so": 5, b"what": 1}, 10)
    words, found = [b"so"] * 200_000, set()
    marks = bytearray(len(words))
    assert seconds(lambda: index.mark(words, marks, found)) < 5
    assert found == {"a"} and marks.count(1) == len(words)


def test_host_of_many_labels(spark):
    pages = spark.createDataFrame([(1, "http://" + "a." * 10_000 + "example.org/es/x"), (2, "http://org/")], "page_id long, url string")
    rules = spark.createDataFrame([("block", "example.org", "/es/"), ("allow", "a.b.c.d", "/")], "verdict string, host string, path string")
    rows = {}
    assert seconds(lambda: rows.update({r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages, rules).collect()})) < 20
    assert rows == {1: "block", 2: "allow"}
