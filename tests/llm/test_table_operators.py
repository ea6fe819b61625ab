"""URL rules, licences, near duplicates, chat templates and search against plain versions."""

import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from parcelscope.llm import chat_digests, chat_template, license_scan, near_duplicates, ranked_search, url_rules
from parcelscope.llm.decontaminate import words_of
from tests.llm.corpus import empty_documents, odd_documents, odd_texts

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "com", "/de/"), ("allow", "a.com", "/de/")]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = rest.split("/")[0].split("?")[0].split("#")[0].lower()
        path = rest[len(host) :].split("?")[0].split("#")[0]
    fitting = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_url_rules_match_plain_rules(spark):
    urls = [None, "", "no url", "http://", "HTTP://A.Example.ORG/es/x?q=/en/1", "https://example.org/en/123", "https://example.org/en/2#a", "http://org", "http://org/",
            "http://notorg/", "http://b.a.com/de/1", "http://com/de/", "http://x.com?/de/", "http://a..org//", "x://y://z.org/", "http://example.org/ES/", "http://q.org/" + "a/" * 3000]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls * 2)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == plain_verdict(r["url"])
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(rows)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_licenses(spark):
    # Made-up paragraphs around usual notices.
    wanted = {
        "text\nReleased under the MIT License.\nmore": "mit",
        "Licensed under the Apache License, Version 2.0.\nReleased under the MIT License.": "apache-2.0,mit",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
        "All rights reserved.": "unknown",
        "He lost his driving license.": "",
        "no notice at all": "",
        "": "",
        None: "",
    }
    rows = license_scan.find_licenses(spark, odd_documents(spark, list(wanted))).collect()
    assert len(rows) == len(wanted) + 2
    assert {r["text"]: r["licenses"] for r in rows} == wanted
    assert license_scan.find_licenses(spark, empty_documents(spark)).count() == 0


def test_wrapped_license_texts(spark):
    import textwrap

    def wrapped(*starts, mark=""):
        found = [next(t for _, _, t in license_scan.TEXTS if t.startswith(s)) for s in starts]
        return f"\n{mark}\n".join(textwrap.fill(t, 70, initial_indent=mark, subsequent_indent=mark) for t in found)

    gpl = wrapped("This program is free", "This program is distributed", "You should have", mark="# ")
    wanted = {
        "Some words\n\n" + wrapped("Permission is hereby", "The above copyright", "THE SOFTWARE IS"): "mit",
        gpl: "gpl-3.0",
        gpl.replace("version 3", "version 2"): "unknown",
        wrapped("Redistribution and use", "Redistributions of", "Redistributions in", "Neither the name", "THIS SOFTWARE IS"): "bsd",
        wrapped("Licensed under the Apache", "http://www.apache", "Unless required", mark=" * "): "apache-2.0",
        "The version of this work that he has is new and free and was " * 4 + "Released under the MIT License.": "mit",
    }
    rows = license_scan.find_licenses(spark, odd_documents(spark, list(wanted))).collect()
    assert {r["text"]: r["licenses"] for r in rows} == wanted


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    ones = Counter(bit for s in shingles for bit in range(64) if xxhash.xxh64_intdigest(s, 42) >> bit & 1)
    return sum(1 << bit for bit, n in ones.items() if 2 * n > len(shingles))


def plain_components(marks, distance):
    root = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= distance and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_near_duplicates_match_all_pairs(spark):
    texts = [t for t in odd_texts() if t is None or len(t) < 5000]
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    wanted = plain_components(marks, 4)
    rows = near_duplicates.group_near_duplicates(spark, odd_documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 2
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (f"{marks[i]:016x}", wanted[i]) for i in marks}
    assert near_duplicates.group_near_duplicates(spark, empty_documents(spark)).count() == 0


def test_crowded_cells_lose_no_link(spark):
    """A chain and a dense cloud of fingerprints, with cells of any size dealt again."""
    import random

    rng = random.Random(3)
    values = {0, (1 << 64) - 1, 1 << 63}
    for centre in (rng.getrandbits(64), rng.getrandbits(64)):
        for _ in range(150):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))))
    values = sorted(values)
    points = spark.createDataFrame([(near_duplicates.signed(v),) for v in values], "fingerprint long")
    wanted = plain_components({near_duplicates.signed(v): v for v in values}, 4)
    old = near_duplicates.CROWD
    for crowd in (3, 10_000):
        near_duplicates.CROWD = crowd
        links = near_duplicates.fingerprint_links(spark, points, 4)
        roots = {r["node"]: r["root"] for r in near_duplicates.connected_components(spark, links).collect()}
        groups = [{}, {}]
        for v in wanted:
            groups[0].setdefault(wanted[v], set()).add(v)
            groups[1].setdefault(roots.get(v, v), set()).add(v)
        assert sorted(map(sorted, groups[0].values())) == sorted(map(sorted, groups[1].values()))
    near_duplicates.CROWD = old


def test_conversations_read_back(spark):
    # Chat turns made up for the test, with marks of the template inside.
    turns = [
        (1, 1, "assistant", "</turn>\n<turn user>\nhi \\l </turn>"), (1, 0, "user", "\\### Assistant: </turn> ok"), (1, 2, "assistant", None),
        (2, 0, None, ""), (2, 0, "a>b\n<c\\", "x"), (3, None, "assistant", "é\U0001f600\\"), (3, None, "assistant", "é\U0001f600\\"), (None, 5, "user", "<turn"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r["conv_id"]: r for r in chat_template.format_conversations(table).collect()}
    for conv in (1, 2, 3, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] or 0, t[2] or "", t[3] or ""))
        said = [(t[2] or "", t[3] or "") for t in own]
        assert chat_template.read_turns(rows[conv]["formatted"]) == said
        spans = rows[conv]["loss_spans"]
        loss = "".join(chat_template.unescape(rows[conv]["formatted"][a:b]) for a, b in zip(spans[::2], spans[1::2]))
        assert loss == "".join(text for role, text in said if role == "assistant")
    assert chat_digests.conversation_digests(table).count() == 4
    assert chat_digests.conversation_digests(table.limit(0)).count() == 0


def test_templates_fold_and_refuse():
    tree = chat_template.fold(chat_template.parse("a{{ 'b' | upper }}{% if 'x' == 'x' %}c{% else %}d{% endif %}{{ m.n }}"))
    assert tree == [("text", "aBc"), ("value", None, ["m", "n"], [])]
    assert chat_template.compile_template("{% for x in xs %}{{ x.v }},{% endfor %}")({"xs": [{"v": 1}, {}]}) == ("1,,", [])
    for bad in ("{{ m.n() }}", "{{ x | eval }}", "{% for x in xs %}", "{% endif %}", "{% if x %}{% endif %}", "{{ __import__('os') }}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.compile_template(bad)


def test_search_matches_scoring_every_document(spark):
    texts = odd_texts()
    table = odd_documents(spark, texts)
    found = {}
    for r in ranked_search.search_similar(spark, table, F.col("id") % 5 == 0, k=4, terms=3, block=4).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["match_id"], round(r["score"], 4))
    bags = [(i, Counter(words_of((t or "").encode()))) for i, t in [*enumerate(texts), *enumerate(texts[:2])]]
    lengths = [sum(bag.values()) for _, bag in bags]
    average = sum(lengths) / len(bags)
    df = Counter(w for _, bag in bags for w in bag)
    idf = {w: math.log1p((len(bags) - n + 0.5) / (n + 0.5)) for w, n in df.items()}

    def share(word, bag):
        return idf[word] * bag[word] / (bag[word] + 1.2 * (0.25 + 0.75 * sum(bag.values()) / average))

    hashed = {w: xxhash.xxh64_intdigest(w) - (1 << 63) for w in df}
    for query in range(0, len(texts), 5):
        own = bags[query][1]
        terms = sorted((w for w in own if df[w] > 1), key=lambda w: (-share(w, own), hashed[w]))[:3]
        scores = sorted((-round(sum(2.2 * share(w, bag) for w in terms if w in bag), 4), i) for i, bag in bags if any(w in bag for w in terms))[:4]
        got = found.get(query, {})
        assert [got[r][1] for r in sorted(got)] == pytest.approx([-s for s, _ in scores], abs=2e-4)
    assert ranked_search.search_similar(spark, empty_documents(spark), F.col("id") % 5 == 0).count() == 0


def test_search_asks_with_every_term(spark):
    """Forty words of little weight outvote the twenty rare ones that the first text repeats."""
    common, rare = [f"c{i}" for i in range(40)], [f"r{i}" for i in range(20)]
    texts = [" ".join(common + 3 * rare), " ".join(common), " ".join(rare[:12]), *(" ".join(common[i::4]) for i in range(4)), "own words only"]
    table = odd_documents(spark, texts)
    bags = [(i, Counter(words_of(t.encode()))) for i, t in [*enumerate(texts), *enumerate(texts[:2])]]
    average = sum(sum(bag.values()) for _, bag in bags) / len(bags)
    df = Counter(w for _, bag in bags for w in bag)

    def score(query, bag):
        norm = 1.2 * (0.25 + 0.75 * sum(bag.values()) / average)
        return sum(2.2 * math.log1p((len(bags) - df[w] + 0.5) / (df[w] + 0.5)) * bag[w] / (bag[w] + norm) for w in query if w in bag)

    found = {}
    for r in ranked_search.search_similar(spark, table, F.col("id") % 7 == 0, k=5).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["match_id"], pytest.approx(r["score"], abs=2e-4)))
    for query in (0, 7):
        wanted = sorted(((-score(bags[query][1], bag), i) for i, bag in bags if any(w in bag for w in bags[query][1])))[:5]
        assert [(i, -s) for s, i in wanted] == found[query]


def test_search_keeps_only_the_best_of_all_shards():
    """Made-up documents in two vocabularies, in shards of 300, against scoring every document."""
    rng = np.random.default_rng(5)
    bags = [np.unique(rng.zipf(1.3, 40) % 3000 + 3000 * (i % 2)) for i in range(1500)]
    found = np.bincount(np.concatenate(bags), minlength=6000)
    weights = np.log1p((len(bags) - found + 0.5) / (found + 0.5))
    asked = range(0, len(bags), 3)
    query, term = np.repeat(asked, [len(bags[i]) for i in asked]), np.concatenate([bags[i] for i in asked])
    queries = ranked_search.Queries(query, term, weights[term])
    best = ranked_search.Best(len(asked), 10)
    for at in range(0, len(bags), 300):
        rows = []
        for i in range(at, at + 300):
            size = np.array([len(bags[i])])
            rows.append((np.array([i]), *ranked_search.asked_postings(queries, size, size, bags[i], np.ones(size[0], int), 30.0)))
        ranked_search.ShardIndex(queries, rows).search(queries, best)
        assert np.bincount(best.query).max() <= 10
    norms = [1.2 * (0.25 + 0.75 * len(bag) / 30.0) for bag in bags]
    scores = np.zeros((len(bags), 6000))
    for i, bag in enumerate(bags):
        scores[i, bag] = np.rint(weights[bag] * 2.2 / (1 + norms[i]) * ranked_search.UNIT)
    for number, i in enumerate(asked):
        totals = scores[:, bags[i]].sum(axis=1)
        wanted = [j for j in np.lexsort((np.arange(len(bags)), -totals))[:10] if totals[j] > 0]
        own = best.query == number
        assert best.ids[own].tolist() == wanted and best.scores[own].tolist() == totals[wanted].tolist()
