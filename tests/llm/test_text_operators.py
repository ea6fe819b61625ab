"""Packing, secrets, token counts, languages and benchmark overlap against plain versions."""

import math
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelscope.llm import decontaminate, language_id, packing, secret_scan, token_counts
from tests.llm.corpus import empty_documents, odd_documents, odd_texts


@pytest.fixture(scope="module")
def word_vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(folder, "word_bpe_49k.json")


def test_packing_gives_back_every_document(spark, word_vocabulary):
    rows = packing.pack_documents(odd_documents(spark), word_vocabulary, length=256, piece=64, windows=16).collect()
    tokenizer = Tokenizer.from_file(word_vocabulary)
    wanted = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(odd_texts())}
    pieces, sequences = {}, {}
    for r in rows:
        ids = [int.from_bytes(r["ids"][i : i + 4], "little") for i in range(0, len(r["ids"]), 4)]
        assert len(ids) == r["length"] and r["doc_tokens"] == len(wanted[r["doc_id"]])
        pieces.setdefault(r["doc_id"], []).append((r["start"], ids))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc, ids in wanted.items():
        copies = 2 if doc < 2 else 1
        assert len({start for start, _ in pieces[doc]}) * copies == len(pieces[doc])
        assert [t for _, part in sorted(pieces[doc])[::copies] for t in part] == ids
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(r["length"] for r in rows) > 0.9 * 256 * len(sequences)


def test_packing_nothing(spark, word_vocabulary):
    assert packing.pack_documents(empty_documents(spark), word_vocabulary).count() == 0


def test_differencing_balances_and_respects_capacity():
    windows = packing.near_equal_windows([8, 7, 6, 5, 4], 16)
    assert sorted(i for _, members in windows for i in members) == [0, 1, 2, 3, 4]
    assert max(total for total, _ in windows) <= 16
    assert sorted(total for total, _ in packing.karmarkar_karp([8, 7, 6, 5, 4], 2)) == [14, 16]
    # Three items above half of the capacity need three windows, although two would hold their sum.
    assert len(packing.near_equal_windows([6, 6, 6], 10)) == 3


def plain_secrets(text):
    """The base kinds by Python's regular expressions."""
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_secrets_match_plain_expressions(spark):
    import random

    # Credentials made up for the test.
    parts = ["password", "token", "Secret", "api_key", "AKIA", "=", ":", " ", "'", '"', "abc123", "f" * 25, "é", "\n", "x", "ABCDEFGH12345678", "/"]
    rng = random.Random(7)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)] + ["é secret=token: abcdefgh", "a" * 5000, None]
    rows = secret_scan.find_secrets(odd_documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        base = [s for s in r["spans"].split(",") if s.split(":")[0] in ("assign", "access", "hex")]
        assert base == [":".join(map(str, s)) for s in plain_secrets(texts[r["doc_id"]] or "")]
        assert r["n_hex"] == sum(s.startswith("hex") for s in base) and r["lang"] in ("en", None)


def test_redaction_keeps_everything_else(spark):
    # Made up for the test.
    texts = ["käse password=abcdef1 end\nline", "ghp_" + "aZ3" * 12, "clean", None]
    found = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(odd_documents(spark, texts)).collect()}
    assert found == {0: "käse [assign] end\nline", 1: "[github]", 2: "clean", 3: None}


def test_private_keys_are_redacted_whole(spark):
    # Keys made up for the test.
    lines = ["MIIE" + "aB3/" * 15, "+Zx9" * 16, "Qq1="]
    body = "\n".join(lines)
    texts = ["é\n-----BEGIN PRIVATE KEY-----\n" + body + "\n-----END PRIVATE KEY-----\nafter it"]
    texts += [f"é\n-----BEGIN {kind}-----\nVersion: 1\n\n{body}\n-----END {kind}-----\nafter it" for kind in ("RSA PRIVATE KEY", "ENCRYPTED PRIVATE KEY", "PGP PRIVATE KEY BLOCK")]
    texts += [f"é\n---- BEGIN SSH2 ENCRYPTED PRIVATE KEY ----\n{body}\n---- END SSH2 ENCRYPTED PRIVATE KEY ----\nafter it"]
    texts += [f"é\n-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\n{body}\nafter it", "é\n-----BEGIN EC PRIVATE KEY-----" + "\\n".join(["", *lines]) + "\nafter it"]
    texts += [f"é\n-----BEGIN PRIVATE KEY-----\n{body}\n{texts[0][2:]}", "-----BEGIN PUBLIC KEY-----"]
    found = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(odd_documents(spark, texts)).collect()}
    assert found == {**{i: "é\n[private_key]\nafter it" for i in range(7)}, 7: "é\n[private_key]\n[private_key]\nafter it", 8: texts[8]}


def best_tokens(pieces, unknown, word):
    """Best score and its number of tokens by trying every cut."""
    best = {0: (0.0, 0)}
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[end - 1][0] + size * unknown, best[end - 1][1] + size)]
        options += [(best[s][0] + pieces[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in pieces]
        best[end] = max(options, key=lambda o: o[0])
    return best[len(word)][1]


def test_token_counts_match_plain_segmentation(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = odd_texts()
    guessed = token_counts.read_pieces(vocabulary)
    for pieces in (guessed, token_counts.estimate_pieces(spark, odd_documents(spark), guessed)):
        unknown = token_counts.TokenCounter(pieces).unknown
        for r in token_counts.count_tokens(odd_documents(spark), pieces).collect():
            words = (texts[r["doc_id"]] or "").split()
            known = {w: best_tokens(pieces, unknown, "▁" + w) for w in set(words)}
            assert (r["n_words"], r["n_tokens"]) == (len(words), sum(known[w] for w in words))


def test_piece_probabilities_come_from_the_corpus(spark):
    """``ab`` is first guessed to be rare; the second round sees that it is common."""
    guessed = {"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -1.9, "c": -1.0, "d": -1.0, "cd": -3.0}
    documents = spark.createDataFrame([("ab ab\tab",), ("cd é",), (None,), ("ab",)], "text string").repartition(2)
    assert {bytes(r["word"]).decode(): r["n"] for r in token_counts.count_words(documents).collect()} == {"ab": 4, "cd": 1, "é": 1}
    found = token_counts.estimate_pieces(spark, documents, guessed, rounds=1)
    # Six marks, four times ab, and c and d once; half a token more for each of seven pieces.
    wanted = {"▁": 6.5, "a": 0.5, "b": 0.5, "ab": 4.5, "c": 1.5, "d": 1.5, "cd": 0.5}
    assert found == pytest.approx({p: math.log(n / 15.5) for p, n in wanted.items()})
    assert token_counts.estimate_pieces(spark, documents.limit(0), guessed) == guessed


def test_languages_on_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    dictionaries = language_id.learn_dictionaries(documents, where=~held_out)
    found = language_id.identify_languages(documents.where(held_out & F.col("lang").isNotNull()), dictionaries)
    right, rejected, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.95 and rejected < 0.03


def test_noise_and_unknown_languages_are_rejected(spark, sf001):
    import random

    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    dictionaries = language_id.learn_dictionaries(documents, where=~held_out)
    rng = random.Random(4)
    # Noise made up for the test.
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(60)) for _ in range(300)]
    strange = ["La vita è bella e il sole splende sopra le colline mentre i bambini giocano nel giardino", "Wczoraj wieczorem poszliśmy do kina, a potem na kolację do małej restauracji w centrum"]
    found = {r["doc_id"]: r["rejected"] for r in language_id.identify_languages(odd_documents(spark, noise + strange), dictionaries).collect()}
    assert sum(found[i] for i in range(300)) > 285 and found[300] and found[301]
    words = F.split("text", " ")
    short = documents.where(held_out & (F.size(words) >= 20)).withColumn("text", F.array_join(F.slice(words, 1, 20), " "))
    rejected, rows = language_id.identify_languages(short, dictionaries).agg(F.avg(F.col("rejected").cast("int")), F.count("*")).first()
    assert rows > 100 and rejected < 0.1


def test_languages_of_odd_texts(spark):
    dictionaries = language_id.learn_dictionaries(odd_documents(spark))
    assert list(dictionaries) == ["en"]
    found = {r["doc_id"]: r for r in language_id.identify_languages(odd_documents(spark, [None, "", "12 !", "alpha beta"]), dictionaries).collect()}
    assert [found[i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "en"]
    assert [found[i]["rejected"] for i in range(4)] == [True, True, True, False]
    assert language_id.learn_dictionaries(empty_documents(spark)) == {}
    assert {r["lang_pred"] for r in language_id.identify_languages(odd_documents(spark), {}).collect()} == {"und"}


def plain_overlap(text, items, size):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, body in items:
        item_words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))
        length = min(size, len(item_words))
        for i in range(len(item_words) - length + 1 if length else 0):
            for at in range(len(words) - length + 1):
                if words[at : at + length] == item_words[i : i + length]:
                    hit.update(range(at, at + length))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [8_000_000, 300])
def test_overlap_matches_plain_search(spark, block_bytes):
    texts = [t for t in odd_texts() if t is None or len(t) < 5000]
    items = [(1, texts[9]), (2, None), (3, ""), (10, "ALPHA, beta"), (4, " ".join(texts[10].split()[:4] + texts[11].split())), (4, texts[9]), (5, "中文")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.find_benchmark_overlap(spark, odd_documents(spark, texts), benchmark, size=4, block_bytes=block_bytes).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert (r["n_words"], r["n_hit"], r["items"]) == plain_overlap(texts[r["doc_id"]], items, 4)
        assert r["text"] == texts[r["doc_id"]] and r["host"] == "host"


def test_overlap_with_no_items(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_benchmark_overlap(spark, odd_documents(spark), benchmark).where("n_hit > 0").count() == 0
