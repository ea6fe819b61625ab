"""Jobs over the odd tables, against plain versions of what their digests cover."""

import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq

from parcelscope.llm import jobs


def test_documents_without_repeats(spark, data_root):
    folder = os.path.join(data_root, "odd")
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()}
    places = {doc: [hash(t[i : i + 400]) for i in range(len(t) - 399)] for doc, t in texts.items()}
    seen = Counter(h for found in places.values() for h in found)
    rows = {r["doc_id"]: r for r in jobs.documents_without_repeats(spark, folder).collect()}
    assert set(rows) == set(texts)
    for doc, text in texts.items():
        kept, end, spans = [], 0, 0  # up to where bytes are removed so far
        for i in range(len(text)):
            if i < len(places[doc]) and seen[places[doc][i]] > 1:
                spans += i > end or not (i or end)
                end = i + 400
            if i >= end:
                kept.append(text[i])
        row = rows[doc]
        assert (row["n_bytes"], row["n_removed"]) == (len(text), len(text) - len(kept))
        assert row["kept_sha256"] == hashlib.sha256(bytes(kept)).hexdigest()
        assert row["n_spans"] == spans
    assert any(r["n_spans"] for r in rows.values())
