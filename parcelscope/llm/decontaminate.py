"""Finding benchmark passages in documents with a prefix-filtered set join.

Every run of ``size`` consecutive item words is a window.  Containing a window takes
all of its words, so one necessary word is enough to find candidates: the rarest one
in the corpus.  Documents are matched on those words alone; a candidate must fit into
the document at the word's position and is then compared word for word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.llm.common import column, small_batches, stored, without_clashes

# Words are runs of ASCII letters and digits and of all characters beyond ASCII;
# A-Z become a-z and every other ASCII character separates.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def corpus_counts(documents: DataFrame, text: str, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all documents."""
    source = documents.select(column(text).cast("binary").alias("text_utf8"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in small_batches(batches):
            for t in batch.column(0).to_pylist():
                found.update(filter(vocabulary.__contains__, words_of(t or b"")))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    rows = source.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r["word"]): r["n"] for r in rows}


class WindowIndex:
    """The distinct windows of all items by their rarest word, with the items that have them."""

    def __init__(self, items: list[tuple[str, list[bytes]]], counts: dict[bytes, int], size: int):
        windows: dict[tuple[bytes, ...], set[str]] = {}
        for item_id, words in items:
            for start in range(max(1, len(words) - size + 1)):
                windows.setdefault(tuple(words[start : start + size]), set()).add(item_id)
        self.anchors: dict[bytes, list[tuple[int, list[bytes], set[str]]]] = {}
        for window, owners in windows.items():
            place = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
            self.anchors.setdefault(window[place], []).append((place, list(window), owners))

    def mark(self, words: list[bytes], marks: bytearray, found: set[str]) -> None:
        """Mark the words inside occurring windows and add the items these belong to."""
        if self.anchors.keys().isdisjoint(words):
            return
        for at, word in enumerate(words):
            for place, window, owners in self.anchors.get(word, ()):
                start, end = at - place, at - place + len(window)
                if start >= 0 and words[start:end] == window:
                    marks[start:end] = b"\x01" * len(window)
                    found |= owners


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str, most: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Ids and words of the items in blocks of about ``most`` bytes, by a hash of the text."""
    items = benchmark.select(column(item_id).cast("string").alias("item"), column(text).cast("binary").alias("text_utf8"))
    items = items.where(F.col("text_utf8").isNotNull())
    blocks = (items.agg(F.sum(F.length("text_utf8"))).first()[0] or 0) // most + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text_utf8", "item"), F.lit(blocks)) == block).toLocalIterator()
        split = [("null" if r["item"] is None else r["item"], words_of(bytes(r["text_utf8"]))) for r in rows]
        yield [(item, words) for item, words in split if words]


def find_benchmark_overlap(
    spark: SparkSession,
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    size: int = 10,
    keep=None,
    block_bytes: int = 8_000_000,
) -> DataFrame:
    """Add what each document shares with ``benchmark`` to ``documents``, or to its columns ``keep``.

    ``n_words`` counts the document's words, ``n_hit`` those inside any occurrence of a
    window of ``size`` consecutive item words (an item with fewer words is one window);
    ``items`` lists the ids of the items with occurring windows, sorted as strings.
    Null or empty texts have no words, and items without words never match.  Rows with
    equal item ids count as one item, and a null id reads ``null``.  An input column
    with such a name is replaced.

    The benchmark goes to the executors in blocks of about ``block_bytes``, each with a
    pass over the documents, so it need not fit into their memory.
    """
    kept = without_clashes(documents.columns if keep is None else keep, ["n_words", "n_hit", "items", text])
    whole = keep is None or text in keep
    state = documents.select(
        *(column(c) for c in kept),
        column(text).cast("binary").alias("text_utf8"),
        F.lit(None).cast("binary").alias("overlap_marks"),
        F.lit(None).cast("array<string>").alias("items"),
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in state.schema])
    blocks = benchmark_blocks(benchmark, item_id, item_text, block_bytes)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        counts = corpus_counts(documents, text, frozenset(w for _, words in block for w in words)) if block else {}
        index = spark.sparkContext.broadcast(WindowIndex(block, counts, size))
        last = following is None

        def run(batches: Iterator[pa.RecordBatch], index=index, last=last) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                texts, marks, items = (batch.column(len(kept) + i).to_pylist() for i in range(3))
                found = []
                for t, marked, before in zip(texts, marks, items):
                    words = words_of(t or b"")
                    hit, named = bytearray(marked or bytes(len(words))), set(before or ())
                    index.value.mark(words, hit, named)
                    found.append((None if last or not named else bytes(hit), sorted(named), len(words), hit.count(1)))
                columns = list(zip(*found)) or [()] * 4
                arrays = [pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.list_(pa.string()), pa.int64(), pa.int64()))]
                texts = batch.column(len(kept)) if whole or not last else pa.nulls(len(batch), pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], texts, *arrays], names=schema.names)

        state = state.mapInArrow(run, schema)
        if not last:
            state = stored(spark, state, "benchmark_overlap")
        block = following
    own = {c: column(c) for c in kept} | ({text: F.col("text_utf8").cast("string").alias(text)} if whole else {})
    order = [c for c in (documents.columns if keep is None else keep) if c in own]
    return state.select(*(own[c] for c in order), "n_words", "n_hit", "items")
