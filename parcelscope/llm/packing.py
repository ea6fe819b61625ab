"""Packing documents into training sequences of a fixed length.

A document longer than a sequence first fills whole sequences.  What is left of each
document goes into shared sequences, chosen by Karmarkar-Karp multiway differencing:
partial partitions with opposing imbalances are merged until one partition remains,
whose windows have nearly equal sums.  Packing runs inside each input partition, so
no token crosses the network and a lost task packs its own rows again.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from parcelscope.llm.common import column

ID_BYTES = 4


def byte_alphabet() -> dict[int, str]:
    """The letters that byte-level vocabularies write for bytes: printable Latin-1
    characters stand for themselves, the others for 256 onwards."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + hidden.index(b)) for b in hidden}


class WordIds(dict):
    """Token ids, as little-endian 32-bit integers, of words without white space.

    For lower-casing word vocabularies that drop white space, a text's ids are those
    of its words in order, so each distinct word is tokenized once.  At most ``most``
    words are remembered.
    """

    def __init__(self, path: str, most: int = 400_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.letters = byte_alphabet()
        self.piece_ids: dict[str, bytes] = {}
        self.most = most

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > self.most:
            self.clear()
            self.piece_ids.clear()
        if any(s in text for s in self.specials):
            return self._plainly(text)
        return b"".join(map(self.__getitem__, text.split(" ") if "\n" not in text else text.replace("\n", " ").split(" ")))

    def _plainly(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join(i.to_bytes(ID_BYTES, "little") for i in ids)

    def __missing__(self, word: str) -> bytes:
        # A capital sigma lower-cases by its place in a word; the tokenizer ignores that.
        if "Σ" in word:
            ids = self._plainly(word)
        else:
            ids = b"".join(map(self._piece, self.pieces.findall(unicodedata.normalize("NFC", word).lower())))
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        ids = self.piece_ids.get(piece)
        if ids is None:
            spelled = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.letters)
            ids = b"".join(t.id.to_bytes(ID_BYTES, "little") for t in self.tokenizer.model.tokenize(spelled))
            self.piece_ids[piece] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The vocabulary at ``path``, kept by a worker with its known words from task to task."""
    return WordIds(path)


def karmarkar_karp(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Split the items into ``windows`` windows with nearly equal sums.

    Returns (sum, item positions) of the windows that hold anything.  A partial
    partition lists its non-empty windows from the largest to the smallest; the two
    with the widest spread are merged, largest windows with smallest, until one is left.
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(one) + len(other) - windows)
        apart = len(one) - shared
        merged = one[:apart] + other[: len(other) - shared]
        merged += [(a[0] + b[0], a[1] + b[1]) for a, b in zip(one[apart:], reversed(other[len(other) - shared :]))]
        merged.sort(key=lambda w: -w[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(heap, (-spread, made, merged))
        made += 1
    return heap[0][2] if heap else []


def near_equal_windows(sizes: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """Windows of at most ``capacity``: as few as the sum allows, then more for as long
    as one is too full."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        split = karmarkar_karp(sizes, windows)
        if not split or split[0][0] <= capacity:
            return split
        windows += 1


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    end_id: int = 1,
    piece: int = 512,
    windows: int = 256,
) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    A document is its token ids followed by ``end_id``; a null or empty text is the
    end id alone.  What remains of a document after whole sequences is cut into pieces
    of at most ``piece`` tokens, and the pieces of about ``windows`` sequences are
    balanced together.  Returns one row per piece: the id column, ``start`` (tokens of
    the document before it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Repeated rows are packed each;
    other columns are left out; an empty table gives no rows.
    """
    source = documents.select(column(id_column).alias("packed_id"), column(text).cast("string").alias("packed_text"))
    end = end_id.to_bytes(ID_BYTES, "little")
    names = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        waiting: list[tuple] = []  # (id, start, ids, document tokens)
        tokens, id_type = 0, None

        def flush() -> None:
            nonlocal sequence, tokens
            for _, members in near_equal_windows([len(w[2]) // ID_BYTES for w in waiting], length):
                offset = 0
                for doc, start, ids, total in (waiting[i] for i in members):
                    rows.append((doc, start, len(ids) // ID_BYTES, ids, total, sequence, offset))
                    offset += len(ids) // ID_BYTES
                sequence += 1
            waiting.clear()
            tokens = 0

        def batch_of_rows() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            rows.clear()
            arrays = [pa.array(values, kind) for values, kind in zip(columns, [id_type, *kinds])]
            return pa.RecordBatch.from_arrays(arrays, names=[id_column, *names])

        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(body.as_py() or "") + end
                total, start = len(ids) // ID_BYTES, 0
                while total - start >= length:
                    rows.append((doc, start, length, ids[start * ID_BYTES : (start + length) * ID_BYTES], total, sequence, 0))
                    sequence += 1
                    start += length
                while start < total:
                    part = ids[start * ID_BYTES : (start + piece) * ID_BYTES]
                    waiting.append((doc, start, part, total))
                    tokens += len(part) // ID_BYTES
                    start += piece
                if tokens >= windows * length:
                    flush()
                if len(rows) >= 2000:
                    yield batch_of_rows()
        flush()
        if rows:
            yield batch_of_rows()

    id_field = T.StructField(id_column, source.schema[0].dataType)
    spark_types = [T.LongType(), T.LongType(), T.BinaryType(), T.LongType(), T.LongType(), T.LongType()]
    return source.mapInArrow(run, T.StructType([id_field, *(T.StructField(n, t) for n, t in zip(names, spark_types))]))
