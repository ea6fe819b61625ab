"""Digests of formatted conversations, read back from the formatted text alone."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from parcelscope.llm.chat_template import format_conversations, read_turns, unescape

FIELDS = {"n_turns": T.LongType(), "turns_sha256": T.StringType(), "loss_chars": T.LongType(), "loss_sha256": T.StringType(), "formatted_chars": T.LongType()}


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` that proves its formatting reversible.

    ``turns_sha256`` covers role, newline, text and newline of every turn, and
    ``loss_sha256`` all text that training would learn from, both after unescaping;
    ``loss_chars`` and ``formatted_chars`` count code points.
    """
    formatted = format_conversations(turns)

    def digests(text: str, spans: list[int]) -> tuple[int, str, int, str, int]:
        found = read_turns(text)
        said = "".join(f"{role}\n{body}\n" for role, body in found)
        loss = "".join(unescape(text[a:b]) for a, b in zip(spans[::2], spans[1::2]))
        return len(found), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [digests(t, s) for t, s in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            made = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(kinds), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=[batch.schema.names[0], *FIELDS])

    return formatted.mapInArrow(run, T.StructType([formatted.schema[0], *(T.StructField(n, t) for n, t in FIELDS.items())]))
