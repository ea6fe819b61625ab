"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.session import run_folder

# Column kinds that the text operators add: Spark type and Arrow type.
KINDS = {
    "long": (T.LongType(), pa.int64()),
    "double": (T.DoubleType(), pa.float64()),
    "boolean": (T.BooleanType(), pa.bool_()),
    "string": (T.StringType(), pa.string()),
    "binary": (T.BinaryType(), pa.binary()),
    "longs": (T.ArrayType(T.LongType()), pa.list_(pa.int64())),
    "strings": (T.ArrayType(T.StringType()), pa.list_(pa.string())),
}


def column(name: str):
    """The column called exactly ``name``, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def without_clashes(names: Sequence[str], added: Sequence[str]) -> list[str]:
    """The names that do not clash with an added column."""
    taken = {a.lower() for a in added}
    return [n for n in names if n.lower() not in taken]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what a worker holds as
    Python objects when texts are long."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def map_texts(
    df: DataFrame,
    text: str,
    compute: Callable[[list[bytes]], dict[str, Sequence]],
    fields: dict[str, str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` of ``df`` (default: all) with the columns ``fields``.

    ``compute`` gets the UTF-8 texts of some rows, null as empty, and returns
    one sequence per field; ``fields`` maps names to ``KINDS``.  An input column named
    like an added one is replaced.
    """
    kept = without_clashes(df.columns if keep is None else keep, list(fields))
    source = df.select(*(column(c) for c in kept), column(text).cast("binary").alias("text_utf8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            made = compute([t or b"" for t in batch.column(len(kept)).to_pylist()])
            added = [pa.array(made[name], KINDS[kind][1]) for name, kind in fields.items()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=[*kept, *fields])

    added = [T.StructField(name, KINDS[kind][0]) for name, kind in fields.items()]
    return source.mapInArrow(run, T.StructType([*source.schema.fields[:-1], *added]))


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back, so that later
    steps neither recompute it nor depend on the executors that made it."""
    folder = run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
