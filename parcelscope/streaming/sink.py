"""A ``foreachBatch`` handler that keeps a merged table and derived results as
snapshots numbered by micro-batch id."""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parcelscope.plans.incremental import KEYS, merge_reports
from parcelscope.plans.snapshots import latest_days, latest_version, mark_days, read_days, snapshot_path
from parcelscope.schema import REPORT_SCHEMA

Result = Callable[[DataFrame, DataFrame, int], DataFrame]


class SnapshotSink:
    """Merge each micro-batch into the table ``<root>/table`` and write results.

    The table has one row, the latest, for each of the ``keys``.  It is kept by ``date``,
    and a micro-batch rewrites only the dates that its reports change.  ``prepare`` makes
    the table's columns from a micro-batch, all reports or those that count.  ``results``
    map a name to a function of (table, batch, version) giving a DataFrame written as a
    ``<root>/<name>`` snapshot, in the order given; ``side`` outputs map a name to a
    function of the raw micro-batch whose rows are written to
    ``<root>/<name>/run=<checkpoint>/batch=<id>``.  Every micro-batch is merged into the
    newest stored table, also when the stream starts over with a new checkpoint, and gets
    the next version.  A batch that comes again changes nothing in the table.
    """

    def __init__(
        self,
        root: str,
        table_schema: T.StructType,
        prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
        results: dict[str, Result] | None = None,
        side: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
        keys: tuple[str, ...] = KEYS,
    ):
        self.root = root.rstrip("/")
        self.table_schema, self.prepare, self.keys = table_schema, prepare, keys
        self.results, self.side = results or {}, side or {}
        self.run = "0"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last, held = latest_days(spark, self.root)
        version = last + 1
        for name, fn in self.side.items():
            fn(batch).write.mode("overwrite").parquet(f"{self.root}/{name}/run={self.run}/batch={batch_id:08d}")
        held = merge_reports(spark, self.root, version, held, self.prepare(batch), self.table_schema, self.keys)
        table = read_days(spark, f"{self.root}/table", held, self.table_schema)
        for name, fn in self.results.items():
            fn(table, batch, version).write.mode("overwrite").parquet(snapshot_path(f"{self.root}/{name}", version))
        # One mark completes the batch: the table and every result share it.
        mark_days(spark, self.root, version, held)

    def table(self, spark: SparkSession) -> DataFrame:
        _, held = latest_days(spark, self.root)
        return read_days(spark, f"{self.root}/table", held, self.table_schema)

    def result(self, spark: SparkSession, name: str) -> DataFrame:
        version = latest_version(spark, self.root)
        if version is None:
            raise ValueError(f"no micro-batch has produced {name} yet")
        return spark.read.parquet(snapshot_path(f"{self.root}/{name}", version))


def read_feed(
    spark: SparkSession,
    source_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: T.StructType = REPORT_SCHEMA,
) -> DataFrame:
    """The report feed in ``source_dir`` as a stream with the declared schema;
    ``file_glob`` picks the feed's files, ``max_files_per_trigger`` bounds a
    micro-batch."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _writer(stream: DataFrame, sink: SnapshotSink, checkpoint: str | None):
    checkpoint = checkpoint or f"{sink.root}/_checkpoint"
    # Batch ids are unique within a checkpoint only.
    sink.run = f"{zlib.crc32(checkpoint.encode()):08x}"
    return stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)


def start(
    stream: DataFrame, sink: SnapshotSink, processing_time: str = "5 minutes", checkpoint: str | None = None
):
    """Run the stream continuously, one micro-batch every ``processing_time``;
    returns the running query."""
    return _writer(stream, sink, checkpoint).trigger(processingTime=processing_time).start()


def run_available(stream: DataFrame, sink: SnapshotSink, checkpoint: str | None = None) -> None:
    """Process everything the feed holds now in micro-batches, then stop."""
    _writer(stream, sink, checkpoint).trigger(availableNow=True).start().awaitTermination()
