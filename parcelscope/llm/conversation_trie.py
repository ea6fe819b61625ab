"""The trie of conversation prefixes, with totals of every subtree.

Conversations that begin with the same turns share a path from the root, so training on
the trie costs the tokens of a shared turn once.  The totals of a subtree come from
time-forward processing: nodes are sorted by reverse level order, deepest first, and each
passes its totals forward to its parent through a priority queue that spills to disk.

This is done in two rounds.  A subtree in which few conversations run is a shard, which
one task passes through; a shard is cut where more than the square root of all
conversations would run, so that neither one shard nor the nodes above all shards are
many.  Then the totals of the shard roots go up through the nodes above.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import pickle
from collections.abc import Iterator
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.common import column, small_batches, stored

ROOT = bytes(16)
SMALLEST_SHARD = 256
MESSAGES_HELD = 100_000
ENDS_IN_BLOCK = 65_536

PATHS = {"conv": pa.int64(), "node": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "bytes": pa.int64(), "ends": pa.bool_()}
PATHS_SCHEMA = "conv long, node binary, parent binary, depth long, bytes long, ends boolean"


class SpillingQueue:
    """A priority queue of (key, value, ...) tuples that holds at most ``most`` in memory.

    When there are more, all are written in order to a scratch file without a name, which
    vanishes with the task; only the next tuples of each such run are then held.
    """

    def __init__(self, most: int = MESSAGES_HELD):
        self.most, self.held, self.runs, self.spilled = most, [], [], 0

    def push(self, message: tuple) -> None:
        heapq.heappush(self.held, message)
        if len(self.held) > self.most:
            run = self.replayed(sorted(self.held))
            heapq.heappush(self.runs, (next(run), self.spilled, run))
            self.held, self.spilled = [], self.spilled + 1

    @staticmethod
    def replayed(messages: list[tuple]) -> Iterator[tuple]:
        with TemporaryFile() as file:
            for start in range(0, len(messages), 1000):
                pickle.dump(messages[start : start + 1000], file)
            messages, size = [], file.tell()
            file.seek(0)
            while file.tell() < size:
                yield from pickle.load(file)

    def take(self, key) -> Iterator[tuple]:
        """Remove and yield the messages with ``key``, which must be the least."""
        while self.held and self.held[0][0] == key:
            yield heapq.heappop(self.held)
        while self.runs and self.runs[0][0][0] == key:
            message, number, run = self.runs[0]
            following = next(run, None)
            if following is None:
                heapq.heappop(self.runs)
            else:
                heapq.heapreplace(self.runs, (following, number, run))
            yield message


def conversation_paths(
    spark: SparkSession,
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """The nodes on each conversation's path, from the root down.

    Turns go by ``turn``, then role and text, nulls first; a null role or text reads as
    empty, and repeated rows are repeated turns.  Ids are whole numbers, and rows without
    one are left out.  ``conversations`` may name more of them, which have no turns.  A node
    is known by a digest of all turns down to it.  One task reads a conversation, turn by
    turn, and holds none of it.
    """
    chosen = turns.select(
        column(conversation).cast("long").alias("conv"),
        F.lit(True).alias("said"),
        column(turn).alias("turn"),
        *(F.coalesce(column(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))),
    )
    if conversations is not None:
        silent = conversations.select(column(conversation).cast("long").alias("conv"), F.lit(False).alias("said"))
        chosen = chosen.unionByName(silent.distinct(), allowMissingColumns=True)
    ordered = chosen.where("conv is not null").repartition("conv").sortWithinPartitions("conv", "said", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last node so far, whose conversation may go on
        for batch in small_batches(batches):
            out = []
            for conv, said, _, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting is None or waiting[0] != conv:
                    if waiting:
                        out.append((*waiting, True))
                    waiting = (conv, ROOT, None, 0, 0)
                if said:
                    out.append((*waiting, False))
                    _, above, _, depth, _ = waiting
                    role, text = role.encode(), text.encode()
                    node = hashlib.blake2b(b"%b%d %b%b" % (above, len(role), role, text), digest_size=16).digest()
                    waiting = (conv, node, above, depth + 1, len(text))
            yield paths_batch(out)
        yield paths_batch([(*waiting, True)] if waiting else [])

    def paths_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(PATHS)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, PATHS.values())], names=list(PATHS))

    return stored(spark, ordered.mapInArrow(run, PATHS_SCHEMA), "conversation_trie")


def with_totals(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the totals of their subtrees, each shard processed on its own.

    ``n_children``, ``n_leaves`` and ``saved`` come in with what other shards have passed up,
    ``saved`` with the node's own part, and go out complete.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue()
        for batch in small_batches(batches):
            totals = []
            for shard, depth, node, parent, *total in zip(*(batch.column(n).to_pylist() for n in ("shard", "depth", "node", "parent", "n_children", "n_leaves", "saved"))):
                children, leaves, saved = total
                for _, more_leaves, more_saved in queue.take((-depth, node)):
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves if children else 1
                totals.append((children, leaves, saved))
                if parent is not None and node != shard:
                    queue.push(((1 - depth, parent), leaves, saved))
            made = [pa.array(c, pa.int64()) for c in list(zip(*totals)) or [()] * 3]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *made], names=batch.schema.names)

    columns = [c for c in nodes.columns if c not in ("n_children", "n_leaves", "saved")]
    ordered = nodes.select(*columns, "n_children", "n_leaves", "saved").repartition("shard")
    ordered = ordered.sortWithinPartitions("shard", F.desc("depth"), "node")
    return ordered.mapInArrow(run, ordered.schema)


def prefix_trie(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """One row per distinct conversation prefix, made from ``conversation_paths``.

    ``conv_id`` is the smallest conversation that begins with it, ``parent_conv_id`` that of
    the prefix one turn shorter, null at the root.  ``n_convs`` counts its conversations,
    ``n_children`` the prefixes one turn longer, and ``n_leaves`` those in its subtree that
    no other one extends.  ``saved_tokens`` sums the UTF-8 bytes of last turns that sharing
    saves in the subtree.  ``node`` tells prefixes apart.  No conversations, no rows.
    """
    nodes = paths.groupBy("node").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("bytes").alias("bytes")
    )
    nodes = nodes.withColumns({"saved": (F.col("n_convs") - 1) * F.col("bytes"), "n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long")})
    nodes = stored(spark, nodes, "conversation_trie")
    conversations = nodes.agg(F.max("n_convs")).first()[0] or 0
    most = max(SMALLEST_SHARD, math.isqrt(conversations))
    above = stored(spark, nodes.where(F.col("n_convs") > most), "conversation_trie")
    # The first node of each conversation that is not above the shards is the root of its shard.
    shards = paths.join(above.select("node"), "node", "left_anti").groupBy("conv").agg(F.min_by("node", "depth").alias("shard"))
    below = stored(spark, with_totals(nodes.where(F.col("n_convs") <= most).join(shards, "conv")), "conversation_trie")
    passed = below.where("node = shard").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("more")
    )
    above = above.join(passed, "node", "left").withColumns({
        "n_children": F.coalesce("children", F.lit(0).cast("long")),
        "n_leaves": F.coalesce("leaves", F.lit(0).cast("long")),
        "saved": F.col("saved") + F.coalesce("more", F.lit(0).cast("long")),
        "shard": F.lit(b""),
    })
    done = below.unionByName(with_totals(above.select(below.columns)))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return done.join(parents, "parent", "left").select(
        "node", F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens")
    )


def ends_digests(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the nodes at which conversations end: the SHA-256 of their ids,
    in ascending order and joined by commas.

    Ids are first joined in blocks, so that a node where very many conversations end is
    hashed from few rows."""
    block = F.floor(F.col("conv") / ENDS_IN_BLOCK).alias("block")
    blocks = paths.where("ends").groupBy("node", block).agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in small_batches(batches):
            out = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if node == last:
                    digest.update(b",")
                else:
                    if last is not None:
                        out.append((last, digest.hexdigest()))
                    last, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield digests_batch(out)
        yield digests_batch([] if last is None else [(last, digest.hexdigest())])

    def digests_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        nodes, digests = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])

    return blocks.repartition("node").sortWithinPartitions("node", "block").mapInArrow(run, "node binary, ends_sha256 string")


def trie_report(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of ``turns`` with a digest of the conversations that end at each node."""
    paths = conversation_paths(spark, turns, conversations)
    nodes = prefix_trie(spark, paths).join(ends_digests(paths), "node", "left")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))).drop("node")
