"""Grouping near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit for each bit of its shingles' hashes: the value
that most of them have.  Fingerprints a few bits apart are found through a
segment-popcount embedding: the fingerprint is cut into two-bit segments, and the
number of set bits per segment is a point whose Manhattan distance to another point is
at most the number of differing bits.  Eight blocks of segments span a grid.  Points
within distance ``d`` have equal coordinates in at least ``8 - d`` blocks, so an
equi-join on every choice of that many blocks meets each pair; candidates are then
verified on the fingerprints themselves.

Equal fingerprints are one point, and a crowded grid cell is never paired off: its
members are dealt again on a finer grid.  Groups are the connected components of the
links, found by rounds of joins that keep every table on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.common import column, map_texts, stored

SEED = 42
BITS = 64
COARSE, FINE = 8, 12
CROWD = 256
PAIR_BITS = 0x5555555555555555


def fingerprint(text: bytes, shingle: int, chunk: int = 65_536) -> int:
    """The SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space.  A text with fewer
    words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = len(words) - shingle + 1
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, count, chunk):
        upto = min(count, at + chunk)
        spans = zip(starts[at:upto].tolist(), ends[at + shingle - 1 : upto + shingle - 1].tolist())
        hashes = b"".join([digest(line[a:b], SEED) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def block_masks(blocks: int, differing: int) -> list[int]:
    """Bit masks of every choice of all but ``differing`` of ``blocks`` blocks of segments."""
    edges = [2 * (i * (BITS // 2) // blocks) for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - differing)]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def grid_cells(points: DataFrame, blocks: int, distance: int) -> DataFrame:
    """The cells of each fingerprint: its segment counts under every block mask."""
    one, other = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1)
    single = one.bitwiseXOR(other).bitwiseAND(F.lit(PAIR_BITS))
    double = one.bitwiseAND(other).bitwiseAND(F.lit(PAIR_BITS))
    masks = F.array(*(F.lit(signed(m)) for m in block_masks(blocks, distance)))
    return (
        points.select("fingerprint", single.bitwiseOR(F.shiftleft(double, 1)).alias("counts"))
        .select("fingerprint", "counts", F.posexplode(masks).alias("choice", "mask"))
        .select(F.xxhash64("choice", F.col("counts").bitwiseAND(F.col("mask"))).alias("cell"), "fingerprint")
    )


def forest(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect the members exactly as all their links would."""
    links, rest = [], members
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= distance
            links += [(int(one), int(other)) for other in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def cell_links(cells: DataFrame, distance: int, crowd: int | None) -> DataFrame:
    """Links (a, b) between the fingerprints of each cell, at most one fewer than its members.

    The members of a cell with more than ``crowd`` come back as (a, null) instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, members, size = None, [], 0  # the cell that may go on in the next batch

        def closed() -> list[tuple[int, int | None]]:
            if crowd is not None and size > crowd:
                return [(int(m), None) for part in members for m in part]
            return forest(np.concatenate(members), distance) if size > 1 else []

        for batch in batches:
            keys, values = (batch.column(i).to_numpy() for i in range(2))
            out: list[tuple[int, int | None]] = []
            if len(keys):
                edges = np.flatnonzero(np.diff(keys)) + 1
                starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(keys)]))
                # Cells with one member are the rule; the first and last may span batches.
                several = np.flatnonzero(ends - starts > 1)
                for i in sorted({0, *several.tolist(), len(starts) - 1}):
                    a, b = int(starts[i]), int(ends[i])
                    if keys[a] != cell:
                        out += closed()
                        cell, members, size = keys[a], [], 0
                    members.append(values[a:b])
                    size += b - a
                    if crowd is not None and size > crowd:
                        # Passed on at once, so that no cell is held whole.
                        out += closed()
                        members = []
            yield links_batch(out)
        yield links_batch(closed())

    def links_batch(links: list[tuple[int, int | None]]) -> pa.RecordBatch:
        ends = [pa.array([link[i] for link in links], pa.int64()) for i in range(2)]
        return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def fingerprint_links(spark: SparkSession, points: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``distance`` bits apart."""
    found = stored(spark, cell_links(grid_cells(points, COARSE, distance), distance, CROWD), "near_duplicates")
    crowded = found.where(F.col("b").isNull()).select(F.col("a").alias("fingerprint")).distinct()
    finer = cell_links(grid_cells(crowded, FINE, distance), distance, None)
    return found.where(F.col("b").isNotNull()).union(finer)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every linked node, where root is the smallest node it can reach.

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest neighbour, until nothing changes.  Rounds grow with the logarithm of the
    longest path, and each is written to the shared folder.
    """

    def pointed(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def summary(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(spark, pointed(links), "components")
    state = summary(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = pointed(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select("b", "least").union(least).toDF("a", "b")
        edges = stored(spark, pointed(small), "components")
        before, state = state, summary(edges)
        if state == before:
            return edges.union(edges.select("b", "b").distinct()).toDF("node", "root")


def group_near_duplicates(
    spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """One row per document: the id column, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits (0 to
    7); ``component_id`` is the smallest id that links lead to, the document's own
    included.  Texts without words, null ones too, have fingerprint zero and are linked
    like any other.  Repeated rows stay, and rows with a null id get the smallest id of
    their group, null if it has none.  Other columns are left out.
    """
    if not 0 <= distance < COARSE:
        raise ValueError(f"distance must be between 0 and {COARSE - 1}")
    keyed = documents.select(column(id_column).alias("id"), column(text).alias("text"))
    marked = map_texts(keyed, "text", lambda texts: {"fingerprint": [fingerprint(t, shingle) for t in texts]}, {"fingerprint": "long"}, ["id"])
    marked = stored(spark, marked, "near_duplicates")
    points = stored(spark, marked.groupBy("fingerprint").agg(F.min("id").alias("least")), "near_duplicates")
    nodes = connected_components(spark, fingerprint_links(spark, points, distance))
    rooted = points.join(nodes, points["fingerprint"] == nodes["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
