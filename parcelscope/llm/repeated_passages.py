"""Removing passages that occur more than once in a corpus, found with suffix arrays.

A start is repeated when the ``length`` bytes from it also stand elsewhere.  Equal
strings must meet to be compared, so texts are cut into pieces by an anchor: the least
hash among the byte grams of the ``length`` bytes from a start.  Equal strings have
equal anchors wherever they stand.  Anchors that occur once are dropped before any text
moves; of equal pieces one is kept, with the number of its copies.

The pieces that share anchors are then sorted by their suffixes in two stages.  Only the
suffixes smaller than their successors are compared with each other; a scan over the
buckets of first bytes puts all others in their places.  A start is repeated if it has
the first ``length`` bytes in common with a neighbour in that order.

An anchor whose pieces are too many for one sort has them cut again by longer grams, at
last by grams of ``length`` bytes, which only equal strings share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.llm.common import column, stored, without_clashes

# Pieces of one anchor sorted together, bytes sorted at once, and bytes of a text cut at once.
CROWD, SORTED_BYTES, SLAB = 500, 250_000, 1_000_000
PLACE = np.uint64((1 << 24) - 1)
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    both = (one * ODD + other) * ODD
    return both ^ (both >> np.uint64(29))


def folded(values: np.ndarray, covers: int, width: int, join) -> np.ndarray:
    """``values``, each of which stands for ``covers`` places, joined to stand for ``width``."""
    while 2 * covers <= width:
        values = join(values[:-covers], values[covers:])
        covers *= 2
    return join(values[: covers - width], values[width - covers :]) if covers < width else values


def anchors(data: np.ndarray, gram: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start the place of the least hash among those of the ``gram`` bytes at any
    place in its ``length`` bytes, the first if several are equal, and all hashes."""
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    hashes = folded(mixed(words, np.uint64(1)), 8, gram, mixed)
    placed = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
    return (folded(placed, 1, length - gram + 1, np.minimum) & PLACE).astype(np.int64), hashes


def pieces_of(texts: list[bytes], gram: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Which text each piece is from, its first start there, its number of starts, its anchor
    and a digest of all bytes that its starts cover."""
    raw = b"".join(texts)
    data = np.frombuffer(raw, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    ends = begins + np.maximum(sizes - length + 1, 0)
    place, hashes = anchors(data, gram, length)
    cut = np.concatenate(([True], place[1:] != place[:-1], [True]))
    cut[begins[begins < len(cut)]] = True
    cut[ends[ends < len(cut)]] = True
    edges = np.flatnonzero(cut)
    first, last = edges[:-1], edges[1:]
    owner = np.searchsorted(begins, first, "right") - 1
    real = first < ends[owner]
    first, last, owner = first[real], last[real], owner[real]
    digests = [xxhash.xxh3_128_digest(raw[a : b + length - 1]) for a, b in zip(first.tolist(), last.tolist())]
    return owner, first - begins[owner], last - first, hashes[place[first]].view(np.int64), digests


def sorted_directly(data: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` by the ``depth`` bytes that follow each: by words of eight bytes while
    these tell most of them apart, then by the bytes themselves."""
    padded = np.concatenate((data, np.zeros(40, np.uint8)))
    words = np.ndarray((len(data) + 32,), ">u8", padded, 0, (1,))
    places = places[np.argsort(words[places].astype(np.uint64), kind="stable")]
    group = np.cumsum(np.concatenate(([0], words[places[1:]] != words[places[:-1]])))
    for skip in (8, 16, 24):
        sizes = np.bincount(group)
        tied = np.flatnonzero(sizes[group] > 1)
        word = words[places[tied] + skip].astype(np.uint64)
        by_word = np.lexsort((word, group[tied]))
        places[tied] = places[tied][by_word]
        new = np.zeros(len(places), bool)
        new[1:] = group[1:] != group[:-1]
        word = word[by_word]
        new[tied[1:]] |= word[1:] != word[:-1]
        group = np.cumsum(new)
    tied = np.flatnonzero(np.bincount(group)[group] > 1)
    raw, groups = data.tobytes(), group[tied].tolist()
    keys = [(g, raw[i + 32 : i + depth]) for g, i in zip(groups, places[tied].tolist())]
    places[tied] = places[tied][sorted(range(len(keys)), key=keys.__getitem__)]
    return places


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``data`` in the order of their suffixes; those with the same ``depth``
    bytes stand together, in any order."""
    count = len(data)
    places = np.arange(count)
    # Where the run of equal bytes around each place begins and ends.
    changes = np.flatnonzero(data[1:] != data[:-1]) + 1
    starts, ends = np.concatenate(([0], changes)), np.concatenate((changes, [count]))
    run = np.repeat(np.arange(len(starts)), ends - starts)
    after = np.append(data[changes], 0)
    smaller = (after > data[starts])[run]  # than the successor; the last run has none
    smaller[starts[-1] :] = False
    direct = sorted_directly(data, np.flatnonzero(smaller), depth)
    direct_ends = np.cumsum(np.bincount(data[direct], minlength=256))
    order = np.empty(count, np.int64)
    tops = np.concatenate(([0], np.cumsum(np.bincount(data, minlength=256))))
    filled = tops[:-1].copy()

    def place(found: np.ndarray) -> None:
        """Append places to the buckets of their first bytes, in the order given."""
        byte = data[found]
        by_byte = np.argsort(byte, kind="stable")
        counts = np.bincount(byte, minlength=256)
        within = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[filled[byte[by_byte]] + within] = found[by_byte]
        filled[:] += counts

    place(places[-1:])
    for byte in np.flatnonzero(np.diff(tops)).tolist():
        # Each place here ends a run of this byte; the shorter the part of the run, the smaller.
        induced = order[tops[byte] : filled[byte]]
        lengths = induced - starts[run[induced]] + 1
        total = int(lengths.sum())
        back = np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        induced = (np.repeat(induced, lengths) - back)[np.argsort(back, kind="stable")]
        order[tops[byte] : tops[byte] + total] = induced
        sorted_here = direct[direct_ends[byte - 1] if byte else 0 : direct_ends[byte]]
        order[tops[byte] + total : tops[byte + 1]] = sorted_here
        before = order[tops[byte] : tops[byte + 1]] - 1
        before = before[before >= 0]
        place(before[data[before] > byte])
    return order


def repeated_places(texts: list[bytes], length: int) -> np.ndarray:
    """Marks of the places in the joined ``texts`` whose ``length`` bytes lie in one text and
    also stand at another place."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    whole = np.arange(len(data)) + length <= np.repeat(ends, sizes)
    order = suffix_order(data, length)
    order = order[whole[order]]
    marks = np.zeros(len(data), bool)
    one, other = order[:-1], order[1:]
    # The common prefix of neighbours, first in words of eight bytes, then whole.
    words = np.ndarray((max(len(data) - 7, 0),), "<u8", data, 0, (1,))
    for skip in (0, length // 2, length - 8):
        alike = words[one + skip] == words[other + skip]
        one, other = one[alike], other[alike]
    windows = np.lib.stride_tricks.sliding_window_view(data, length) if len(one) else None
    for at in range(0, len(one), 2048):
        a, b = one[at : at + 2048], other[at : at + 2048]
        alike = (windows[a] == windows[b]).all(axis=1)
        marks[a[alike]] = marks[b[alike]] = True
    return marks


def stretches(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of the runs of set marks."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marks, [False]))))
    return edges[::2], edges[1::2] - edges[::2]


PIECES = "key binary, at int, starts int, anchor long, content binary, copies long"
FOUND = "content binary, first int, n int"


def batch(schema: str, columns) -> pa.RecordBatch:
    kinds = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def cut(texts: DataFrame, gram: int, length: int) -> DataFrame:
    """The pieces of ``texts`` (key, copies, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            slabs, size = [], 0  # (key, copies, first byte, bytes)
            for key, copies, body in zip(*(c.to_pylist() for c in found.columns)):
                for begin in range(0, len(body) - length + 1, SLAB):
                    slabs.append((key, copies, begin, body[begin : begin + SLAB + length - 1]))
                    size += len(slabs[-1][3])
                    if size >= SORTED_BYTES:
                        yield pieces_batch(slabs)
                        slabs, size = [], 0
            if slabs:
                yield pieces_batch(slabs)

    def pieces_batch(slabs: list[tuple[bytes, int, int, bytes]]) -> pa.RecordBatch:
        owner, at, starts, anchor, content = pieces_of([s[3] for s in slabs], gram, length)
        begins = np.array([s[2] for s in slabs])
        owners = [slabs[i] for i in owner.tolist()]
        return batch(PIECES, [[s[0] for s in owners], at + begins[owner], starts, anchor, content, [s[1] for s in owners]])

    return texts.select("key", "copies", "text").mapInArrow(run, PIECES)


def sorted_strings(strings: DataFrame, length: int) -> DataFrame:
    """The stretches of repeated starts in ``strings``, each given by its content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def closed() -> pa.RecordBatch:
            marks = repeated_places([text for _, _, text in held], length) if held else np.zeros(0, bool)
            out, begin = [], 0
            for content, copies, text in held:
                own = marks[begin : begin + len(text) - length + 1]
                if copies > 1:
                    own[:] = True
                out += [(content, int(a), int(n)) for a, n in zip(*stretches(own))]
                begin += len(text)
            return batch(FOUND, list(zip(*out)) or [[], [], []])

        for found in batches:
            for anchor, *string in zip(*(c.to_pylist() for c in found.columns)):
                if size > SORTED_BYTES and anchor != last:
                    yield closed()
                    held, size = [], 0
                held.append(string)
                size += len(string[2])
                last = anchor
        yield closed()

    # Dealt by a hash of the anchor: after a join on the anchor itself Spark leaves the repartition
    # out, and may then broadcast that join and read each anchor's strings in several tasks.
    dealt = strings.select("anchor", "content", "copies", "text").repartition(F.xxhash64("anchor"))
    return dealt.sortWithinPartitions("anchor").mapInArrow(run, FOUND)


def joined_spans(spans: Column) -> Column:
    """An array of stretches (first, n) with those that touch made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["first"].alias("first"), (span["first"] + span["n"] - last["first"]).alias("n"))
        touches = F.coalesce(last["first"] + last["n"] == span["first"], F.lit(False))
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<first:int,n:int>>"), add)


def repeated_starts(spark: SparkSession, texts: DataFrame, length: int, grams: list[int]) -> DataFrame:
    """Stretches of the starts in ``texts`` (key, copies, text) that are repeated: (key,
    spans), with one row for each piece that has any."""
    pieces = stored(spark, cut(texts, grams[0], length), "repeated_passages")
    # What is joined is stored first, so that Spark can split the rows of a frequent anchor.
    again = stored(spark, pieces.groupBy("anchor").agg(F.sum("copies").alias("all")).where("all > 1").select("anchor"), "repeated_passages")
    pieces = stored(spark, pieces.join(again, "anchor").select(pieces.columns), "repeated_passages")
    distinct = pieces.groupBy("anchor", "content").agg(F.sum("copies").alias("copies"), F.min(F.struct("key", "at", "starts")).alias("one"))
    wanted = distinct.groupBy("one.key").agg(F.collect_list(F.struct("one.at", "one.starts", "anchor", "content", "copies")).alias("cuts"))
    taken = texts.select("key", "text").join(wanted, "key").select("text", F.explode("cuts").alias("cut"))
    part = F.substring("text", F.col("cut.at") + 1, F.col("cut.starts") + (length - 1))
    strings = stored(spark, taken.select("cut.anchor", "cut.content", "cut.copies", part.alias("text")), "repeated_passages")
    crowded = strings.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor")
    if len(grams) > 1:
        found = sorted_strings(strings.join(crowded, "anchor", "left_anti"), length)
        dense = stored(spark, strings.join(crowded, "anchor", "left_semi").select(F.col("content").alias("key"), "copies", "text"), "repeated_passages")
        if not dense.isEmpty():
            finer = repeated_starts(spark, dense, length, grams[1:])
            found = found.union(finer.select(F.col("key").alias("content"), F.explode("spans").alias("span")).select("content", "span.*"))
    else:
        found = sorted_strings(strings, length)
    spans = stored(spark, found.groupBy("content").agg(joined_spans(F.collect_list(F.struct("first", "n"))).alias("spans")), "repeated_passages")
    moved = F.transform("spans", lambda span: F.struct((span["first"] + F.col("at")).alias("first"), span["n"].alias("n")))
    return pieces.join(spans, "content").select("key", moved.alias("spans"))


def remove_repeated(
    spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 400, keep=None
) -> DataFrame:
    """Add what is left of each text without its repeated passages to ``documents``, or to
    its columns ``keep``.

    Texts are UTF-8 bytes, null as none.  Every byte inside a string of ``length`` bytes (32
    at least) that also starts anywhere else, in the same text too, is removed, the first
    occurrence included.  ``kept`` has the other bytes, ``removed`` the first byte and the
    end of each removed stretch, one after the other, and ``n_bytes`` the size before.
    Repeated rows are texts of their own, whose bytes all repeat.  An input column with
    such a name is replaced.
    """
    names = without_clashes(documents.columns if keep is None else keep, ["n_bytes", "kept", "removed"])
    body = F.coalesce(column(text).cast("binary"), F.lit(b""))
    key = F.unhex(F.md5(F.concat(F.coalesce(column(id_column).cast("string"), F.lit("")).cast("binary"), F.lit(b"\0"), body)))
    texts = documents.select(key.alias("key"), F.lit(1).cast("long").alias("copies"), body.alias("text"))
    found = repeated_starts(spark, texts.where(F.length("text") >= length), length, [length // 6, length * 3 // 4, length])
    spans = found.groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    spans = spans.select("key", F.col("spans.first"), F.col("spans.n"))
    source = documents.select(*(column(c) for c in names), key.alias("passage_key"), body.alias("passage_text"))
    source = source.join(spans, source["passage_key"] == spans["key"], "left").drop("key", "passage_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for body, first, n in zip(*(rows.column(len(names) + i).to_pylist() for i in range(3))):
                gone = []
                for a, count in sorted(zip(first or (), n or ())):
                    if gone and a <= gone[-1]:
                        gone[-1] = max(gone[-1], a + count - 1 + length)
                    else:
                        gone += [a, a + count - 1 + length]
                edges = [0, *gone, len(body)]
                out.append((len(body), b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])), gone))
            sizes, kept, removed = zip(*out) if out else ((), (), ())
            made = [pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*rows.columns[: len(names)], *made], names=[*names, "n_bytes", "kept", "removed"])

    added = [T.StructField("n_bytes", T.LongType()), T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(T.LongType()))]
    return source.mapInArrow(run, T.StructType([*source.schema.fields[: len(names)], *added]))
