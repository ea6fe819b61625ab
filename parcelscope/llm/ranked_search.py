"""Exact top-k search with BM25 over an inverted index.

Documents are indexed shard by shard.  Rare terms have postings; the most frequent ones, whose
postings would name most documents, have a column each in a matrix.  Documents that share
frequent terms stand together in blocks that store the highest score each such term gets there.
A query reads its rare terms' postings, and then only those blocks that can reach the worst of
its best k so far (block-max pruning), so results are those of scoring every document.  Term
and length statistics are global, which makes scores comparable across shards and the merge of
their best k exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.llm.common import column, map_texts, small_batches, stored
from parcelscope.llm.decontaminate import words_of

K1, B = 1.2, 0.75
UNIT = 1 << 20  # scores are whole numbers of 1 / UNIT, so sums do not depend on their order
COMMON = 512  # frequent terms with a column of their own
SLACK = 1 - 2**-12  # more than a sum of so many single-precision numbers can lose
BLOCKS = 12  # blocks of a shard
TILE, READ = 384, 500_000  # queries put to a shard at once, and postings read at once
SHARD_POSTINGS, SHARD_ROWS = 2_000_000, 8_000  # bound what a task holds, however long the texts are
BLOCK_TERMS = 2_000_000  # terms of all queries that are put at once


def document_terms(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    """(id, terms, counts, length): each document's distinct words as hashes, and how often they occur."""

    def compute(texts: list[bytes]) -> dict[str, list]:
        hashes: dict[bytes, int] = {}
        terms, counts, lengths = [], [], []
        for t in texts:
            words = words_of(t)
            found = Counter(words)
            for word in found:
                if word not in hashes:
                    hashes[word] = xxhash.xxh64_intdigest(word) - (1 << 63)
            terms.append([hashes[w] for w in found])
            counts.append(list(found.values()))
            lengths.append(len(words))
        return {"terms": terms, "counts": counts, "length": lengths}

    rows = documents.select(column(id_column).cast("long").alias("id"), column(text).alias("text")).where("id IS NOT NULL")
    return map_texts(rows, "text", compute, {"terms": "longs", "counts": "longs", "length": "long"}, ["id"])


def query_terms(indexed: DataFrame, chosen: Column, documents: int, average: float, most: int | None = None) -> DataFrame:
    """(query, term, weight): the distinct terms of each chosen row.

    ``weight`` is the term's inverse document frequency.  With ``most``, only so many terms
    that other documents have too are taken, those with the highest BM25 score in the row itself.
    """
    frequency = indexed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("found"))
    own = indexed.where(chosen).select("id", "length", F.explode(F.arrays_zip("terms", "counts")).alias("pair"))
    own = own.groupBy(F.col("id").alias("query"), F.col("pair.terms").alias("term")).agg(F.max("pair.counts").alias("count"), F.max("length").alias("length"))
    weight = F.log1p((F.lit(documents) - F.col("found") + 0.5) / (F.col("found") + 0.5))
    if most is None:
        return own.join(frequency, "term").select("query", "term", weight.alias("weight"))
    norm = K1 * (1 - B + B * F.col("length") / average)
    scored = own.join(frequency.where("found > 1"), "term").select("query", "term", weight.alias("weight"), (weight * F.col("count") / (F.col("count") + norm)).alias("share"))
    order = Window.partitionBy("query").orderBy(F.desc("share"), "term")
    return scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select("query", "term", "weight")


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges from ``starts`` to ``ends``, one after another."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def between(ordered: np.ndarray, first: int, end: int) -> slice:
    """Where ``ordered`` holds numbers from ``first`` up to ``end``."""
    return slice(*np.searchsorted(ordered, np.array((first, end), ordered.dtype)))


class Queries:
    """The terms of many queries as numbers of the sorted ``terms``, and the best documents
    found for each so far.

    ``rows`` are (query, term, weight).  The most frequent terms, which weigh least, are kept
    apart from the others.
    """

    def __init__(self, query: np.ndarray, term: np.ndarray, weight: np.ndarray):
        self.terms, places = np.unique(term, return_inverse=True)
        self.weights = np.zeros(len(self.terms))
        self.weights[places] = weight
        self.names, owners = np.unique(query, return_inverse=True)
        self.columns = np.full(len(self.terms), -1, np.int32)
        common = np.argsort(self.weights, kind="stable")[:COMMON]
        # Single precision holds their scores exactly.
        common = common[self.weights[common] * (K1 + 1) * UNIT < 1 << 24]
        self.columns[common] = np.arange(len(common))
        order = np.argsort(owners, kind="stable")
        owners, places = owners[order].astype(np.int32), places[order].astype(np.int32)
        frequent = self.columns[places] >= 0
        self.common = owners[frequent], self.columns[places[frequent]]
        self.rare = owners[~frequent], places[~frequent]


class Best:
    """The best ``k`` documents of each query so far, smaller ids first among equals."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.least = np.ones(queries)  # what a document must reach to be among them

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = (np.concatenate(c) for c in ((self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.query, self.ids, self.scores = query[rank < self.k], ids[kept], scores[kept]
        last = rank == self.k - 1
        self.least[query[last]] = scores[order[last]]


def asked_postings(queries: Queries, sizes: np.ndarray, lengths: np.ndarray, values: np.ndarray, counts: np.ndarray, average: float) -> tuple[np.ndarray, ...]:
    """(document, term, score) for the terms of some documents that queries ask for, by term.

    Documents are numbered as they come, and have ``sizes`` distinct terms each.
    """
    norms = K1 * (1 - B + B * lengths / average)
    # Terms in order are found fast.
    order = np.argsort(values, kind="stable")
    values = values[order]
    place = np.minimum(np.searchsorted(queries.terms, values), len(queries.terms) - 1)
    wanted = queries.terms[place] == values
    place, order = place[wanted], order[wanted]
    documents, counts = np.repeat(np.arange(len(sizes)), sizes)[order], counts[order]
    # Whole numbers that a double holds exactly.
    scores = np.rint(queries.weights[place] * counts * (K1 + 1) / (counts + norms[documents]) * UNIT)
    return documents.astype(np.int32), place.astype(np.int32), scores


class ShardIndex:
    """One shard's scores for the terms that queries ask for: a matrix for the frequent terms
    and postings for the others.

    ``rows`` are the ids of some documents and their ``asked_postings`` each.  Documents that
    share frequent terms stand together in blocks, for which the highest score of each frequent
    term is known.
    """

    def __init__(self, queries: Queries, rows: list[tuple[np.ndarray, ...]]):
        before = np.cumsum([0, *(len(r[0]) for r in rows)])
        documents = np.concatenate([r[1] + b for r, b in zip(rows, before.tolist())])
        self.ids, place, scores = (np.concatenate([r[i] for r in rows]) for i in (0, 2, 3))
        columns = queries.columns[place]
        frequent = columns >= 0
        matrix = np.zeros((len(self.ids), COMMON), np.float32)
        matrix[documents[frequent], columns[frequent]] = scores[frequent]
        block = alike(matrix)
        order = np.argsort(block, kind="stable")
        self.ids, self.matrix = self.ids[order], matrix[order]
        self.starts = np.flatnonzero(np.diff(block[order], prepend=-1))
        self.maxima = np.maximum.reduceat(self.matrix, self.starts)
        moved = np.empty(len(order), np.int64)
        moved[order] = np.arange(len(order))
        documents, place, scores = documents[~frequent], place[~frequent], scores[~frequent]
        order = np.argsort(place, kind="stable")
        self.documents, self.scores = moved[documents[order]], scores[order]
        self.bounds = np.searchsorted(place[order], np.arange(len(queries.terms) + 1, dtype=np.int32))

    def search(self, queries: Queries, best: Best) -> None:
        """Put all queries to the shard and add what they find to ``best``."""
        number = len(queries.names)
        found = [self.answers(queries, best, at, min(at + TILE, number)) for at in range(0, number, TILE)]
        best.add(*(np.concatenate(c) for c in zip(*found)))

    def rare_sums(self, queries: Queries, first: int, end: int) -> np.ndarray:
        """What rare terms add to the score of every document, for the queries from ``first``."""
        count, size = end - first, len(self.ids)
        owners, places = (c[between(queries.rare[0], first, end)] for c in queries.rare)
        owners, starts, ends = owners - first, self.bounds[places], self.bounds[places + 1]
        totals = np.zeros((count, size))
        # Fewer queries at a time if they read many postings.
        work = np.cumsum(np.bincount(owners, ends - starts, count)) // READ
        cuts = np.flatnonzero(np.diff(work, prepend=-1)).tolist()
        for a, b in zip(cuts, [*cuts[1:], count]):
            part = between(owners, a, b)
            postings = spread(starts[part], ends[part])
            cells = np.repeat((owners[part] - a).astype(np.int64) * size, (ends - starts)[part]) + self.documents[postings]
            totals[a:b] = np.bincount(cells, self.scores[postings], (b - a) * size).reshape(b - a, size)
        return totals

    def answers(self, queries: Queries, best: Best, first: int, end: int) -> tuple[np.ndarray, ...]:
        """(query, id, score) of the documents that can be among the best of some queries."""
        count, size = end - first, len(self.ids)
        totals = self.rare_sums(queries, first, end)
        owners, columns = (c[between(queries.common[0], first, end)] for c in queries.common)
        asked = np.zeros((count, COMMON), np.float32)
        asked[owners - first, columns] = 1
        least = best.least[first:end] * SLACK
        # Only blocks that can reach the worst of the best so far are scored in full.
        limits = np.maximum.reduceat(totals, self.starts, axis=1) + asked @ self.maxima.T
        sums = totals.astype(np.float32)
        for number, (a, b) in enumerate(zip(self.starts.tolist(), [*self.starts[1:].tolist(), size])):
            able = np.flatnonzero(limits[:, number] >= least)
            if len(able):
                sums[able, a:b] += asked[able] @ self.matrix[a:b].T
        # One that only equals the worst of the best can still win by a smaller id.
        reached = sums >= least[:, None].astype(np.float32)
        many = np.flatnonzero(np.count_nonzero(reached, axis=1) > best.k)
        if len(many):
            reached[many] &= sums[many] >= np.partition(sums[many], -best.k, axis=1)[:, -best.k, None] * np.float32(SLACK)
        query, document = np.divmod(np.flatnonzero(reached), size)
        scores = totals[query, document]
        for at in range(0, len(query), 1000):
            pairs = slice(at, at + 1000)
            scores[pairs] += np.einsum("ij,ij->i", asked[query[pairs]], self.matrix[document[pairs]], dtype=np.float64)
        return query + first, self.ids[document], scores


def alike(matrix: np.ndarray) -> np.ndarray:
    """A block number for each row of ``matrix``, equal for rows that point the same way."""
    rows = np.sqrt(matrix)
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)
    centres = rows[:: max(1, len(rows) // BLOCKS)][:BLOCKS]
    for _ in range(4):
        block = np.argmax(rows @ centres.T, axis=1)
        centres = np.stack([rows[block == i].sum(axis=0) for i in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return block


def search_similar(
    spark: SparkSession,
    documents: DataFrame,
    chosen: Column,
    id_column: str = "doc_id",
    text: str = "text",
    k: int = 10,
    terms: int | None = None,
    block: int = 20_000,
) -> DataFrame:
    """The ``k`` documents most like each document that satisfies ``chosen``, itself included.

    ``chosen`` is a condition on the id, named ``id``, which must be whole numbers.  A
    query consists of all distinct terms of the whole text, or with ``terms`` of the so many
    shared ones that say most about it, and is answered exactly.  Returns ``query_id``, ``rank`` from 1, the found row's id as
    ``match_id``, and ``score``; documents of equal scores rank by id.  Rows without an id are
    left out, repeated rows are found each, and a text without words finds nothing.

    Queries are put to all documents in blocks of about ``block``, fewer if they are long,
    so what the executors receive at once does not grow with the table.
    """
    indexed = stored(spark, document_terms(documents, id_column, text), "ranked_search")
    size, total = indexed.agg(F.count("*"), F.sum("length")).first()
    average = max(1.0, (total or 0) / max(1, size))
    asked = stored(spark, query_terms(indexed, chosen, size, average, terms), "ranked_search")
    pairs, distinct = asked.agg(F.count("*"), F.count_distinct("query")).first()
    blocks = math.ceil(max(distinct / block, pairs / BLOCK_TERMS)) or 1
    found = None
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == number).toArrow()
        shared = spark.sparkContext.broadcast(Queries(*(rows[c].to_numpy() for c in ("query", "term", "weight"))))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            queries = shared.value
            if not len(queries.names):
                return
            best = Best(len(queries.names), k)
            shard, size = [], 0

            def search_shard() -> None:
                index = ShardIndex(queries, shard)
                shard.clear()  # the index has its own copy
                index.search(queries, best)

            for batch in small_batches(batches):
                if not len(batch):
                    continue
                terms, counts = batch.column(1), batch.column(2)
                sizes = np.diff(terms.offsets.to_numpy())
                values = [x.flatten().to_numpy() for x in (terms, counts)]
                shard.append((batch.column(0).to_numpy().copy(), *asked_postings(queries, sizes, batch.column(3).to_numpy(), *values, average)))
                size += len(values[0])
                if size >= SHARD_POSTINGS or sum(len(r[0]) for r in shard) >= SHARD_ROWS:
                    search_shard()
                    size = 0
            if shard:
                search_shard()
            columns = queries.names[best.query], best.ids, best.scores.astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "match_id", "points"])

        # A task keeps the best of all its shards, so a query's rows grow with the cores, not with the table.
        part = indexed.select("id", "terms", "counts", "length").coalesce(spark.sparkContext.defaultParallelism)
        part = part.mapInArrow(run, "query_id long, match_id long, points long")
        part = stored(spark, part, "ranked_search") if blocks > 1 else part
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("points"), "match_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "match_id", (F.col("points") / UNIT).alias("score"))
