"""Finding stretches of a text that repeat a few words over and over.

A run is a longest stretch of words in which every word equals the one a period later.
Generated or badly scraped text has them: a phrase said many times in a row.

Runs are found by internal pattern matching.  The words of some texts are sorted by the
suffixes that they begin.  Each dyadic block, of 4, 8, 16 ... words and beginning at every
half of that, owns an interval of this suffix array, which holds its occurrences.  A
wavelet tree over the array tells the next occurrence in the window after the block.
Blocks inside a run follow each other in a progression, whose difference is the candidate
period; extending it to both sides gives the run.  Blocks whose first four words stand
nowhere else have no other occurrence and are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.llm.common import column, without_clashes

# A run has at least so many words and so many times its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
WORDS_AT_ONCE = 250_000
RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
ARROW_RUN = pa.struct([(n, pa.int64()) for n in RUN.names])


class WaveletTree:
    """The numbers 0 to n-1 in some order, for range successor queries.

    For each bit, the highest first, it has how many of the numbers before each place have
    that bit clear, after dealing them by the bits before.
    """

    def __init__(self, values: np.ndarray):
        self.clear = []
        for bit in range(max(1, int(len(values) - 1).bit_length()) - 1, -1, -1):
            zero = (values >> bit & 1) == 0
            self.clear.append((bit, np.concatenate(([0], np.cumsum(zero)))))
            values = np.concatenate((values[zero], values[~zero]))

    def smaller(self, first: np.ndarray, last: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many of the numbers at places ``first`` to ``last - 1`` are smaller than ``than``."""
        found = np.zeros(len(first), np.int64)
        for bit, clear in self.clear:
            a, b = clear[first], clear[last]
            one = (than >> bit & 1) == 1
            found += np.where(one, b - a, 0)
            first, last = np.where(one, first - a + clear[-1], a), np.where(one, last - b + clear[-1], b)
        return found

    def ranked(self, first: np.ndarray, last: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number that has ``rank`` smaller ones at the places ``first`` to ``last - 1``."""
        found = np.zeros(len(first), np.int64)
        for bit, clear in self.clear:
            a, b = clear[first], clear[last]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            found |= one.astype(np.int64) << bit
            first, last = np.where(one, first - a + clear[-1], a), np.where(one, last - b + clear[-1], b)
        return found


def refined(rank: np.ndarray, tied: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranks by ``2 * width`` words from ranks by ``width``.  A rank counts the suffixes that
    are smaller; only the ``tied`` places share theirs and can change.  Also returns the
    places still tied and how many share the rank of each."""
    key = rank[tied] * (len(rank) + 1) + rank[tied + width]
    by_key = np.argsort(key)
    tied, key = tied[by_key], key[by_key]
    old = rank[tied]
    place = np.arange(len(tied))
    new_group = np.concatenate(([True], key[1:] != key[:-1]))
    old_group = np.concatenate(([True], old[1:] != old[:-1]))
    begin = place[new_group]
    sizes = np.diff(np.append(begin, len(tied)))
    rank = rank.copy()
    rank[tied] = old + np.repeat(begin, sizes) - np.repeat(place[old_group], np.diff(np.append(place[old_group], len(tied))))
    shared = np.repeat(sizes, sizes)
    return rank, tied[shared > 1], shared[shared > 1]


def common(ranks: list[np.ndarray], one: np.ndarray, other: np.ndarray, side: int) -> np.ndarray:
    """How many words the places ``one`` and ``other`` have in common, to the right
    (``side`` 1, their own words included) or to the left (-1, without these)."""
    count = np.zeros(len(one), np.int64)
    size = len(ranks[0])
    for level in range(len(ranks) - 1, -1, -1):
        rank, width = ranks[level], 1 << level
        going = np.arange(len(one))
        while len(going):
            a, b = one[going] + side * count[going], other[going] + side * count[going]
            if side < 0:
                a, b = a - width, b - width
            inside = (a >= 0) & (b < size)
            going = going[inside][rank[a[inside]] == rank[b[inside]]]
            count[going] += width
            if level < len(ranks) - 1:
                break  # two steps of one level would have been one of the level above
    return count


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, length, period) of all runs in ``words``, numbers that end each text with one
    that stands nowhere else; ``longest`` is the most words that a text has."""
    counts = np.bincount(words)
    ranks = [(np.cumsum(counts) - counts)[words]]
    tied = np.flatnonzero(counts[words] > 1)
    width, listed, blocks = 1, None, []
    while len(tied) and width * 2 <= max(LEAST_TIMES, longest):
        rank, tied, shared = refined(ranks[-1], tied, width)
        ranks.append(rank)
        width *= 2
        if width == 4:
            listed = np.sort(tied)
        if width >= 4:
            asked = tied % (width // 2) == 0
            blocks.append((tied[asked], rank[tied[asked]], shared[asked], np.full(asked.sum(), width)))
    if listed is None or not len(listed):
        return np.empty((0, 3), np.int64)
    block, first, shared, width = (np.concatenate(c) for c in zip(*blocks))
    # The suffix array, without suffixes whose first four words are unique.
    final = ranks[-1][listed]
    array = np.argsort(final, kind="stable")
    first = np.searchsorted(final[array], first)
    last = first + shared
    tree = WaveletTree(array)
    before = tree.smaller(first, last, np.searchsorted(listed, block) + 1)
    more = before < shared
    block, width = block[more], width[more]
    period = listed[tree.ranked(first[more], last[more], before[more])] - block
    near = period <= width
    block, period = block[near], period[near]
    start = block - common(ranks, block, block + period, -1)
    length = block - start + common(ranks, block, block + period, 1) + period
    found = np.stack((start, length, period), axis=1)[length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)]
    return np.unique(found, axis=0)


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs in each text, by start, then period."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes + 1) - sizes - 1
    numbers = pa.array([w for text in texts for w in text], pa.binary()).dictionary_encode().indices.to_numpy()
    words = np.empty(len(numbers) + len(texts), np.int64)
    ends = begins + sizes
    inner = np.ones(len(words), bool)
    inner[ends] = False
    words[inner] = numbers
    words[ends] = np.arange(len(texts)) + (int(numbers.max()) + 1 if len(numbers) else 0)
    found = find_runs(words, int(sizes.max(initial=0)))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    owner = np.searchsorted(begins, found[:, 0], "right") - 1
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    for i, (start, length, period) in zip(owner.tolist(), found.tolist()):
        out[i].append((start - int(begins[i]), length, period))
    return out


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that any run holds after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = compress(words, kept.tolist())
    return b" ".join(words)


def find_periodic_runs(documents: DataFrame, text: str = "text", keep=None) -> DataFrame:
    """Add the runs of each text to ``documents``, or to its columns ``keep``.

    Words are parted by ASCII white space and counted from 0.  ``runs`` lists every run of
    at least six words and four periods, by start and then period; its period is the
    smallest that it has.  ``collapsed`` is the text with each run cut to its first period
    and white space made single spaces, and ``n_words`` its number of words before.  Null
    and empty texts have no words.  Repeated rows stay, and an input column named like an
    added one is replaced.
    """
    names = without_clashes(documents.columns if keep is None else keep, ["n_words", "runs", "collapsed"])
    source = documents.select(*(column(c) for c in names), F.coalesce(column(text).cast("binary"), F.lit(b"")).alias("text_utf8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            begin = 0
            while begin < len(rows):
                texts, size, at = [], 0, begin
                while at < len(rows) and size < WORDS_AT_ONCE:
                    texts.append(rows.column(len(names))[at].as_py().split())
                    size += len(texts[-1]) + 1
                    at += 1
                found = runs_of(texts)
                made = [
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array(found, pa.list_(ARROW_RUN)),
                    pa.array([collapsed(t, r) for t, r in zip(texts, found)], pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays([*rows.slice(begin, at - begin).columns[:-1], *made], names=[*names, "n_words", "runs", "collapsed"])
                begin = at

    added = [T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]
    return source.mapInArrow(run, T.StructType([*source.schema.fields[:-1], *added]))


def run_digests(found: DataFrame) -> DataFrame:
    """``found`` with its longest run in columns of its own, and digests in place of the
    list of runs and of the collapsed text.

    Of runs with equal lengths the one that starts first counts, then the shorter period.
    """
    best = F.try_element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))), F.lit(1))
    length = -best["less"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        *(column(c) for c in found.columns if c not in ("n_words", "runs", "collapsed")),
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        length.alias("length"),
        best["period"].alias("period"),
        F.floor(F.lit(1000) * length / best["period"]).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
