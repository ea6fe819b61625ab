"""Token counts under a unigram vocabulary, scored over a trie of distinct words.

A word's best segmentation is the one with the highest sum of piece scores.  The
distinct words of a batch of texts are walked in sorted order, which visits their trie
depth first: the scores of a prefix shared with the word before are kept, so each trie node
is scored once, and each word's end stores its number of tokens.

The scores are log-probabilities of the pieces, estimated from all words of the corpus: the
words are segmented, and each piece then gets the share that it has of all tokens.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.common import column, map_texts, small_batches, stored

MARK = "▁"  # stands for the space before a word
HELD_WORDS = 300_000  # distinct words that a task holds at once


def read_pieces(path: str) -> dict[str, float]:
    """First guesses at the log-probabilities of the normal pieces of a sentencepiece model.

    A byte-pair vocabulary stores no probabilities.  It lists merged pieces roughly by how
    common they are, so the piece at rank r gets a probability in proportion to
    1 / (r + 2.7).  Single characters come last, however common they are, which
    ``estimate_pieces`` puts right.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / (r + 2.7) for r in range(1, len(normal) + 1)))
    return {piece: -math.log(r + 2.7) - total for r, piece in enumerate(normal, 1)}


class TokenCounter:
    """Numbers of tokens of words, remembering about ``most`` words."""

    def __init__(self, pieces: dict[str, float], most: int = HELD_WORDS):
        self.pieces, self.most = pieces, most
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        self.counts: dict[str, int] = {}
        # The scores of pieces, and None for other ends of pieces: beyond these no piece fits.
        self.ends: dict[str, float | None] = {piece[i:]: None for piece in pieces for i in range(1, len(piece))} | pieces

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, int, list[int]]]:
        """Each word in sorted order, its number of tokens, and for each end of a prefix of
        the marked word where the last piece of its best segmentation begins.

        A character outside the vocabulary takes one token per UTF-8 byte.
        """
        ends, scores, tokens, starts, before = self.ends, [0.0], [0], [0], ""
        for word in sorted(words):
            text = MARK + word
            shared = len(os.path.commonprefix((before, text)))
            del scores[shared + 1 :], tokens[shared + 1 :], starts[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode("utf-8", "replace"))
                best, count, begin = scores[end - 1] + size * self.unknown, tokens[end - 1] + size, end - 1
                for start in range(end - 1, -1, -1):
                    score = ends.get(text[start:end], 1.0)
                    if score is None:
                        continue
                    if score > 0:
                        break
                    # Among equals the longest piece wins.
                    if scores[start] + score >= best:
                        best, count, begin = scores[start] + score, tokens[start] + 1, start
                scores.append(best)
                tokens.append(count)
                starts.append(begin)
            before = text
            yield word, tokens[-1], starts

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """(words, tokens) of each text.  New words of all texts are segmented together."""
        if len(self.counts) > self.most:
            self.counts.clear()
        split = [text.split() for text in texts]
        new = set().union(*split).difference(self.counts)
        self.counts.update((word, tokens) for word, tokens, _ in self.segment(new))
        return [(len(words), sum(map(self.counts.__getitem__, words))) for words in split]


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): the distinct words of all whole texts and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_pydict({"word": pa.array([w.encode("utf-8", "replace") for w in found], pa.binary()), "n": pa.array(found.values(), pa.int64())})
        for batch in small_batches(batches):
            for t in batch.column(0).to_pylist():
                found.update((t or b"").decode("utf-8", "replace").split())
            if len(found) > HELD_WORDS:
                yield rows()
                found.clear()
        if found:
            yield rows()

    words = documents.select(column(text).cast("binary")).mapInArrow(run, "word binary, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def estimate_pieces(spark: SparkSession, documents: DataFrame, pieces: dict[str, float], text: str = "text", rounds: int = 2) -> dict[str, float]:
    """The log-probabilities of ``pieces`` in the whole texts of ``documents``.

    In each round all distinct words are segmented by the scores so far, and a piece's new
    probability is its share of the tokens, half a token added so that unseen pieces remain.
    Only counts of pieces, no more than the vocabulary has, reach the driver.  Without any
    word the given scores stay.
    """
    words = stored(spark, count_words(documents, text), "token_counts")
    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], pieces=pieces) -> Iterator[pa.RecordBatch]:
            counter, found = TokenCounter(pieces), Counter()
            for batch in batches:
                times = {w.decode(): n for w, n in zip(*(c.to_pylist() for c in batch.columns))}
                for word, _, starts in counter.segment(times):
                    marked, end = MARK + word, len(word) + 1
                    while end:
                        found[marked[starts[end] : end]] += times[word]
                        end = starts[end]
                for other in [p for p in found if p not in pieces]:
                    del found[other]
            yield pa.RecordBatch.from_pydict({"piece": pa.array(list(found), pa.string()), "n": pa.array(found.values(), pa.int64())})

        counted = words.mapInArrow(run, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
        seen = {r["piece"]: r["n"] for r in counted.collect()}
        if not seen:
            break
        total = math.log(sum(seen.values()) + len(pieces) / 2)
        pieces = {piece: math.log(seen.get(piece, 0) + 0.5) - total for piece in pieces}
    return pieces


@lru_cache(maxsize=1)
def token_counter(pieces: tuple[tuple[str, float], ...]) -> TokenCounter:
    """The counter for these scores, kept by a worker with its known words from task to task."""
    return TokenCounter(dict(pieces))


def count_tokens(documents: DataFrame, pieces: dict[str, float], text: str = "text", keep=None) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` of each whole text to ``documents``, or to its columns ``keep``.

    ``pieces`` maps each piece of the vocabulary to its log-probability.  Words are split at
    white space.  Null, empty and blank texts have none; repeated rows
    are counted each; an input column with such a name is replaced.
    """
    scores = tuple(pieces.items())

    def compute(texts: list[bytes]) -> dict[str, list]:
        found = token_counter(scores).count([t.decode("utf-8", "replace") for t in texts])
        return {"n_words": [w for w, _ in found], "n_tokens": [n for _, n in found]}

    return map_texts(documents, text, compute, {"n_words": "long", "n_tokens": "long"}, keep)
