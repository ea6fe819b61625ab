"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language gets a
raw-content zstandard dictionary cut from labelled texts; a text is encoded with every
dictionary and takes the language of the smallest result.  When the runner-up is
nearly as small, the prediction is marked as rejected; how near is too near depends on the
text's length and is measured on the dictionaries' own texts.
"""

from __future__ import annotations

import random
from statistics import median

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import column, map_texts

LENGTHS = [20 * 3**i for i in range(7)]  # characters of the texts that margins are measured on


def learn_dictionaries(
    documents: DataFrame, text: str = "text", lang: str = "lang", where: Column | None = None, texts: int = 300, characters: int = 400
) -> dict[str, bytes]:
    """A dictionary of sample text per language of ``documents`` that satisfy ``where``.

    The sample is bounded: about ``texts`` distinct texts per language, chosen by hash
    so that it does not depend on the order of rows, and ``characters`` characters from
    the middle of each.  Pieces that look like another language to dictionaries made
    without them are taken for mislabelled and dropped.  Rows without a text or a
    language are left out.
    """
    rows = documents.select(column(text).alias("text"), column(lang).alias("lang"), (F.lit(True) if where is None else where).alias("used"))
    rows = rows.where(F.col("used") & F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    steps = 1_000_000
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(steps, 3 * texts * steps // n))))
    middle = F.greatest(F.lit(1), ((F.length("text") - characters) / 2).cast("int"))
    sample = (
        rows.withColumn("hash", F.xxhash64("text"))
        .where(F.pmod("hash", F.lit(steps)) < share[F.col("lang")])
        .groupBy("lang", "hash")
        .agg(F.first(F.substring("text", middle, F.lit(characters))).alias("piece"))
    )
    pieces: dict[str, list[str]] = {name: [] for name in sorted(counts)}
    for row in sample.orderBy("hash").limit(6 * texts * len(counts)).collect():
        if len(pieces[row["lang"]]) < texts:
            pieces[row["lang"]].append(row["piece"])
    return dictionaries_of(without_mislabelled(pieces))


def dictionaries_of(pieces: dict[str, list[str]]) -> dict[str, bytes]:
    return {name: "\n".join(found).lower().encode() for name, found in pieces.items() if found}


def without_mislabelled(pieces: dict[str, list[str]]) -> dict[str, list[str]]:
    """The pieces that the other half of the sample assigns to their own language, or
    all pieces of a language that would lose most of them."""
    kept: dict[str, list[str]] = {name: [] for name in pieces}
    for half in (0, 1):
        guesser = LanguageGuesser(dictionaries_of({name: found[1 - half :: 2] for name, found in pieces.items()}))
        for name, found in pieces.items():
            kept[name] += [p for p in found[half::2] if not guesser.names or guesser.guess(p.lower().encode())[0] == name]
    return {name: kept[name] if 2 * len(kept[name]) > len(found) else found for name, found in pieces.items()}


class LanguageGuesser:
    """Encoded sizes of a text with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 9):
        self.names = list(dictionaries)
        self.coders = []
        for content in dictionaries.values():
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            self.coders.append(zstandard.ZstdCompressor(level=level, dict_data=words, write_content_size=False, write_checksum=False))

    def sizes(self, text: bytes) -> list[int]:
        return [len(coder.compress(text)) for coder in self.coders]

    def guess(self, text: bytes) -> tuple[str, int, float, int]:
        """The language with the smallest result, the first by name among equals, how much
        smaller it is than the runner-up, in bytes and as a share of its size, and its size."""
        sizes = self.sizes(text)
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = sizes[:best] + sizes[best + 1 :]
        if not others:
            return self.names[best], sizes[best], 1.0, sizes[best]
        return self.names[best], min(others) - sizes[best], 1 - sizes[best] / min(others), sizes[best]


def calibrated_margins(dictionaries: dict[str, bytes], samples: int = 160) -> tuple[list[float], list[float]]:
    """Encoded sizes, and by how many bytes a text of each size must beat the runner-up.

    The margin is above the lead of 95% of the texts in no known language: passages with
    their own language's dictionary left out, and with their letters shuffled.  Where that
    would cost more than 2% of the passages in a known language, as among very short
    texts, it is as high as those allow.  Their leads are measured with dictionaries made of the
    half of the text that they are not from.  A text that repeats itself counts by its
    encoded size, since repeats tell nothing new.
    """
    texts = {name: content.decode("utf-8", "replace") for name, content in dictionaries.items()}
    if len(texts) < 2:
        return [0.0], [1.0]
    names, rng = list(texts), random.Random(0)
    halves = {name: (t[: len(t) // 2], t[len(t) // 2 :]) for name, t in texts.items()}
    guesser = LanguageGuesser(dictionaries)
    by_half = [LanguageGuesser({name: parts[half].encode() for name, parts in halves.items()}) for half in (0, 1)]
    sizes, margins = [0.0], [1.0]
    for length in LENGTHS:
        own_sizes, own, strange = [], [], []
        for i in range(samples):
            place, half = i % len(names), i // len(names) % 2
            source = halves[names[place]][half]
            if len(source) < 2 * length:
                continue
            at = rng.randrange(len(source) - length)
            passage = source[at : at + length]
            found = by_half[1 - half].sizes(passage.encode())
            own_sizes.append(found.pop(place))
            own.append(min(found) - own_sizes[-1])
            if len(names) > 2:
                found = guesser.sizes(passage.encode())
                found.pop(place)
                strange.append(sorted(found))
            strange.append(sorted(guesser.sizes("".join(rng.sample(passage, length)).encode())))
        if own:
            above = np.quantile([s[1] - s[0] for s in strange], 0.95) + 1
            sizes.append(max(sizes[-1], median(own_sizes)))
            margins.append(max(1.0, float(min(above, np.quantile(own, 0.02)))))
    return sizes, margins


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def identify_languages(documents: DataFrame, dictionaries: dict[str, bytes], text: str = "text", keep=None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to ``documents``, or to its columns ``keep``.

    ``score`` (0 to 1) is the share by which the second language's result is larger.
    ``rejected`` is true where it is larger by less than the margin that
    ``calibrated_margins`` finds for texts of that size, as for noise and languages without a
    dictionary, and for texts that are null or have no letter, whose language
    is ``und`` with score 0.  Without any dictionary every text is ``und``.  Equal texts
    get equal results; an input column with such a name is replaced.
    """
    sizes, margins = calibrated_margins(dictionaries)

    def compute(texts: list[bytes]) -> dict[str, list]:
        guesser = LanguageGuesser(dictionaries)
        found = []
        for t in texts:
            plain = t.decode("utf-8", "replace")
            known = guesser.names and has_letter(plain)
            found.append(guesser.guess(plain.lower().encode()) if known else ("und", 0, 0.0, 0))
        return {
            "lang_pred": [name for name, _, _, _ in found],
            "score": [score for _, _, score, _ in found],
            "rejected": [name == "und" or bool(gain < np.interp(size, sizes, margins)) for name, gain, _, size in found],
        }

    return map_texts(documents, text, compute, {"lang_pred": "string", "score": "double", "rejected": "boolean"}, keep)
