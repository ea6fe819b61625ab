"""Small odd corpora for the corpus operators' tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, spans string, n_words long, host string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def odd_texts():
    """Texts with nulls, blanks, ties, repeats, one very long text and characters beyond ASCII."""
    rng = random.Random(5)
    plain = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(60)]
    near = [f"{plain[0]} {w}" for w in WORDS[:6]]
    return [None, "", "   ", "\n\n", "Été ÇA va, 中文! \U0001f600", "a", " ".join(rng.choices(WORDS, k=30_000)), *plain, *plain[:9], *near]


def odd_documents(spark, texts=None):
    """Documents with repeated rows and columns named like those that operators add."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, "en" if i % 3 else None, "mine", -1, "host") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:2]], SCHEMA).repartition(3)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
