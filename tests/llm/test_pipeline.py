"""The corpus pipeline on a small corpus whose stages each have something to do."""

import random

import pytest

from corpus_pipeline import STAGES


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(2)
    endings = {"en": ("ing", "tion", "the"), "de": ("ung", "keit", "der")}

    def text(lang, words=150):
        return " ".join("".join(rng.choices("aeinrst", k=4)) + rng.choice(endings[lang]) for _ in range(words))

    texts = [(lang, text(lang)) for lang in ("en", "de") for _ in range(40)]
    item = text("en", 30)
    # The credential is made up for the test.
    texts += [texts[0], ("en", f"{text('en')} {item} {text('en')}"), ("en", f"{text('en')} AKIA{'Q7' * 8} end"), ("en", None), ("en", "12 !")]
    rows = [(i, t, lang, "web", len(t or "")) for i, (lang, t) in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in STAGES:
        result = stage(spark, documents, str(tmp_path))
        result.write.parquet(f"{tmp_path}/{name}")
        documents = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r["doc_id"]: r.asDict().get("text") for r in documents.collect()}
    assert set(range(83)) - set(kept["language"]) == set() and {83, 84}.isdisjoint(kept["language"])
    assert set(kept["language"]) - set(kept["near_duplicates"]) == {80}
    assert set(kept["near_duplicates"]) - set(kept["benchmark_leaks"]) == {81}
    assert kept["secrets"][82].endswith(" [access] end")
    assert set(kept["packing"]) == set(kept["secrets"])


# Columns that operators add under the same names.
CLASHING = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words long, items string, lang_pred string, redacted_text string, fingerprint string"


def odd_documents(spark, labels, rows=60):
    """Documents in made-up languages with repeated rows, a null text and an empty one."""
    rng = random.Random(3)
    endings = {"en": ("ing", "tion"), "de": ("ung", "keit"), None: ("ing", "tion")}
    texts = [(lang, " ".join("".join(rng.choices("aeinrst", k=4)) + rng.choice(endings[lang]) for _ in range(90))) for lang in labels for _ in range(rows)]
    texts += [("en", None), ("en", "")]
    made = [(i, t, lang, "web", len(t or ""), 7.0, -1, "mine", "mine", "mine", "mine") for i, (lang, t) in enumerate(texts)]
    return spark.createDataFrame([*made, *made[:3]], CLASHING)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stages_keep_columns_and_repeated_rows(spark, tmp_path, name, stage):
    documents = odd_documents(spark, ["en", "de"])
    spark.createDataFrame([(1, "no such words in any text")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = stage(spark, documents, str(tmp_path))
    assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0
    if name == "packing":
        return
    assert kept.columns == documents.columns
    rows = kept.collect()
    assert len(rows) >= 115 and {(r["score"], r["n_words"], r["items"], r["lang_pred"], r["redacted_text"], r["fingerprint"]) for r in rows} == {(7.0, -1, "mine", "mine", "mine", "mine")}
    assert sum(r["doc_id"] == 0 for r in rows) == (1 if name == "near_duplicates" else 2)


@pytest.mark.parametrize("labels", [[None], ["en", None]])
def test_one_language_tells_nothing(spark, tmp_path, labels):
    documents = odd_documents(spark, labels)
    kept = STAGES[0][1](spark, documents, str(tmp_path))
    assert sorted(map(str, kept.collect())) == sorted(map(str, documents.collect()))
