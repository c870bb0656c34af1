"""Language prediction on made-up texts and on documents that the model has not seen."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from delaycast.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score string"  # a column whose name the operator uses itself
TEXTS = {
    "en": "The house is old and the garden is large.", "de": "Das Haus ist alt und der Garten ist groß.",
    "fr": "La maison est vieille et le jardin est grand.",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i * 10 + k, text, lang, "x") for i in range(5) for k, (lang, text) in enumerate(TEXTS.items())]
    return language_id.fit_languages(spark.createDataFrame(rows + [(90, None, "en", "x"), (91, "la la", None, "x")], SCHEMA))


def test_known_words_count_before_their_parts(model):
    assert model.languages == ["de", "en", "fr"]
    assert model.word_score("garten").argmax() == 0 and "garten" in model.words.place
    assert model.word_score("gartens").argmax() == 0 and "gartens" not in model.words.place
    # An unknown word scores by its longest known n-grams alone.
    fives, single = model.grams[4], model.grams[0]
    known = [fives.logs[fives.place[g]] for g in ("<gart", "garte", "arten")]
    assert model.word_score("gartens") == pytest.approx(sum(known) / 3)
    assert model.word_score("日") == pytest.approx((single.logs[single.place["<"]] + single.logs[single.place[">"]]) / 2)


def test_odd_texts(spark, model):
    texts = ["THE GARDEN", "das alte Haus", None, "", " 12 .,! —", "les jardins", "日本語", "the old house " * 30_000, "THE GARDEN"]
    frame = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = sorted(language_id.with_language(frame, model).collect())
    assert [r.lang_pred for r in rows][:6] == ["en", "de", "und", "und", "und", "fr"]
    assert rows[6].lang_pred in model.languages and rows[7].lang_pred == "en" and rows[8][1:] == rows[0][1:]
    assert all(0 <= r.score <= 1 for r in rows) and rows[2].score == 0


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    nothing = language_id.fit_languages(empty)
    assert language_id.with_language(empty, nothing).collect() == []
    texts = spark.createDataFrame([(1, "word", None, "x")], SCHEMA)
    assert language_id.with_language(texts, nothing).select("lang_pred", "score").collect() == [("und", 0.0)]


def test_held_out_accuracy(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held_out = language_id.language_id(spark, sf001).where("held_out").join(documents, "doc_id")
    right = held_out.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0]
    assert held_out.count() > 200 and right > 0.97
