from __future__ import annotations

from pyspark.sql import functions as F

from kernelframe.llm.language_id import held_out, predict_language, train_language_model

SCHEMA = "doc_id long, text string, lang string"


def test_held_out_accuracy(spark, prose):
    rows = [(i, prose.text(lang, 30), lang) for i in range(900) for lang in [("aa", "bb", "cc")[i % 3]]]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    got = predict_language(docs.where(held_out(F.col("doc_id"))), model).collect()
    assert len(got) > 150
    assert sum(r["lang_pred"] == rows[r["doc_id"]][2] for r in got) / len(got) > 0.98
    assert all(0 <= r["score"] <= 1 for r in got)


def test_texts_without_letters_and_repeats(spark, prose):
    docs = spark.createDataFrame([(i, prose.text("aa" if i % 2 else "bb", 20), "aa" if i % 2 else "bb") for i in range(60)]
                                 + [(70, None, "aa"), (71, "", "bb"), (72, "text", None), (None, "text", "aa")], SCHEMA)
    model = train_language_model(docs)
    assert model["languages"] == ["aa", "bb"]
    odd = [(1, None, 1), (2, "", 2), (3, "123 ²½ !?", 3), (4, "é", 4), (5, "kamo" * 100_000, 5), (5, "kamo" * 100_000, 5),
           (None, "a", 6)]
    got = predict_language(spark.createDataFrame(odd, "doc_id long, text string, score int"), model).collect()
    assert [(r["doc_id"], r["lang_pred"]) for r in got[:3]] == [(1, "und"), (2, "und"), (3, "und")]
    assert got[3]["lang_pred"] != "und" and got[4] == got[5] and got[4]["lang_pred"] == "aa" and len(got) == 7


def test_nothing_to_learn_from(spark):
    model = train_language_model(spark.createDataFrame([], SCHEMA))
    got = predict_language(spark.createDataFrame([(1, "text", "x")], SCHEMA), model).collect()
    assert [tuple(r) for r in got] == [(1, "und", 0.0)]
