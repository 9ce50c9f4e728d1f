from __future__ import annotations

from kernelframe.llm.quality import classify_quality

DOCS = "doc_id long, text string, source string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def make_docs(prose, n: int = 1500) -> tuple[list, list]:
    """Documents of which a third are shouted or hold a made-up insult; some are unlabelled."""
    docs, labels = [], []
    for i in range(n):
        text, kind = prose.text("aa", 60), i % 6
        if kind == 0:
            text = text.upper().replace(" ", "!! ")
        elif kind == 1:
            text = text.replace(" ", " zorgface ", 1)
        docs.append((i, text, f"site{i % 7}", "aa"))
        if i % 5:
            labels.append((i, int(kind != 0), int(kind == 1)))
    return docs, labels


def test_unlabelled_documents_are_judged_right(spark, prose):
    docs, labels = make_docs(prose)
    got = classify_quality(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    unseen = [r for r in got if r["doc_id"] % 5 == 0]
    assert len(got) == len(docs)
    assert sum(r["keep"] == (r["doc_id"] % 6 > 1) for r in unseen) / len(unseen) > 0.97


def test_small_sites_stay_near_the_average(spark, prose):
    docs, labels = make_docs(prose)
    bad = [(5000 + i, docs[0][1], "bad", "aa") for i in range(300)] + [(6000, docs[0][1], "small", "aa")]
    got = classify_quality(spark.createDataFrame(docs + bad, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    rate = {r["host"]: r["host_rate"] for r in got}
    assert rate["bad"] < 0.1 < rate["small"] < rate["site3"]


def test_odd_tables(spark):
    labels = spark.createDataFrame([(1, 1, None), (2, None, 1), (None, 1, 0), (3, 0, 0)], LABELS)
    assert classify_quality(spark.createDataFrame([], DOCS), labels).count() == 0
    rows = [(1, "fine words", None, None, "x"), (3, None, "a", None, "x"), (None, "", "a", "b", "y"), (4, "w " * 200_000, "a", "b", "y"),
            (4, "w " * 200_000, "a", "b", "y")]
    docs = spark.createDataFrame(rows, DOCS + ", host string")
    got = classify_quality(docs, labels).collect()
    assert len(got) == 5 and all(0 <= r["quality"] <= 1 for r in got)
    unlabelled = classify_quality(docs, spark.createDataFrame([], LABELS)).collect()
    assert all(r["keep"] for r in unlabelled) and len(unlabelled) == 5
