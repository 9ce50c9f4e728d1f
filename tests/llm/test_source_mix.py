from __future__ import annotations

import random
from collections import defaultdict

import pytest

from kernelframe.llm.source_mix import mix_sources

SCHEMA = "doc_id long, text string, source string"


def slow_targets(sizes: dict, weights=(5, 2, 1), times: float = 3.0) -> dict:
    """Share out all words by weight, again and again, until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(times * sizes[s] for s in full)
        open_ = sum(weight[s] for s in order if s not in full)
        target = {s: times * sizes[s] if s in full else rest * weight[s] / open_ for s in order}
        over = {s for s in order if s not in full and target[s] > times * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def make_docs(seed: int, sources: list) -> list:
    rng = random.Random(seed)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1.2)), rng.choice(sources)) for i in range(3000)]
    return rows + [(9001, None, sources[0]), (9002, "", sources[0]), (9003, " \t", None), (9004, "w\x0bw\fw", None)]


def test_targets_and_words_taken(spark):
    rows = make_docs(1, ["b", "a", "a", "a", "a", "a", "a", "Z", "é", "￿", "\U0001F600"])
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
    assert {r["doc_id"]: r["size"] for r in got} == {i: len((t or "").split()) for i, t, _ in rows}
    want = slow_targets(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    for source, target in want.items():
        assert taken[source] == pytest.approx(target, rel=0.03, abs=3)


def test_reruns_agree_on_other_partitions(spark):
    docs = spark.createDataFrame(make_docs(2, ["a", "b", "c"]), SCHEMA)
    pick = lambda df: {r["doc_id"]: r["copies"] for r in mix_sources(df).collect()}
    assert pick(docs.repartition(2)) == pick(docs.repartition(7, "source"))


def test_longer_documents_are_drawn_less_often(spark):
    rows = [(i, "w " * (20 if i % 2 else 60), "ab"[i % 4 // 2]) for i in range(8000)]
    got = [r for r in mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(1, 3)).collect() if r["source"] == "a"]
    share = lambda long: sum(r["copies"] for r in got if (r["size"] > 40) == long) / 2000
    assert share(False) > share(True) > 0.1


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    only_empty = mix_sources(spark.createDataFrame([(1, None, None), (2, "", "")], SCHEMA)).collect()
    assert [(r["size"], r["taken"], r["target"]) for r in only_empty] == [(0, 0, 0.0)] * 2
    rows = [(1, "a b", "s", 7)] * 3 + [(None, "c d", None, 8)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA + ", size int")).collect()
    assert len(got) == 4 and {r["size"] for r in got} == {2}


def test_a_longer_document_closes_a_source_that_it_brings_nearer(spark):
    """Source a is asked for 2.25 times its words: 4 of 16 are open, and no document has fewer than 5."""
    rows = [(i, "w " * n, "a") for i, n in enumerate((5, 5, 6))] + [(10 + i, "w " * 10, "b") for i in range(4)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(36, 20)).collect()
    taken = lambda source: sum(r["taken"] for r in got if r["source"] == source)
    assert {round(r["target"], 6) for r in got} == {36.0, 20.0}
    assert taken("a") == 37 and taken("b") == 20
