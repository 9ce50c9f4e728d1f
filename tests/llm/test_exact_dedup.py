from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kernelframe.llm.exact_dedup import exact_groups, merge_counts, pack_filter, repeated_prints, unpack_filter

SCHEMA = "doc_id long, text string, row string, n long"


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(0, 2**41 - 1) | st.integers(0, 40), st.integers(1, 2**40), min_size=1, max_size=200),
       st.sampled_from([41, 47, 63]))
def test_filters_give_back_what_they_hold(held, bits):
    prints = np.array(sorted(held), np.uint64)
    counts = np.array([held[p] for p in sorted(held)], np.int64)
    found, n = unpack_filter(pack_filter(prints, counts, bits), bits)
    assert found.tolist() == prints.tolist() and n.tolist() == counts.tolist()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 30), max_size=80))
def test_merging_adds_counts(values):
    found, counts = merge_counts(np.array(values, np.uint64), np.ones(len(values), np.int64))
    assert dict(zip(found.tolist(), counts.tolist())) == Counter(values) and sorted(found.tolist()) == found.tolist()


def test_repeated_fingerprints_are_found_across_partitions_and_blocks(spark):
    rng = random.Random(5)
    values = [rng.randint(-2**63, 2**63 - 1) for _ in range(900)] + [0, -1, -1, 2**63 - 1]
    values += values[:300] + [7] * 2000
    prints = spark.createDataFrame([(v,) for v in values], "print long").repartition(6)
    got = [r["print"] for r in repeated_prints(prints, len(values), block_rows=100).collect()]
    assert sorted(got) == sorted(v for v, n in Counter(values).items() if n > 1)


def test_matches_brute_force(spark):
    long = "very long " * 50_000
    docs = [(i, f"copy {i % 7}") for i in range(60)] + [(100, "alone"), (101, "Alone"), (102, "alone "), (103, None), (104, ""),
            (105, long), (106, long), (107, long + "x"), (-3, "é"), (-2, "é")]
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[text or ""].append(doc_id)
    expected = {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
                for i, t in docs}
    rows = spark.createDataFrame([(*d, "clash", 0) for d in docs], SCHEMA).repartition(4)
    got = [tuple(r) for r in exact_groups(rows).collect()]
    assert len(got) == len(docs) and set(got) == expected


def test_one_of_several_equal_rows_stays(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, "b"), (None, "c"), (None, "c"), (None, "d"), (3, "e"), (3, "f")]
    got = exact_groups(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    per_text = {r["text_sha256"]: (r["rows"], r["stay"], r["keep"]) for r in got.groupBy("text_sha256").agg(
        F.count("*").alias("rows"), F.count_if("kept").alias("stay"), F.max("keep_id").alias("keep")).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert per_text == {sha("a"): (3, 1, 1), sha("b"): (1, 1, 2), sha("c"): (2, 1, None), sha("d"): (1, 1, None),
                        sha("e"): (1, 1, 3), sha("f"): (1, 1, 3)}
    assert exact_groups(spark.createDataFrame([], SCHEMA)).count() == 0
