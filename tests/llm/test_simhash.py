from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from kernelframe.llm import simhash as module
from kernelframe.llm.common import Scratch
from kernelframe.llm.components import connected_components
from kernelframe.llm.simhash import simhash, simhash_groups


def slow_fingerprint(text: str | None, k: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def slow_groups(prints: dict, max_bits: int) -> dict:
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= max_bits:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: root(i) for i in ids}


def test_fingerprints(spark):
    texts = [None, "", " \t\n", "one", "Two words", "a b c", "a b c d e f g h", "É é A\x0bB\x0cC a b", "x y z w v",
             "same " * 1000, " ".join(map(str, range(70_000)))]
    rows = simhash(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: slow_fingerprint(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("pairwise", [2, 1000])
def test_groups_match_brute_force(spark, monkeypatch, max_bits, pairwise):
    """Clusters of fingerprints a few bits apart, through short and long postings."""
    rng = random.Random(5)
    prints = {}
    for centre in [rng.getrandbits(64) for _ in range(12)] + [0, (1 << 64) - 1]:
        for _ in range(25):
            value = centre
            for _ in range(rng.randrange(4)):
                value ^= 1 << rng.randrange(64)
            prints[len(prints) * 7 % 1009] = value - (1 << 64) if value >> 63 else value
    table = spark.createDataFrame(list(prints.items()), "doc_id long, fingerprint long")
    monkeypatch.setattr(module, "simhash", lambda *_: table)
    got = {r["doc_id"]: r["component_id"] for r in simhash_groups(table, max_bits=max_bits, pairwise=pairwise).collect()}
    assert got == slow_groups(prints, max_bits)


def test_pairs_to_compare_share_all_but_the_bytes_that_links_may_change(spark):
    rng = random.Random(8)
    prints = [int.from_bytes(bytes(rng.choice(b"ab") for _ in range(8)), "little") for _ in range(60)]
    prints = sorted(set(prints))
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    postings = table.select("fingerprint", F.explode(module._byte_keys(F.col("fingerprint"))).alias("k")).select(
        "fingerprint", "k.*")
    for max_bits, min_shared in module.MIN_SHARED.items():
        same = lambda a, b: sum(x == y for x, y in zip(a.to_bytes(8), b.to_bytes(8)))
        want = {(a, b) for a in prints for b in prints if a < b and same(a, b) >= 8 - max_bits}
        assert {tuple(r) for r in module.frequent_pairs(postings, min_shared).collect()} == want


def test_a_row_without_an_id_links_others(spark, monkeypatch):
    table = spark.createDataFrame([(4, 0b11), (None, 0b1111), (2, 0b111111), (None, 1 << 40)], "doc_id long, fingerprint long")
    monkeypatch.setattr(module, "simhash", lambda *_: table)
    got = {r["fingerprint"]: r["component_id"] for r in simhash_groups(table).collect()}
    assert got == {0b11: 2, 0b1111: 2, 0b111111: 2, 1 << 40: None}


def test_copies_nulls_and_repeats(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away"
    rows = [(5, text, 1), (3, text.upper(), 2), (9, None, 3), (8, "", 4), (2, "something else entirely, you see", 5),
            (None, text, 6), (5, text, 1)]
    groups = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in groups) == [
        (0, 3), (2, 2), (3, 3), (5, 3), (5, 3), (8, 8), (9, 8)]
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        simhash_groups(spark.createDataFrame([], "doc_id long, text string"), max_bits=3)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(400, 450)] + [(7, 7), (3, 2), (2, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test")).collect()
    got = {r["node"]: r["component"] for r in found if r["node"] != r["component"]}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 400 for i in range(401, 450)}, 500: 400, 3: 2}
