from __future__ import annotations

import random

import numpy as np

from kernelframe.llm.decontaminate import BenchmarkIndex, common_order, find_benchmark_passages, latent_basis

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def slow_lcs(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_common_order_matches_the_table_method():
    rng = random.Random(4)
    for _ in range(200):
        item, region = ([rng.randrange(8) for _ in range(rng.randint(1, 30))] for _ in range(2))
        masks: dict = {}
        for place, word in enumerate(item):
            masks[word] = masks.get(word, 0) | 1 << place
        left = common_order(masks, len(item), region)
        for part in (1, len(item) // 2, len(item)):
            taken = part - (left & (1 << part) - 1).bit_count()
            assert taken == slow_lcs(item[:part], region)


def test_latent_basis_spans_the_leading_directions(spark):
    rng = np.random.default_rng(0)
    rows = [np.concatenate([rng.integers(0, 5, 8) + 5 * (i % 4), [rng.integers(20, 60)]]) for i in range(300)]
    idf = np.ones(60)
    matrix = np.array([np.bincount(r, minlength=60) for r in rows], dtype=float)
    basis = latent_basis(spark.createDataFrame([(r.tolist(),) for r in rows], "words array<int>"), idf, rank=8, passes=6)
    best = np.linalg.svd(matrix)[1][:4]
    assert np.linalg.norm(matrix @ basis) ** 2 >= 0.99 * (best ** 2).sum()


def test_finds_leaks_and_leaves_clean_texts(spark, prose):
    items = [(i, prose.text(lang, n)) for i, (lang, n) in enumerate([("aa", 36), ("bb", 50), ("cc", 20), ("aa", 12)] * 5)]
    docs, want = [], set()
    for i in range(200):
        text = prose.text("aa" if i % 2 else "bb", 300)
        if i % 10 == 0:
            item_id, item = items[i // 10]
            words = item.split()
            if i % 20 == 0:  # reworded: every seventh word replaced
                words = ["otherwise" if n % 7 == 3 else w for n, w in enumerate(words)]
            text = f"{text[:i * 5]} {' '.join(words).upper()} {text[i * 5:]}"
            want.add((i, item_id))
        elif i % 10 == 5:  # a short quote is no leak
            text = f"{text} {' '.join(items[i // 10][1].split()[:4])} {text}"
        docs.append((i, text))
    for options in ({}, {"items_per_pass": 7}):
        got = find_benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), **options)
        assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want


def test_finds_items_of_common_words_among_rare_ones(spark, prose):
    common = list(dict.fromkeys(prose.words("aa", 60)))[:30]
    short, long = common[:9], common[9:30]
    docs = [(i, " ".join(prose.rng.sample(common, len(common)))) for i in range(400)]
    rare = [f"rare{i}" for i in range(100)]
    reworded = [f"other{n}" if n % 3 == 2 else w for n, w in enumerate(long)]
    docs += [(1000, " ".join(rare[:50] + short + rare[50:])), (1001, " ".join(rare[:50] + reworded + rare[50:]))]
    items = [(1, " ".join(short)), (2, " ".join(long))]
    got = find_benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert {(r["doc_id"], r["item_id"]) for r in got.where("doc_id >= 1000").collect()} == {(1000, 1), (1001, 2)}


def test_likely_places_lose_nothing():
    rng = random.Random(8)
    names = [b"w%d" % i for i in range(300)]
    draw = lambda n: [names[min(int(rng.expovariate(0.02)), 299)] for _ in range(n)]
    items = [(i, draw(rng.choice([5, 9, 16, 40, 90])), 3) for i in range(60)]
    idf = np.linspace(0.1, 6, 300)
    index = BenchmarkIndex(items, {w: i + 1 for i, w in enumerate(names)}, idf, np.eye(300), 0.6)
    texts = []
    for i in range(240):
        words = [w if rng.random() < 0.75 else rng.choice(names + [b"unknown"] * 300) for w in items[i % 60][1]]
        texts.append(b" ".join(draw(rng.choice([0, 30, 1100])) + words + draw(rng.choice([0, 7, 60]))).decode())
    places = index.likely_places
    got = [{hit[0] for hit in index.search(text, 0.55, 0.3)} for text in texts]
    index.likely_places = lambda ids: (np.arange(60), np.full(60, -100), np.full(60, len(ids)))
    want = [{hit[0] for hit in index.search(text, 0.55, 0.3)} for text in texts]
    assert got == want and sum(map(len, want)) > 100
    assert len(places(np.zeros(50, dtype=np.int64))[0]) == 0


def test_odd_tables(spark, prose):
    item = prose.text("aa", 30)
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "two words"), (None, None)], ITEMS)
    docs = [(1, item, 5), (1, item, 5), (2, None, 5), (3, "", 5), (None, item, 5), (4, "x " * 100_000 + item, 5), (5, "two words", 5)]
    got = find_benchmark_passages(spark.createDataFrame(docs, DOCS + ", item_id int"), items).collect()
    assert sorted((r["doc_id"] or 0, r["item_id"]) for r in got) == [(0, 1), (1, 1), (1, 1), (4, 1)]
    assert find_benchmark_passages(spark.createDataFrame([], DOCS), items).count() == 0
    assert find_benchmark_passages(spark.createDataFrame(docs[:1], DOCS + ", n int"), items.limit(0)).count() == 0
