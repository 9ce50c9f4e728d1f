from __future__ import annotations

import random
import re
from itertools import permutations

from kernelframe.llm.filter_audit import compare_orders, failure_combinations

DOCS = "doc_id long, text string, lang string, part string, hash long, failed int"
LABELS = "doc_id long, quality int, toxic int"


def failures(text: str, copied: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = {"A"} if len(words) < 100 else set()
    failed |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
    failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
    failed |= {"D"} if re.search(r"[#$%&*|]", text) else set()
    return failed | ({"E"} if copied else set())


def brute_force(docs: list[tuple], labels: dict[int, tuple]) -> dict:
    """Run every order of the filters over the documents, one step after another."""
    marked = [(lang or "", i, failures(text or "", any(i is not None and j is not None and j < i and (t or "") == (text or "")
                                                       for j, t, _ in docs))) for i, text, lang in docs]
    result, removed_by = {}, {}
    for part in {p for p, _, _ in marked}:
        for order in permutations("ABCDE"):
            left = [(i, failed) for p, i, failed in marked if p == part]
            everything = list(left)
            for step, letter in enumerate(order, 1):
                goes = [d for d in left if letter in d[1]]
                gone = len([d for d in everything if letter in d[1]]) - len(goes)
                left = [d for d in left if letter not in d[1]]
                label = lambda k: sum(labels.get(i, (0, 0))[k] == 1 for i, _ in goes)
                result[part, "".join(order), step] = [len(left), len(goes), gone, sum(f == {letter} for _, f in everything), label(0), label(1)]
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(goes)
    return {key: (*row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in result.items()}


def test_matches_running_every_order(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)] + ["UP", "MORE"]

    def text():
        chosen = rng.choices(words[:rng.choice([20, 400])] + ["LOUD"] * rng.choice([0, 300]), k=rng.choice([30, 99, 100, 150]))
        return rng.choice([" ", "\n", "\t "]).join(chosen) + rng.choice(["", " #", " é"])

    docs = [(i, text(), rng.choice(["en", "fr", None, ""])) for i in range(60)]
    docs += [(i, docs[i % 9][1], "de") for i in range(60, 90)] + [(90, None, "de"), (91, "", "en"), (92, "   ", None)]
    docs += [docs[3], docs[3], (None, docs[5][1], "fr")]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 90, 2)}
    frame = spark.createDataFrame([(*d, "clash", 0, 0) for d in docs], DOCS).repartition(3)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(4, 0, 0), (None, 1, 1), (1, None, None)], LABELS)
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in compare_orders(*failure_combinations(frame, marks)).collect()}
    assert got == brute_force(docs, labels)


def test_no_documents_have_no_parts(spark):
    combinations, letters = failure_combinations(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert letters == "ABCDE" and compare_orders(combinations, letters).count() == 0
