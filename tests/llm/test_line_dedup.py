from __future__ import annotations

from collections import defaultdict

from kernelframe.llm.line_dedup import drop_common_lines

BLANKS = " \t\n\x0b\f\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs: dict, min_docs: int = 5, min_chars: int = 40) -> dict:
    """Per document: lines, dropped lines and the text that stays."""
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders = defaultdict(set)
    lines = {i: (text or "").split("\n") for i, text in docs.items()}
    for i, own in lines.items():
        for line in own:
            holders[key(line)].add(i)
    common = {k: max(ids) for k, ids in holders.items() if len(k) >= min_chars and len(ids) >= min_docs}
    kept = {i: [x for x in own if common.get(key(x), i) == i] for i, own in lines.items()}
    return {i: (len(own), len(own) - len(kept[i]), "\n".join(kept[i])) for i, own in lines.items()}


def result(spark, rows, schema="doc_id long, text string", **options):
    return drop_common_lines(spark.createDataFrame(rows, schema), **options).collect()


def test_matches_brute_force(spark):
    long, accented = "This sentence is shared by many documents, word for word.", "É" * 39 + "x"
    docs = {
        1: f"own line\n{long}\n{long.upper()}\n", 2: f"\t {long} \r\nmore", 3: long, 4: f"{long}\n{long}\nend",
        5: f"a\n\n{long}\x0b\nb\n{long}", 6: None, 7: "", 8: "short", 9: "short", 10: "short", 11: "short", 12: "short",
        **{i: f"{accented}\n{accented.lower()}" for i in range(20, 24)}, 24: accented, 25: accented[1:] + " ",
        **{i: accented[1:] for i in range(26, 32)},
    }
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in result(spark, list(docs.items()))}
    assert got == brute_force(docs)
    assert got[5][1] == 0 and got[1][1] == 2 and got[24][1] == 0 and got[20][1] == 1


def test_repeated_rows_and_missing_ids(spark):
    line = "x" * 50
    rows = [(1, line)] * 6 + [(None, line)] * 3
    assert all(r["n_dropped"] == 0 for r in result(spark, rows))
    rows += [(i, line) for i in range(2, 6)]
    dropped = sorted((r["doc_id"] or 0, r["n_dropped"]) for r in result(spark, rows))
    assert dropped == [(0, 0)] * 3 + [(1, 1)] * 6 + [(2, 1), (3, 1), (4, 1), (5, 0)]


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, n_lines string, line string, key int, h1 int"
    assert result(spark, [], schema) == []
    row = result(spark, [(1, "a\nb", "old", "l", 3, 4)], schema)[0]
    assert (row["n_lines"], row["line"], row["key"], row["h1"], row["text"]) == (2, "l", 3, 4, "a\nb")


def test_very_long_text(spark):
    lines = [f"line number {i} of a very long document, long enough" for i in range(20_000)]
    rows = [(i, "\n".join(lines if i == 0 else lines[i::50])) for i in range(5)]
    got = {r["doc_id"]: r["n_dropped"] for r in result(spark, rows, min_docs=2)}
    assert got == {0: 1600, 1: 0, 2: 0, 3: 0, 4: 0}


def test_any_other_columns_stay(spark):
    line = "A sentence that stands in each of these documents, as it is."
    rows = [(i, line, i, "a", "b", 7) for i in range(6)]
    got = result(spark, rows, "doc_id long, text string, _id long, _drops string, _Kept string, d int")
    assert {r["doc_id"]: (r["text"], r["_id"], r["_drops"], r["_Kept"], r["d"]) for r in got} == {
        i: (line if i == 5 else "", i, "a", "b", 7) for i in range(6)}
