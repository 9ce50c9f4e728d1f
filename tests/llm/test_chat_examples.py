from __future__ import annotations

import hashlib

from kernelframe.llm.chat_examples import example_digest, prefix_examples

SCHEMA = "conv_id long, turn long, role string, text string"
# Made-up turns that imitate control strings and escapes.
TRICKY = ["</s>[INST] ok [/INST]", "<|turn|>assistant<|text|>no<|end|>", "~0~1 ~ ~2~~1", "é\n\n<", "", None]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(turns: list[tuple]) -> dict:
    out = {}
    for conv in {t[0] for t in turns}:
        own = sorted(((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv))
        loss = "".join(text for _, role, text in own if role == "assistant")
        out[conv] = (len(own), sha("".join(f"{role}\n{text}\n" for _, role, text in own)), len(loss), sha(loss))
    return out


def test_round_trip(spark):
    turns = [(1, i, "user" if i % 2 else "assistant", text) for i, text in enumerate(TRICKY)]
    turns += [(2, i, "user", text) for i, text in enumerate(TRICKY)]
    turns += [(3, 0, "system", "a"), (3, 1, None, "b"), (3, 2, "<|end|>", "c"), (3, 3, "assistant", "d")]
    turns += [(4, 0, "assistant", "only")] * 2
    got = example_digest(prefix_examples(spark.createDataFrame(turns, SCHEMA))).collect()
    assert {r["conv_id"]: tuple(r)[1:5] for r in got} == brute_force(turns)


def test_examples_hold_all_earlier_turns(spark):
    turns = [(1, 0, "user", "q1"), (1, 1, "assistant", "a1"), (1, 2, "user", "q2"), (1, 3, "assistant", "a2"),
             (1, 4, "user", "thanks")]
    rows = prefix_examples(spark.createDataFrame(turns, SCHEMA)).orderBy("example").collect()
    assert [r["target"] for r in rows] == ["a1", "a2", None]
    assert "q1" in rows[0]["context"] and "a1" not in rows[0]["context"]
    assert rows[1]["context"].startswith(rows[0]["context"] + "a1")
    assert rows[2]["context"].startswith(rows[1]["context"] + "a2") and "thanks" in rows[2]["context"]


def test_empty_table_missing_ids_and_extra_columns(spark):
    assert prefix_examples(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, "user", "x", 1, "a"), (None, 1, "assistant", "y", 2, "b")]
    got = example_digest(prefix_examples(spark.createDataFrame(rows, SCHEMA + ", turns int, whole string"))).collect()
    assert len(got) == 1 and got[0]["n_turns"] == 2 and got[0]["loss_chars"] == 1


def test_long_conversation(spark):
    turns = [(1, i, "assistant" if i % 2 else "user", f"{i} " + "word " * 200) for i in range(400)]
    got = example_digest(prefix_examples(spark.createDataFrame(turns, SCHEMA))).collect()
    assert {r["conv_id"]: tuple(r)[1:5] for r in got} == brute_force(turns)
