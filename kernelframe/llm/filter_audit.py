"""How text filters overlap, and what each removes in every order they could run in."""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.llm.common import Scratch, join_saved
from kernelframe.sources.tables import read_table


def text_rules(text: Column) -> dict[str, Column]:
    """Failure conditions that one text decides, by letter.

    A: under 100 words.  B: under 80% of the words are distinct.  C: over 10%
    of the characters are A-Z.  D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words = F.size(words).cast("long")
    return {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 80 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 10 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def copies_of_earlier(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Rows of (doc_id, part, hash, text) for which a smaller doc_id has the identical text.

    The other side of the semi-join holds each repeated text once, with its
    smallest id, so a text found everywhere is compared once per row.  Both
    sides are read from saved tables, which lets adaptive execution split a
    text that holds most rows.
    """
    repeated = scratch.save(texts.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated")
    again = scratch.save(join_saved(texts, repeated, "hash"), "again")
    firsts = scratch.save(again.groupBy("hash", "text").agg(F.min("doc_id").alias("first")), "firsts")
    a, b = again.alias("a"), firsts.alias("b")
    earlier = (F.col("a.hash") == F.col("b.hash")) & (F.col("a.text") == F.col("b.text")) & (
        F.col("b.first") < F.col("a.doc_id"))
    return a.join(b.hint("merge"), earlier, "left_semi")


def failure_combinations(docs: DataFrame, labels: DataFrame, rules=text_rules, copies: str = "E",
                         id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> tuple[DataFrame, str]:
    """Number of documents per part, set of failed filters, and label.

    Returns the table (part, failed, good, toxic, n) and the filters' letters;
    bit i of ``failed`` stands for the i-th letter.  ``rules`` gives the
    conditions that a text alone decides; ``copies`` names the filter that
    fails documents whose text a smaller id has too, in any part.

    A null text counts as empty, a null part as the empty string.  Every row
    is counted, repeated ones too; rows without an id are nobody's copies.  A
    document with several labels is good (toxic) if one of them says so.
    """
    scratch = Scratch(docs.sparkSession, "filter-audit")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(text_col, F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    conditions = rules(F.col("text"))
    letters = "".join(conditions) + copies
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(conditions.values())), F.lit(0))
    key = ["doc_id", "part", "hash"]
    marks = texts.select(*key, failed.alias("failed"), F.lit(1).alias("n")).unionByName(
        copies_of_earlier(texts, scratch).select(*key, F.lit(1 << len(conditions)).alias("failed"), F.lit(0).alias("n")))
    marked = marks.groupBy(*key).agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    judged = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    combined = marked.join(judged, F.col("doc_id") == F.col("labelled"), "left").groupBy(
        "part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")).agg(F.sum("n").alias("n"))
    return scratch.save(combined, "combinations"), letters


def compare_orders(combinations: DataFrame, letters: str) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter removes.

    A document goes at the first filter it fails.  ``redundant`` are those that
    fail the step's filter but went earlier; ``unique_fails`` fail no other
    filter; ``shapley`` sums what the filter removes over all orders.  A
    document that fails k filters goes at each of them in 1/k of the orders.
    """
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": bit[letter], "before": sum(bit[c] for c in order[:i])}
             for order in permutations(letters) for i, letter in enumerate(order)]
    schema = "array<struct<filter_order string, step int, own int, before int>>"
    failed, own, before = F.col("failed"), F.col("own"), F.col("before")
    fails = failed.bitwiseAND(own) != 0
    gone = failed.bitwiseAND(before) != 0
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")
    share = F.when(fails, F.col("n") * (F.lit(factorial(len(letters))) / F.bit_count(failed)).cast("long")).otherwise(0)
    return combinations.select("*", F.inline(F.from_json(F.lit(json.dumps(steps)), schema))).groupBy(
        "part", "filter_order", "step").agg(
        count(~fails & ~gone).alias("kept"), count(fails & ~gone).alias("removed"), count(fails & gone).alias("redundant"),
        count(failed == own).alias("unique_fails"), count(fails & ~gone & F.col("good")).alias("good_lost"),
        count(fails & ~gone & F.col("toxic")).alias("toxic_lost"), F.sum(share).cast("long").alias("shapley"))


def filter_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, in all 120 orders."""
    return compare_orders(*failure_combinations(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
