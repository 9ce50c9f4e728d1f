"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.llm.common import Scratch, free_name, join_saved, lower_ascii
from kernelframe.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line without blanks at its ends, A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def _digest(key: Column) -> Column:
    """128 bits of hash, so that distinct lines of a very large corpus stay apart."""
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


def drop_common_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep each widely shared line in one document only.

    A line whose key has at least ``min_chars`` characters and stands in at
    least ``min_docs`` documents stays only in the document with the largest
    id holding it, repeats there included.  All other lines stay in order.

    Returns the columns of ``docs`` with the text cleaned, plus ``n_lines``
    (before) and ``n_dropped``.  A null text counts as one empty line.  Rows
    with the same id count as one document; rows without an id neither count
    nor lose lines.

    Only hashes are grouped and joined.  Counting distinct documents shuffles
    by (line, document) first, so a line found everywhere is spread out.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    kept = {"n_lines", "n_dropped"}
    docs = docs.select(*[c for c in docs.columns if c not in kept])
    owner, dropped, stay = (free_name(docs, name) for name in ("_id", "_drops", "_kept"))
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.explode(F.split(text_col, "\n")).alias("line"))
    keyed = lines.where(F.length("line") >= min_chars).select("_id", line_key(F.col("line")).alias("key"))
    seen = scratch.save(keyed.where(F.length("key") >= min_chars).select("_id", _digest(F.col("key")).alias("d"))
                        .select("_id", "d.*"), "lines")
    common = scratch.save(seen.groupBy("h1", "h2")
                          .agg(F.countDistinct("_id").alias("n_docs"), F.max("_id").alias("keeper"))
                          .where(F.col("n_docs") >= min_docs).drop("n_docs"), "common")
    drops = scratch.save(join_saved(seen, common, ["h1", "h2"]).where(F.col("_id") != F.col("keeper")).groupBy("_id").agg(
        F.collect_set(F.struct("h1", "h2")).alias(dropped)).withColumnRenamed("_id", owner), "drops")

    text = F.coalesce(text_col, F.lit(""))
    lines = F.split(text, "\n")
    stays = F.filter(lines, lambda line: (F.length(line) < min_chars)
                     | ~F.array_contains(dropped, _digest(line_key(line))))
    # The lists of dropped lines grow with the corpus, so they are never broadcast.
    joined = docs.join(drops.hint("merge"), F.col(id_col) == F.col(owner), "left").withColumn(
        stay, F.when(F.col(dropped).isNotNull(), stays))
    columns = [F.coalesce(F.array_join(stay, "\n"), text).alias(c) if c == text_col else F.col(c)
               for c in docs.columns]
    n_lines = F.size(lines).cast("long")
    return joined.select(*columns, n_lines.alias("n_lines"),
                         F.coalesce(n_lines - F.size(stay), F.lit(0)).cast("long").alias("n_dropped"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, the shared lines it loses and a digest of the text that stays."""
    clean = drop_common_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
