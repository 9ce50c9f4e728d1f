"""A corpus from raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps.
Documents that share an id share its decision; those without an id are kept,
as no decision can be traced to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.llm.common import Scratch, join_saved
from kernelframe.llm.decontaminate import find_benchmark_passages
from kernelframe.llm.line_dedup import drop_common_lines
from kernelframe.llm.quality import classify_quality
from kernelframe.llm.simhash import simhash_groups
from kernelframe.llm.source_mix import mix_sources
from kernelframe.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """Documents whose id isn't among the rejected ones."""
    ids = Scratch(docs.sparkSession, name).save(rejected.select("doc_id").distinct(), "rejected")
    return join_saved(docs, ids, "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    judged = classify_quality(docs, read_table(spark, data_dir, "labels"))
    return _without(docs, judged.where(~F.col("keep")), "keep-good")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep lines that many documents share in one of them only."""
    clean = drop_common_lines(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates, and one row of it where it was loaded repeatedly."""
    groups = simhash_groups(docs)
    kept = _without(docs, groups.where(F.col("doc_id") != F.col("component_id")), "keep-one")
    loaded = groups.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    again = Scratch(spark, "loaded-again").save(loaded.select("doc_id"), "ids")
    if again.isEmpty():
        return kept
    once = join_saved(kept, again, "doc_id").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return join_saved(kept, again, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark")), "no-leaks")


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add to each document how many copies the training mix takes; those with none go.

    Documents without an id are taken once.
    """
    taken = mix_sources(docs.where(F.col("doc_id").isNotNull())).where(F.col("copies") > 0)
    copies = Scratch(spark, "mix").save(taken.groupBy("doc_id").agg(F.max("copies").alias("copies")), "copies")
    docs = docs.drop("copies")
    unnamed = docs.where(F.col("doc_id").isNull()).withColumn("copies", F.lit(1).cast("long"))
    return join_saved(docs, copies, "doc_id").unionByName(unnamed)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each reading what the one before wrote."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name)
    return docs
