"""Quality classification: document evidence shrunk towards what its site is like."""

from __future__ import annotations

from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.functions.columns import uniform
from kernelframe.llm.common import Scratch, join_saved
from kernelframe.llm.ftrl import FtrlSoftmax
from kernelframe.sources.tables import read_table

# Labelled documents the text classifier is fitted on, at most about.
SAMPLE = 12_000
# How far a site's own record moves a document's log odds.
SITE_WEIGHT = 0.5

# Lower-cases A-Z and turns ASCII punctuation into blanks.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))
# Groups of bytes whose share of a text tells prose from lists, markup and shouting.
BYTE_GROUPS = {"upper": range(65, 91), "digit": range(48, 58), "line": [10], "blank": [32], "stop": b".,;:?",
               "sign": b"#$%&*+/<=>@\\^_`{|}~", "mark": b"!\"'()-[]"}
GROUP_TABLE = np.array([[b in members for members in BYTE_GROUPS.values()] for b in range(256)], dtype=np.int64)


def text_codes(text: bytes | None) -> list[int]:
    """Codes of the different words of a text and of its shape.

    The shape is its share of each byte group, its share of different words,
    its mean word length and its length, each rounded to a coarse step.
    """
    text = text or b""
    words = text.translate(WORD_BYTES).split()
    distinct = set(words)
    size = max(len(text), 1)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ GROUP_TABLE / size
    steps = np.round(np.log2(shares + 1 / 512)).astype(int).tolist()
    length = int(np.log2(len(words) + 1))
    shape = [f" {name} {step}".encode() for name, step in zip(BYTE_GROUPS, steps)]
    shape += [f" distinct {length} {round(8 * len(distinct) / max(len(words), 1))}".encode(),
              f" word {min(size // max(len(words), 1), 20)}".encode(), f" length {length}".encode()]
    return [*map(crc32, distinct), *map(crc32, shape)]


def train_text_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, epochs: int = 4) -> dict[int, float]:
    """Log-odds weights of word and shape codes for documents that are good and not toxic.

    Fitted on a repeatable sample of about ``sample`` labelled rows.  Labels
    that are null teach nothing; without labels no code has a weight, and
    every document then gets even odds.  The entry -1 is the intercept.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good"))
    rate = min(1.0, sample / max(known.count(), 1))
    picked = F.broadcast(known.where(uniform(5, F.col("doc_id")) < rate))

    def run(batches):
        for batch in batches:
            codes = [np.array(text_codes(text), dtype=np.int64) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(codes, pa.list_(pa.int64()))], ["doc_id", "good", "codes"])

    table = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(picked, "doc_id").mapInArrow(
        run, "doc_id long, good int, codes array<long>").toArrow().sort_by([("doc_id", "ascending"), ("good", "ascending")])
    if not len(table):
        return {}
    column = table["codes"].combine_chunks()
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    # A code that only one sampled document has says nothing about others.
    codes, seen = np.unique(values[ends[0]:ends[-1]], return_counts=True)
    codes = codes[seen > 1]
    ones, rows = np.ones(len(codes) + 1), []
    for a, b in zip(ends, ends[1:]):
        own = np.unique(values[a:b])
        at = np.searchsorted(codes, own)
        row = np.append(at[np.append(codes, -1)[at] == own], len(codes))
        rows.append((row, ones[:len(row)]))
    model = FtrlSoftmax(len(codes) + 1, 2, alpha=1.0, l1=4.0)
    weights = model.fit(rows, table["good"].to_numpy(), epochs)
    odds = weights[:, 1] - weights[:, 0]
    kept = np.flatnonzero(odds)
    return {int(code): float(odds[i]) for i, code in zip(kept, np.append(codes, -1)[kept])}


def text_evidence(docs: DataFrame, weights: dict[int, float], host_col: str, path_col: str) -> DataFrame:
    """(doc_id, host, path, evidence): the classifier's log odds of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        known = shared.value
        for batch in batches:
            odds = [known.get(-1, 0.0) + sum(map(known.get, text_codes(text), repeat(0.0)))
                    for text in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(odds, pa.float64())],
                ["doc_id", "host", "path", "evidence"])

    return docs.select("doc_id", F.coalesce(host_col, F.lit("")).alias("host"), F.coalesce(path_col, F.lit("")).alias("path"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, host string, path string, evidence double")


def _shrunk(groups: DataFrame, prior: str) -> Column:
    """Posterior mean of a group's rate under a beta prior around ``prior``.

    The prior's strength comes from the groups themselves: their rates vary
    around it by sampling and by real differences, and the smaller the real
    part, the more rows a group needs to move away.
    """
    spread = groups.agg(
        (F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - F.col(prior), 2)) / F.sum("n")).alias("between"),
        (F.sum(F.col("n") * F.col(prior) * (1 - F.col(prior))) / F.sum("n")).alias("within"),
        (F.count("*") / F.sum("n")).alias("noise")).first()
    if spread["between"] is None:
        return F.col(prior)
    real = max(spread["between"] - spread["within"] * spread["noise"], 1e-6)
    strength = min(max(spread["within"] / real - 1.0, 2.0), 10_000.0)
    return (F.col("total") + strength * F.col(prior)) / (F.col("n") + strength)


def classify_quality(docs: DataFrame, labels: DataFrame, host_col: str = "source", path_col: str = "lang",
                     min_quality: float = 0.5) -> DataFrame:
    """Probability that each document is good, and whether to keep it.

    Returns (doc_id, host, path, evidence, host_rate, path_rate, quality,
    keep).  The rates are posterior means of the share of good documents on a
    host and on a path of it, over all documents: a path is shrunk towards
    its host, a host towards all, the more the fewer documents it has.  A
    document's log odds are its text's plus a part of its path's lead over
    the average.

    A null text is an empty one; null hosts and paths form one each; repeated
    rows are judged alike.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    weights = train_text_model(docs, labels)
    scored = scratch.save(text_evidence(docs, weights, host_col, path_col), "evidence")
    good = 1 / (1 + F.exp(-F.col("evidence")))
    paths = scratch.save(scored.groupBy("host", "path").agg(F.sum(good).alias("total"), F.count("*").alias("n")), "paths")
    everything = paths.agg(F.sum("total") / F.sum("n")).first()[0]
    mean = min(max(everything if everything is not None else 0.5, 1e-6), 1 - 1e-6)
    hosts = paths.groupBy("host").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).withColumn("mean", F.lit(mean))
    hosts = scratch.save(hosts.select("host", _shrunk(hosts, "mean").alias("host_rate")), "hosts")
    paths = join_saved(paths, hosts, "host")
    sites = scratch.save(paths.select("host", "path", "host_rate", _shrunk(paths, "host_rate").alias("path_rate")), "sites")
    logit = lambda rate: F.log(rate / (1 - rate))
    bounded = F.greatest(F.least("path_rate", F.lit(1 - 1e-6)), F.lit(1e-6))
    odds = F.col("evidence") + SITE_WEIGHT * (logit(bounded) - logit(F.lit(mean)))
    return join_saved(scored, sites, ["host", "path"]).withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn(
        "keep", F.col("quality") >= min_quality).select(
        "doc_id", "host", "path", "evidence", "host_rate", "path_rate", "quality", "keep")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and keep decision of every document, learnt from the labelled ones."""
    return classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
