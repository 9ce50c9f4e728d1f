"""Monotone calibration: decision values turned into probabilities.

The non-decreasing function of the score closest to the observed labels is
found by pooling: neighbouring scores merge until the share of positives rises
from block to block.  Pooling slices of the scores first and then the blocks
they leave gives the same function, so the rows are pooled in score buckets.
Blocks with rising shares need ever larger denominators; n rows leave at most
about n^(2/3) of them, which one task per model then pools to the end.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kernelframe.operators.metrics import ROC_BUCKETS, _bucketed

# Distinct scores that one task pools at a time, about.
SCORES_PER_BUCKET = 500_000
BLOCKS = "model_id long, score double, p long, n long"


def pool(group: pd.DataFrame) -> pd.DataFrame:
    """Blocks of neighbouring scores: lowest score, positives and negatives, shares rising."""
    blocks: list[tuple] = []
    rows = group.sort_values("score")
    for score, p, n in zip(rows["score"].tolist(), rows["p"].tolist(), rows["n"].tolist()):
        while blocks and blocks[-1][1] * n >= p * blocks[-1][2]:
            score, before_p, before_n = blocks.pop()
            p, n = p + before_p, n + before_n
        blocks.append((score, p, n))
    return pd.DataFrame(blocks, columns=["score", "p", "n"]).assign(model_id=group["model_id"].iloc[0])


def score_counts(clean: DataFrame) -> DataFrame:
    """Per model and distinct validation or test score: positives ``p`` and negatives ``n`` of validation."""
    val = F.col("split") == "val"
    return clean.where(F.col("split").isin("val", "test")).groupBy("model_id", "score").agg(
        F.count_if(val & F.col("positive")).alias("p"), F.count_if(val & ~F.col("positive")).alias("n"))


def bucket_scores(counts: DataFrame) -> DataFrame:
    """Spread each model's distinct scores over buckets of bounded size."""
    return _bucketed(counts, ["model_id"], max(ROC_BUCKETS, math.ceil(counts.count() / SCORES_PER_BUCKET)))


def calibration_curve(bucketed: DataFrame) -> DataFrame:
    """(model_id, score, probability): the probability that holds from each score upwards.

    Models whose validation rows lack positives or negatives have no curve.
    """
    blocks = (bucketed.where(F.col("p") + F.col("n") > 0)
              .groupBy("model_id", "bucket").applyInPandas(pool, BLOCKS)
              .groupBy("model_id").applyInPandas(pool, BLOCKS))
    whole = Window.partitionBy("model_id")
    both = (F.sum("p").over(whole) > 0) & (F.sum("n").over(whole) > 0)
    return (blocks.withColumn("both", both).where("both")
            .select("model_id", "score", (F.col("p") / (F.col("p") + F.col("n"))).alias("probability")))


def score_probabilities(bucketed: DataFrame, curve: DataFrame) -> DataFrame:
    """The curve's value at every distinct score; below its first score, its first value.

    Values rise with the score, so the latest one is the largest so far.
    """
    keys = ["model_id", "bucket"]
    steps = bucketed.select(*keys, "score").join(curve, ["model_id", "score"], "left")
    upwards = Window.partitionBy("model_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (steps.groupBy(*keys).agg(F.max("probability").alias("top"), F.min("probability").alias("low"))
              .withColumn("before", F.max("top").over(upwards))
              .withColumn("lowest", F.min("low").over(Window.partitionBy("model_id")))
              .select(*keys, "before", "lowest"))
    inside = Window.partitionBy(*keys).orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (steps.withColumn("inside", F.max("probability").over(inside)).join(before, keys)
            .select("model_id", "score", F.coalesce("inside", "before", "lowest").alias("probability")))
