"""ROC curves, AUC, accuracy and score quantiles, grouped and exact at scale.

The exact AUC needs, for each distinct score, the positives scored strictly
higher.  A window over a whole (model, split) group would put every score of
that group into one task, so scores are first cut into buckets at
approximate quantiles: bucket totals (a small table) give the positives in
higher buckets, and a window partitioned by (group, bucket) gives the rest.
The result stays exact; only the work split depends on the quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kernelframe.config import new_work_dir
from kernelframe.functions.columns import normalized_split

# Quantile buckets used to split exact ROC work inside a group (a power of two).
ROC_BUCKETS = 128
# Relative rank accuracy asked of percentile_approx.
QUANTILE_ACCURACY = 10000
# Bucket bounds of all groups up to this size travel to every task.
BOUNDS_LIMIT_BYTES = 64 * 1024 * 1024


def clean_scored_rows(scored: DataFrame, models: DataFrame) -> DataFrame:
    """One row per score_id with a usable label and score.

    Splits are trimmed and lower-cased; rows with a null label, a null or NaN
    score, or a label outside the model's scheme are dropped.  Adds
    ``positive`` (label 1) and ``threshold`` (0 signed, 0.5 zero_one).
    """
    m = models.select("model_id", "label_scheme")
    label = F.col("label")
    in_scheme = (F.when(F.col("label_scheme") == "signed", label.isin(-1.0, 1.0))
                 .when(F.col("label_scheme") == "zero_one", label.isin(0.0, 1.0))
                 .otherwise(F.lit(False)))
    return (scored.dropDuplicates(["score_id"])
            .withColumn("split", normalized_split(F.col("split")))
            .join(m, "model_id", "left")
            .where(label.isNotNull() & F.col("score").isNotNull() & ~F.isnan("score") & in_scheme)
            .withColumn("positive", label == 1.0)
            .withColumn("threshold", F.when(F.col("label_scheme") == "zero_one", 0.5).otherwise(0.0)))


def cleaning_report(scored: DataFrame, models: DataFrame) -> DataFrame:
    """Per model: raw rows, re-delivered copies and rows dropped by each cleaning rule."""
    m = models.select("model_id", "label_scheme")
    label = F.col("label")
    in_scheme = (F.when(F.col("label_scheme") == "signed", label.isin(-1.0, 1.0))
                 .when(F.col("label_scheme") == "zero_one", label.isin(0.0, 1.0))
                 .otherwise(F.lit(False)))
    raw = scored.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_raw"))
    distinct = (scored.dropDuplicates(["score_id"]).join(m, "model_id", "left")
                .groupBy("model_id")
                .agg(F.count(F.lit(1)).alias("n_distinct"),
                     F.count_if(label.isNull()).alias("n_null_label"),
                     F.count_if(label.isNotNull() & (F.col("score").isNull() | F.isnan("score")))
                     .alias("n_bad_score"),
                     F.count_if(label.isNotNull() & F.col("score").isNotNull() & ~F.isnan("score")
                                & ~in_scheme).alias("n_bad_label")))
    return (raw.join(distinct, "model_id")
            .withColumn("n_copies", F.col("n_raw") - F.col("n_distinct")))


def score_quantiles(clean: DataFrame, keys: list[str], probs: list[float],
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: one array of approximate quantiles of ``score`` at ``probs``."""
    return clean.groupBy(*keys).agg(
        F.percentile_approx("score", [float(p) for p in probs], accuracy).alias("bounds"))


def per_score_counts(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Positives ``p`` and negatives ``n`` per group and distinct score."""
    return (clean.groupBy(*keys, "score")
            .agg(F.count_if(F.col("positive")).alias("p"), F.count_if(~F.col("positive")).alias("n")))


def with_bucket(df: DataFrame, n_bounds: int) -> DataFrame:
    """Add ``bucket``: the number of entries of the sorted ``bounds`` array below ``score``.

    A binary search of plain comparisons, one column step per bit, so it stays
    in generated code instead of a per-row lambda over every bound.
    """
    step = 1
    while step * 2 <= n_bounds:
        step *= 2
    out = df.withColumn("bucket", F.lit(0))
    while step >= 1:
        probe = F.col("bucket") + F.lit(step)
        below = (probe <= F.lit(n_bounds)) & (F.try_element_at(F.col("bounds"), probe) < F.col("score"))
        out = out.withColumn("bucket", F.when(below, probe).otherwise(F.col("bucket")))
        step //= 2
    return out.drop("bounds")


def _bucketed(per_score: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Attach a quantile bucket of the distinct scores to each (group, score) row."""
    if buckets <= 1:
        return per_score.withColumn("bucket", F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    # The bounds are approximate and may differ when computed again, so they
    # are stored once: every later branch must put a score in the same bucket.
    spark = per_score.sparkSession
    path = new_work_dir(spark, "score_bounds")
    bounds = score_quantiles(per_score, keys, probs)
    bounds.write.parquet(path)
    bounds = spark.read.schema(bounds.schema).parquet(path)
    if bounds.count() * len(probs) * 8 <= BOUNDS_LIMIT_BYTES:
        bounds = F.broadcast(bounds)
    return with_bucket(per_score.join(bounds, keys), len(probs))


def cumulative_from_counts(per_score: DataFrame, keys: list[str], buckets: int = ROC_BUCKETS) -> DataFrame:
    """From (keys, score, p, n): positives and negatives scored strictly higher, and class totals.

    Columns: keys, score, p, n, p_above, n_above, n_pos, n_neg.
    """
    counts = _bucketed(per_score, keys, buckets)
    totals = counts.groupBy(*keys, "bucket").agg(F.sum("p").alias("bp"), F.sum("n").alias("bn"))
    higher = Window.partitionBy(*keys).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*keys)
    totals = (totals
              .withColumn("p_higher_buckets", F.coalesce(F.sum("bp").over(higher), F.lit(0)))
              .withColumn("n_higher_buckets", F.coalesce(F.sum("bn").over(higher), F.lit(0)))
              .withColumn("n_pos", F.sum("bp").over(group))
              .withColumn("n_neg", F.sum("bn").over(group))
              .drop("bp", "bn"))
    inside = (Window.partitionBy(*keys, "bucket").orderBy(F.desc("score"))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (counts.join(totals, keys + ["bucket"])
            .withColumn("p_above", F.col("p_higher_buckets") + F.coalesce(F.sum("p").over(inside), F.lit(0)))
            .withColumn("n_above", F.col("n_higher_buckets") + F.coalesce(F.sum("n").over(inside), F.lit(0)))
            .select(*keys, "score", "p", "n", "p_above", "n_above", "n_pos", "n_neg"))


def cumulative_counts(clean: DataFrame, keys: list[str], buckets: int = ROC_BUCKETS) -> DataFrame:
    """Per group and distinct score: p, n, and positives/negatives scored strictly higher."""
    return cumulative_from_counts(per_score_counts(clean, keys), keys, buckets)


def auc_from_counts(per_score: DataFrame, keys: list[str], buckets: int = ROC_BUCKETS) -> DataFrame:
    """Exact AUC per group from per-score counts; null for a one-class group."""
    cc = cumulative_from_counts(per_score, keys, buckets)
    return (cc.groupBy(*keys)
            .agg(F.first("n_pos").cast("long").alias("n_pos"), F.first("n_neg").cast("long").alias("n_neg"),
                 F.sum(F.col("n") * (F.col("p_above") + F.col("p") / 2.0)).alias("num"))
            .withColumn("auc", F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                                      F.col("num") / (F.col("n_pos") * F.col("n_neg"))))
            .drop("num"))


def roc_auc(clean: DataFrame, keys: list[str], buckets: int = ROC_BUCKETS) -> DataFrame:
    """Exact AUC per group with tied scores counted half; null for a one-class group."""
    return auc_from_counts(per_score_counts(clean, keys), keys, buckets)


def roc_curve(clean: DataFrame, keys: list[str], buckets: int = ROC_BUCKETS) -> DataFrame:
    """One point per distinct score: rates of positives and negatives scored at or above it."""
    cc = cumulative_counts(clean, keys, buckets)
    return cc.select(
        *keys, F.col("score").alias("threshold"),
        F.when(F.col("n_neg") > 0, (F.col("n_above") + F.col("n")) / F.col("n_neg")).alias("fpr"),
        F.when(F.col("n_pos") > 0, (F.col("p_above") + F.col("p")) / F.col("n_pos")).alias("tpr"))


def sign_accuracy(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Share of rows with score > t for positives and score < t for negatives."""
    s, t = F.col("score"), F.col("threshold")
    right = (F.col("positive") & (s > t)) | (~F.col("positive") & (s < t))
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.avg(right.cast("double")).alias("accuracy"))


def hard_prediction_auc(clean: DataFrame, keys: list[str]) -> DataFrame:
    """(TPR + TNR) / 2 of hard predictions score > t; null when a class is empty."""
    pred = F.col("score") > F.col("threshold")
    agg = clean.groupBy(*keys).agg(
        F.count_if(F.col("positive")).alias("n_pos"), F.count_if(~F.col("positive")).alias("n_neg"),
        F.count_if(F.col("positive") & pred).alias("tp"), F.count_if(~F.col("positive") & ~pred).alias("tn"))
    tpr = F.when(F.col("n_pos") > 0, F.col("tp") / F.col("n_pos"))
    tnr = F.when(F.col("n_neg") > 0, F.col("tn") / F.col("n_neg"))
    return agg.select(*keys, tpr.alias("tpr"), tnr.alias("tnr"), ((tpr + tnr) / 2.0).alias("auc_hard"))


def approx_roc_auc(clean: DataFrame, keys: list[str], buckets: int = 2048) -> DataFrame:
    """AUC from quantile-binned scores: pairs in one bin count half.

    The error is at most half the share of positive-negative pairs that share
    a bin; with ``buckets`` quantile bins that is about 1/(2*buckets) for
    balanced classes.  Counts are exact.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = score_quantiles(clean, keys, probs, accuracy=max(QUANTILE_ACCURACY, 10 * buckets))
    binned = (with_bucket(clean.join(bounds, keys), len(probs))
              .groupBy(*keys, "bucket")
              .agg(F.count_if(F.col("positive")).alias("p"), F.count_if(~F.col("positive")).alias("n")))
    higher = Window.partitionBy(*keys).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    return (binned.withColumn("p_above", F.coalesce(F.sum("p").over(higher), F.lit(0)))
            .groupBy(*keys)
            .agg(F.sum("p").alias("n_pos"), F.sum("n").alias("n_neg"),
                 F.sum(F.col("n") * (F.col("p_above") + F.col("p") / 2.0)).alias("num"))
            .withColumn("auc", F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                                      F.col("num") / (F.col("n_pos") * F.col("n_neg"))))
            .select(*keys, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), "auc"))


def percentile_rows(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Approximate score percentiles q = 0.01 ... 0.99 per group, one row per q."""
    probs = [round(i / 100, 2) for i in range(1, 100)]
    qs = score_quantiles(clean, keys, probs)
    return qs.select(*keys, F.posexplode("bounds").alias("i", "score")).select(
        *keys, F.round((F.col("i") + 1) / 100.0, 2).alias("q"), "score")


def evaluation_report(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Row counts, AUC, sign accuracy and hard-prediction AUC per group."""
    auc = roc_auc(clean, keys)
    acc = sign_accuracy(clean, keys)
    hard = hard_prediction_auc(clean, keys).select(*keys, "auc_hard")
    return (acc.join(auc, keys).join(hard, keys)
            .select(*keys, "n_rows", "n_pos", "n_neg", "auc", "accuracy",
                    F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("auc_hard")).alias("auc_hard")))


def best_thresholds(val: DataFrame, keys: list[str], buckets: int = ROC_BUCKETS) -> DataFrame:
    """Per group: the score that separates the classes best when rows at or above it count as positive.

    Returns keys, threshold and auc_hard, the highest (TPR + TNR) / 2; ties go
    to the higher score.  Both are null for a one-class group.  Thresholds are
    compared by whole numbers, so rounding can't decide between them.
    """
    wide = "decimal(38,0)"
    cc = cumulative_counts(val, keys, buckets)
    tp, fp = F.col("p_above") + F.col("p"), F.col("n_above") + F.col("n")
    gain = tp.cast(wide) * F.col("n_neg").cast("decimal(19,0)") - fp.cast(wide) * F.col("n_pos").cast("decimal(19,0)")
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    hard = (tp / F.col("n_pos") + 1.0 - fp / F.col("n_neg")) / 2.0
    best = cc.groupBy(*keys).agg(F.max(F.when(both, F.struct(gain.alias("gain"), "score", hard.alias("auc_hard")))).alias("best"))
    return best.select(*keys, F.col("best.score").alias("threshold"), F.col("best.auc_hard").alias("auc_hard"))


def labelled_scores(scored: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Adapt (label -1/+1, score) rows of a trainer for the metrics above."""
    return scored.withColumn("positive", F.col("label") > 0).withColumn("threshold", F.lit(float(threshold)))
