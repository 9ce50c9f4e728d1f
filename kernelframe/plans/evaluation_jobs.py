"""Evaluation jobs over the scored-row log: per (model, split) metrics.

The SQL constants state the same results in plain SQL over the raw tables
(registered as views under their table names); the tests compare them with
the DataFrame jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.config import new_work_dir
from kernelframe.operators import calibration, metrics
from kernelframe.sources.tables import read_table

KEYS = ["model_id", "split"]

# Cleaned scored rows, shared by the SQL statements below.
CLEAN_SCORED_ROWS_SQL = """
WITH d AS (SELECT score_id, any_value(model_id) AS model_id, any_value(split) AS split,
                  any_value(label) AS label, any_value(score) AS score
           FROM scored_rows GROUP BY score_id),
c AS (SELECT d.model_id, lower(trim(d.split)) AS split, d.label, d.score,
             (d.label = 1) AS positive,
             CASE WHEN m.label_scheme = 'zero_one' THEN 0.5 ELSE 0.0 END AS t
      FROM d JOIN models m ON d.model_id = m.model_id
      WHERE d.label IS NOT NULL AND d.score IS NOT NULL AND NOT isnan(d.score)
        AND ((m.label_scheme = 'signed' AND d.label IN (-1, 1))
          OR (m.label_scheme = 'zero_one' AND d.label IN (0, 1))))
"""

ROC_AUC_SQL = CLEAN_SCORED_ROWS_SQL + """,
s AS (SELECT model_id, split, score, sum(CASE WHEN positive THEN 1 ELSE 0 END) AS p,
             sum(CASE WHEN positive THEN 0 ELSE 1 END) AS n
      FROM c GROUP BY model_id, split, score),
a AS (SELECT *, coalesce(sum(p) OVER (PARTITION BY model_id, split ORDER BY score DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS p_above FROM s)
SELECT model_id, split, CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(n) AS BIGINT) AS n_neg,
       CASE WHEN sum(p) > 0 AND sum(n) > 0
            THEN sum(n * (p_above + p / 2.0)) / (sum(p) * sum(n)) END AS auc
FROM a GROUP BY model_id, split
"""

ROC_CURVE_SQL = CLEAN_SCORED_ROWS_SQL + """,
s AS (SELECT model_id, split, score, sum(CASE WHEN positive THEN 1 ELSE 0 END) AS p,
             sum(CASE WHEN positive THEN 0 ELSE 1 END) AS n
      FROM c GROUP BY model_id, split, score),
a AS (SELECT *, sum(p) OVER w AS tp, sum(n) OVER w AS fp,
             sum(p) OVER (PARTITION BY model_id, split) AS n_pos,
             sum(n) OVER (PARTITION BY model_id, split) AS n_neg
      FROM s WINDOW w AS (PARTITION BY model_id, split ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model_id, split, score AS threshold,
       CASE WHEN n_neg > 0 THEN fp / n_neg END AS fpr,
       CASE WHEN n_pos > 0 THEN tp / n_pos END AS tpr
FROM a
"""

SIGN_ACCURACY_SQL = CLEAN_SCORED_ROWS_SQL + """
SELECT model_id, split, count(*) AS n_rows,
       avg(CASE WHEN (positive AND score > t) OR (NOT positive AND score < t) THEN 1.0 ELSE 0.0 END)
         AS accuracy
FROM c GROUP BY model_id, split
"""

HARD_PREDICTION_AUC_SQL = CLEAN_SCORED_ROWS_SQL + """,
h AS (SELECT model_id, split,
             sum(CASE WHEN positive THEN 1 ELSE 0 END) AS n_pos,
             sum(CASE WHEN positive THEN 0 ELSE 1 END) AS n_neg,
             sum(CASE WHEN positive AND score > t THEN 1 ELSE 0 END) AS tp,
             sum(CASE WHEN NOT positive AND score <= t THEN 1 ELSE 0 END) AS tn
      FROM c GROUP BY model_id, split)
SELECT model_id, split,
       CASE WHEN n_pos > 0 THEN tp / n_pos END AS tpr,
       CASE WHEN n_neg > 0 THEN tn / n_neg END AS tnr,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (tp / n_pos + tn / n_neg) / 2 END AS auc_hard
FROM h
"""

EVALUATION_REPORT_SQL = CLEAN_SCORED_ROWS_SQL + """,
s AS (SELECT model_id, split, score, sum(CASE WHEN positive THEN 1 ELSE 0 END) AS p,
             sum(CASE WHEN positive THEN 0 ELSE 1 END) AS n
      FROM c GROUP BY model_id, split, score),
a AS (SELECT *, coalesce(sum(p) OVER (PARTITION BY model_id, split ORDER BY score DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS p_above FROM s),
auc AS (SELECT model_id, split, sum(p) AS n_pos, sum(n) AS n_neg,
               sum(n * (p_above + p / 2.0)) AS num FROM a GROUP BY model_id, split),
g AS (SELECT model_id, split, count(*) AS n_rows,
             avg(CASE WHEN (positive AND score > t) OR (NOT positive AND score < t) THEN 1.0 ELSE 0.0 END)
               AS accuracy,
             sum(CASE WHEN positive AND score > t THEN 1 ELSE 0 END) AS tp,
             sum(CASE WHEN NOT positive AND score <= t THEN 1 ELSE 0 END) AS tn
      FROM c GROUP BY model_id, split)
SELECT g.model_id, g.split, g.n_rows, CAST(auc.n_pos AS BIGINT) AS n_pos, CAST(auc.n_neg AS BIGINT) AS n_neg,
       CASE WHEN auc.n_pos > 0 AND auc.n_neg > 0 THEN auc.num / (auc.n_pos * auc.n_neg) END AS auc,
       g.accuracy,
       CASE WHEN auc.n_pos > 0 AND auc.n_neg > 0 THEN (g.tp / auc.n_pos + g.tn / auc.n_neg) / 2 END
         AS auc_hard
FROM g JOIN auc ON g.model_id = auc.model_id AND g.split = auc.split
"""

DECISION_THRESHOLD_SQL = """
WITH d AS (SELECT score_id, any_value(model_id) AS model_id, any_value(lower(trim(split))) AS split,
                  any_value(label) AS label, any_value(score) AS score
           FROM scored_rows GROUP BY score_id),
c AS (SELECT d.model_id, d.split, d.score, d.label = 1 AS positive FROM d JOIN models m ON d.model_id = m.model_id
      WHERE d.label IS NOT NULL AND d.score IS NOT NULL AND NOT isnan(d.score)
        AND ((m.label_scheme = 'signed' AND d.label IN (-1, 1)) OR (m.label_scheme = 'zero_one' AND d.label IN (0, 1)))),
v AS (SELECT model_id, score, count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n
      FROM c WHERE split = 'val' GROUP BY model_id, score),
r AS (SELECT model_id, score, sum(p) OVER down AS tp, sum(n) OVER down AS fp,
             sum(p) OVER (PARTITION BY model_id) AS n_pos, sum(n) OVER (PARTITION BY model_id) AS n_neg
      FROM v WINDOW down AS (PARTITION BY model_id ORDER BY score DESC)),
t AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY tp * n_neg - fp * n_pos DESC, score DESC) AS place FROM r),
b AS (SELECT model_id, CASE WHEN n_pos > 0 AND n_neg > 0 THEN score END AS threshold,
             CASE WHEN n_pos > 0 AND n_neg > 0 THEN (tp / n_pos + 1 - fp / n_neg) / 2 END AS val_auc_hard
      FROM t WHERE place = 1),
e AS (SELECT b.model_id, b.threshold, b.val_auc_hard,
             count(*) FILTER (c.positive AND c.score >= b.threshold) AS n_tp,
             count(*) FILTER (NOT c.positive AND c.score >= b.threshold) AS n_fp,
             count(*) FILTER (NOT c.positive AND c.score < b.threshold) AS n_tn,
             count(*) FILTER (c.positive AND c.score < b.threshold) AS n_fn
      FROM b LEFT JOIN c ON c.model_id = b.model_id AND c.split = 'test' GROUP BY ALL)
SELECT model_id, threshold, val_auc_hard,
       CASE WHEN threshold IS NOT NULL THEN n_tp END AS n_tp, CASE WHEN threshold IS NOT NULL THEN n_fp END AS n_fp,
       CASE WHEN threshold IS NOT NULL THEN n_tn END AS n_tn, CASE WHEN threshold IS NOT NULL THEN n_fn END AS n_fn,
       CASE WHEN n_tp + n_fn > 0 AND n_tn + n_fp > 0 THEN (n_tp / (n_tp + n_fn) + n_tn / (n_tn + n_fp)) / 2 END AS test_auc_hard
FROM e
"""

PREDICT_CLASS_SQL = """
WITH d AS (SELECT score_id, any_value(model_id) AS model_id, any_value(score) AS score
           FROM scored_rows GROUP BY score_id)
SELECT d.score_id, d.model_id,
       CASE WHEN d.score IS NULL OR isnan(d.score) THEN NULL
            WHEN d.score > (CASE WHEN m.label_scheme = 'zero_one' THEN 0.5 ELSE 0.0 END) THEN 1.0
            ELSE 0.0 END AS prediction
FROM d LEFT JOIN models m ON d.model_id = m.model_id
"""


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.clean_scored_rows(read_table(spark, data_dir, "scored_rows"),
                                     read_table(spark, data_dir, "models"))


def roc_curve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(_clean(spark, data_dir), KEYS)


def roc_auc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_clean(spark, data_dir), KEYS)


def sign_accuracy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sign_accuracy(_clean(spark, data_dir), KEYS)


def hard_prediction_auc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hard_prediction_auc(_clean(spark, data_dir), KEYS)


def approx_roc_auc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_roc_auc(_clean(spark, data_dir), KEYS)


def approx_score_quantiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.percentile_rows(_clean(spark, data_dir), KEYS)


def evaluation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per (model, split) report and the per-model cleaning report; return the report."""
    scored = read_table(spark, data_dir, "scored_rows")
    models = read_table(spark, data_dir, "models")
    out_dir = new_work_dir(spark, "evaluation_report")
    report = metrics.evaluation_report(metrics.clean_scored_rows(scored, models), KEYS)
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    metrics.cleaning_report(scored, models).write.mode("overwrite").parquet(f"{out_dir}/cleaning")
    return spark.read.parquet(f"{out_dir}/report").select(
        "model_id", "split", "n_rows", "n_pos", "n_neg", "auc", "accuracy", "auc_hard")


def score_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every clean test row, by a monotone curve fitted on its model's validation rows.

    Writes the curve of each model; models whose validation rows lack a class
    have none, and their rows get null.
    """
    out_dir = new_work_dir(spark, "calibration")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    clean = _clean(spark, data_dir)
    bucketed = stored(calibration.bucket_scores(stored(calibration.score_counts(clean), "counts")), "buckets")
    curve = stored(calibration.calibration_curve(bucketed), "curve")
    return (clean.where(F.col("split") == "test")
            .join(calibration.score_probabilities(bucketed, curve), ["model_id", "score"], "left")
            .select("score_id", "model_id", "score", "probability"))


def decision_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold of each model that separates its validation rows best, and the errors it makes on test rows.

    Rows at or above the threshold count as positive.  Models whose
    validation rows lack a class get nulls.  Writes the thresholds.
    """
    path = f"{new_work_dir(spark, 'decision_threshold')}/thresholds"
    clean = _clean(spark, data_dir)
    best = metrics.best_thresholds(clean.where(F.col("split") == "val"), ["model_id"]).withColumnRenamed(
        "auc_hard", "val_auc_hard")
    best.write.parquet(path)
    best = spark.read.schema(best.schema).parquet(path)
    above, positive = F.col("score") >= F.col("cut"), F.col("positive")
    cells = {"n_tp": positive & above, "n_fp": ~positive & above, "n_tn": ~positive & ~above, "n_fn": positive & ~above}
    tested = clean.where(F.col("split") == "test").join(
        F.broadcast(best.select("model_id", F.col("threshold").alias("cut"))), "model_id").groupBy("model_id").agg(
        *[F.count_if(cell).alias(name) for name, cell in cells.items()])
    counts = [F.when(F.col("threshold").isNotNull(), F.coalesce(name, F.lit(0))).alias(name) for name in cells]
    rates = (F.col("n_tp") / F.nullif(F.col("n_tp") + F.col("n_fn"), F.lit(0))
             + F.col("n_tn") / F.nullif(F.col("n_tn") + F.col("n_fp"), F.lit(0))) / 2.0
    return best.join(tested, "model_id", "left").select("model_id", "threshold", "val_auc_hard", *counts).withColumn(
        "test_auc_hard", rates)
