"""Dense matrix datasets: row validation, label encodings, folds and profiles.

Matrix rows come with a block (``tr`` train pool, ``tst`` test rows) and fold
masks that say, per fold, whether a train-pool row trains or validates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelframe.config import new_work_dir
from kernelframe.functions.columns import SIGNED, ZERO_ONE, all_finite
from kernelframe.sources.tables import read_table, write_partitioned


def _width(col: str = "features") -> Column:
    return F.when(F.col(col).isNotNull(), F.size(col))


def validate_matrix_rows(rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Check each matrix row; valid rows get y in -1/+1, invalid ones a reason.

    Returns row_id, dataset_id, block, y, reason plus the original label and
    features, so later steps need not read the rows again.
    """
    ds = datasets.select("dataset_id", "label_scheme", "n_features")
    label = F.col("label")
    in_scheme = (F.when(F.col("label_scheme") == SIGNED, label.isin(-1.0, 1.0))
                 .when(F.col("label_scheme") == ZERO_ONE, label.isin(0.0, 1.0))
                 .otherwise(F.lit(False)))
    reason = (F.when(label.isNull(), F.lit("null_label"))
              .when(~in_scheme, F.lit("bad_label"))
              .when(F.col("features").isNull(), F.lit("null_features"))
              .when(F.col("n_features").isNull() | (_width() != F.col("n_features")), F.lit("wrong_width"))
              .when(~all_finite(F.col("features")), F.lit("non_finite")))
    y = F.when(F.col("label_scheme") == ZERO_ONE, F.when(label == 1.0, 1.0).otherwise(-1.0)).otherwise(label)
    return (rows.join(ds, "dataset_id", "left")
            .withColumn("reason", reason)
            .withColumn("y", F.when(F.col("reason").isNull(), y))
            .select("row_id", "dataset_id", "block", "y", "reason", "label", "features"))


def valid_matrix_examples(rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Valid rows as examples: example_id, split ('train' for tr, 'test' for tst), label, x."""
    v = validate_matrix_rows(rows, datasets).where(F.col("reason").isNull())
    return v.select("dataset_id", F.col("row_id").alias("example_id"),
                    F.when(F.col("block") == "tr", "train").otherwise("test").alias("split"),
                    F.col("y").alias("label"), "features")


def dataset_profile(rows: DataFrame) -> DataFrame:
    """Row counts, widths, null and non-finite rows and labels per dataset and block."""
    feats = F.col("features")
    return (rows.groupBy("dataset_id", "block")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("label").isNull()).alias("n_null_label"),
                 F.count_if(feats.isNull()).alias("n_null_features"),
                 F.min(_width()).cast("int").alias("min_width"),
                 F.max(_width()).cast("int").alias("max_width"),
                 F.count_if(feats.isNotNull() & ~all_finite(feats)).alias("n_non_finite"),
                 F.array_sort(F.collect_set("label")).alias("label_values")))


def train_label_decisions(rows: DataFrame) -> DataFrame:
    """Per dataset, the distinct non-null train labels and what they imply.

    ``encoding`` is 'zero_one' (all in {0,1}, 0 present), 'signed' (all in
    {-1,1}) or 'rejected' (mixed, other values, or no train label).
    """
    labels = (rows.where((F.col("block") == "tr") & F.col("label").isNotNull())
              .groupBy("dataset_id").agg(F.array_sort(F.collect_set("label")).alias("train_labels")))
    vals = F.col("train_labels")
    encoding = (F.when(F.forall(vals, lambda v: v.isin(0.0, 1.0)) & F.array_contains(vals, 0.0),
                       F.lit("zero_one"))
                .when(F.forall(vals, lambda v: v.isin(-1.0, 1.0)), F.lit("signed"))
                .otherwise(F.lit("rejected")))
    all_sets = rows.select("dataset_id").distinct()
    return (all_sets.join(labels, "dataset_id", "left")
            .withColumn("encoding", F.when(vals.isNull() | (F.size(vals) == 0), F.lit("rejected"))
                        .otherwise(encoding)))


def rejected_label_datasets(rows: DataFrame) -> DataFrame:
    """Datasets whose train labels are neither a 0/1 nor a -1/+1 encoding."""
    return train_label_decisions(rows).where(F.col("encoding") == "rejected")


def labels_to_signed(rows: DataFrame) -> DataFrame:
    """Map 0/1 labels to -1/+1 for datasets whose train labels contain 0."""
    dec = train_label_decisions(rows).where(F.col("encoding") != "rejected").select("dataset_id", "encoding")
    label = F.col("label")
    return (rows.join(dec, "dataset_id")
            .select("row_id", "dataset_id",
                    F.when(F.col("encoding") == "zero_one", 2 * label - 1).otherwise(label).alias("label")))


def labels_to_binary(rows: DataFrame) -> DataFrame:
    """Map -1/+1 labels to 0/1 for datasets whose train labels contain -1."""
    dec = (train_label_decisions(rows).where(F.col("encoding") != "rejected")
           .select("dataset_id", F.array_contains("train_labels", -1.0).alias("has_minus_one")))
    # Train labels of exactly {1} are already a valid 0/1 encoding and stay as they are.
    label = F.col("label")
    return (rows.join(dec, "dataset_id")
            .select("row_id", "dataset_id",
                    F.when(F.col("has_minus_one"), (label + 1) / 2).otherwise(label).alias("label")))


def intercept_features(rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Valid rows as [1, x_1, ..., x_d] with -1/+1 labels."""
    v = validate_matrix_rows(rows, datasets).where(F.col("reason").isNull())
    return v.select("row_id", "dataset_id", F.col("y").alias("label"),
                    F.concat(F.array(F.lit(1.0)), F.col("features")).alias("features"))


def _distinct_masks(masks: DataFrame) -> DataFrame:
    return masks.dropDuplicates(["row_id", "fold"])


def fold_split(masks: DataFrame, rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Fold memberships: tr rows by mask as 'train' or 'val'; tst rows 'test' in every fold."""
    ds = datasets.where(F.col("n_folds").isNotNull()).select("dataset_id", "n_folds")
    tr = rows.where(F.col("block") == "tr").select("row_id", "dataset_id")
    tst = rows.where(F.col("block") == "tst").select("row_id", "dataset_id")
    flags = _distinct_masks(masks)
    side = (F.when((F.col("in_train") == 1) & (F.col("in_val") == 0), F.lit("train"))
            .when((F.col("in_val") == 1) & (F.col("in_train") == 0), F.lit("val")))
    pool = (flags.join(tr, "row_id").join(ds, "dataset_id")
            .where((F.col("fold") >= 0) & (F.col("fold") < F.col("n_folds")))
            .withColumn("split", side).where(F.col("split").isNotNull())
            .select("dataset_id", "fold", "row_id", "split"))
    test = (tst.join(ds, "dataset_id")
            .select("dataset_id", F.explode(F.sequence(F.lit(0), F.col("n_folds") - 1)).alias("fold"),
                    "row_id", F.lit("test").alias("split")))
    return pool.unionByName(test)


def mask_problems(masks: DataFrame, rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset and fold: tr rows whose mask entry is conflicting (both or neither) or missing."""
    ds = datasets.where(F.col("n_folds").isNotNull()).select("dataset_id", "n_folds")
    tr = rows.where(F.col("block") == "tr").select("row_id", "dataset_id")
    n_tr = tr.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_tr"))
    entries = (_distinct_masks(masks).join(tr, "row_id").join(ds, "dataset_id")
               .where((F.col("fold") >= 0) & (F.col("fold") < F.col("n_folds")))
               .groupBy("dataset_id", "fold")
               .agg(F.count(F.lit(1)).alias("n_entries"),
                    F.count_if(F.col("in_train") == F.col("in_val")).alias("n_conflicting")))
    folds = ds.select("dataset_id", F.explode(F.sequence(F.lit(0), F.col("n_folds") - 1)).alias("fold"))
    return (folds.join(n_tr, "dataset_id", "left").join(entries, ["dataset_id", "fold"], "left")
            .select("dataset_id", "fold",
                    F.coalesce("n_conflicting", F.lit(0)).alias("n_conflicting"),
                    (F.coalesce("n_tr", F.lit(0)) - F.coalesce("n_entries", F.lit(0))).alias("n_missing")))


def fold_examples(masks: DataFrame, rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Valid rows in each fold membership: dataset_id, fold, row_id, split, label y, features x."""
    valid = (validate_matrix_rows(rows, datasets).where(F.col("reason").isNull())
             .select("row_id", F.col("y").alias("label"), "features"))
    return (fold_split(masks, rows, datasets).join(valid, "row_id")
            .select("dataset_id", "fold", "row_id", "split", "label", "features"))


def run_matrix_fold_ingest(masks: DataFrame, rows: DataFrame, datasets: DataFrame, out_dir: str) -> DataFrame:
    """Write per-fold tables, the quarantine of invalid rows and the mask report."""
    checked = validate_matrix_rows(rows, datasets)
    (checked.where(F.col("reason").isNotNull()).select("row_id", "dataset_id", "block", "reason")
     .write.mode("overwrite").partitionBy("dataset_id").parquet(f"{out_dir}/quarantine"))
    mask_problems(masks, rows, datasets).write.mode("overwrite").parquet(f"{out_dir}/mask_report")
    return write_partitioned(fold_examples(masks, rows, datasets), f"{out_dir}/folds", "dataset_id", "fold")


# Jobs over a data folder --------------------------------------------------------------


def _rows(spark, data_dir):
    return read_table(spark, data_dir, "matrix_rows")


def validate_matrix_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's label and reason; rows with a reason are also written to a quarantine table."""
    checked = validate_matrix_rows(_rows(spark, data_dir), read_table(spark, data_dir, "datasets"))
    write_partitioned(checked.where(F.col("reason").isNotNull()),
                      f"{new_work_dir(spark, 'matrix_rows')}/quarantine", "dataset_id")
    return checked.select("row_id", "dataset_id", "block", "y", "reason")


def dataset_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset_profile(_rows(spark, data_dir))


def _report_rejected(rows: DataFrame, name: str) -> None:
    """Write the datasets whose labels fit no encoding, with the labels seen, next to the run's result."""
    rejected_label_datasets(rows).write.parquet(f"{new_work_dir(rows.sparkSession, name)}/rejected_datasets")


def labels_to_signed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    _report_rejected(_rows(spark, data_dir), "labels_to_signed")
    return labels_to_signed(_rows(spark, data_dir))


def labels_to_binary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    _report_rejected(_rows(spark, data_dir), "labels_to_binary")
    return labels_to_binary(_rows(spark, data_dir))


def intercept_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return intercept_features(_rows(spark, data_dir), read_table(spark, data_dir, "datasets"))


def fold_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_split(read_table(spark, data_dir, "fold_masks"), _rows(spark, data_dir),
                      read_table(spark, data_dir, "datasets"))


def matrix_fold_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_work_dir(spark, "matrix_folds")
    return run_matrix_fold_ingest(read_table(spark, data_dir, "fold_masks"), _rows(spark, data_dir),
                                  read_table(spark, data_dir, "datasets"), out_dir)


# Plain SQL statements of the same results over the raw tables (views named
# after the tables); the tests compare the jobs above with them.

VALIDATE_MATRIX_ROWS_SQL = """
SELECT r.row_id, r.dataset_id, r.block,
       CASE WHEN v.reason IS NULL THEN
            CASE WHEN d.label_scheme = 'zero_one' THEN (CASE WHEN r.label = 1 THEN 1.0 ELSE -1.0 END)
                 ELSE r.label END END AS y,
       v.reason
FROM matrix_rows r LEFT JOIN datasets d ON r.dataset_id = d.dataset_id,
LATERAL (SELECT CASE
    WHEN r.label IS NULL THEN 'null_label'
    WHEN NOT coalesce((d.label_scheme = 'signed' AND r.label IN (-1, 1))
                      OR (d.label_scheme = 'zero_one' AND r.label IN (0, 1)), false) THEN 'bad_label'
    WHEN r.features IS NULL THEN 'null_features'
    WHEN d.n_features IS NULL OR len(r.features) <> d.n_features THEN 'wrong_width'
    WHEN len(list_filter(r.features, lambda v: isnan(v) OR isinf(v))) > 0 THEN 'non_finite'
    END AS reason) v
"""

DATASET_PROFILE_SQL = """
SELECT dataset_id, block, count(*) AS n_rows,
       count(*) FILTER (WHERE label IS NULL) AS n_null_label,
       count(*) FILTER (WHERE features IS NULL) AS n_null_features,
       CAST(min(len(features)) AS INTEGER) AS min_width,
       CAST(max(len(features)) AS INTEGER) AS max_width,
       count(*) FILTER (WHERE features IS NOT NULL
                        AND len(list_filter(features, lambda v: isnan(v) OR isinf(v))) > 0) AS n_non_finite,
       coalesce(list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))), []::DOUBLE[])
         AS label_values
FROM matrix_rows GROUP BY dataset_id, block
"""

FOLD_SPLIT_SQL = """
WITH m AS (SELECT DISTINCT row_id, fold, in_train, in_val FROM fold_masks),
d AS (SELECT dataset_id, n_folds FROM datasets WHERE n_folds IS NOT NULL),
pool AS (SELECT r.dataset_id, m.fold, m.row_id,
                CASE WHEN m.in_train = 1 AND m.in_val = 0 THEN 'train'
                     WHEN m.in_val = 1 AND m.in_train = 0 THEN 'val' END AS split
         FROM m JOIN matrix_rows r ON m.row_id = r.row_id AND r.block = 'tr'
         JOIN d ON r.dataset_id = d.dataset_id
         WHERE m.fold >= 0 AND m.fold < d.n_folds),
test AS (SELECT r.dataset_id, CAST(f.fold AS INTEGER) AS fold, r.row_id, 'test' AS split
         FROM matrix_rows r JOIN d ON r.dataset_id = d.dataset_id,
              range(d.n_folds) f(fold)
         WHERE r.block = 'tst')
SELECT dataset_id, fold, row_id, split FROM pool WHERE split IS NOT NULL
UNION ALL SELECT dataset_id, fold, row_id, split FROM test
"""

LABELS_TO_SIGNED_SQL = """
WITH t AS (SELECT dataset_id, list_sort(list_distinct(list(label))) AS v
           FROM matrix_rows WHERE block = 'tr' AND label IS NOT NULL GROUP BY dataset_id),
e AS (SELECT dataset_id,
             CASE WHEN list_bool_and(list_transform(v, lambda x: x IN (0, 1))) AND list_contains(v, 0) THEN 'zero_one'
                  WHEN list_bool_and(list_transform(v, lambda x: x IN (-1, 1))) THEN 'signed' END AS enc
      FROM t)
SELECT r.row_id, r.dataset_id, CASE WHEN e.enc = 'zero_one' THEN 2 * r.label - 1 ELSE r.label END AS label
FROM matrix_rows r JOIN e ON r.dataset_id = e.dataset_id WHERE e.enc IS NOT NULL
"""

LABELS_TO_BINARY_SQL = """
WITH t AS (SELECT dataset_id, list_sort(list_distinct(list(label))) AS v
           FROM matrix_rows WHERE block = 'tr' AND label IS NOT NULL GROUP BY dataset_id),
e AS (SELECT dataset_id,
             CASE WHEN list_bool_and(list_transform(v, lambda x: x IN (0, 1))) AND list_contains(v, 0) THEN 'keep'
                  WHEN list_bool_and(list_transform(v, lambda x: x IN (-1, 1))) AND list_contains(v, -1) THEN 'map'
                  WHEN list_bool_and(list_transform(v, lambda x: x IN (-1, 1))) THEN 'keep' END AS act
      FROM t)
SELECT r.row_id, r.dataset_id, CASE WHEN e.act = 'map' THEN (r.label + 1) / 2 ELSE r.label END AS label
FROM matrix_rows r JOIN e ON r.dataset_id = e.dataset_id WHERE e.act IS NOT NULL
"""
