"""Compute metrics, curves and thresholds from logged holdout scores.

Only rows with a label of 0 or 1 and a score in [0, 1] are used. Rows are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.functions.metrics import (
    METRICS,
    confusion_ratios,
    has_valid_label_and_score,
)
from cohortspark.operators import curves, metrics, thresholds
from cohortspark.plans.logged import (
    MODEL_KEYS,
    MODEL_SPLIT_KEYS,
    compare_models,
    evaluate_holdouts,
    filter_valid_scores,
)
from cohortspark.runtime import new_work_folder
from cohortspark.sources.quarantine import set_aside
from cohortspark.sources.tables import read_table

_MODEL = ", ".join(MODEL_KEYS)
_MODEL_SPLIT = ", ".join(MODEL_SPLIT_KEYS)


def _read_valid_scores(spark: SparkSession, folder: str, *splits: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, folder, "holdout_scores"), *splits)


def valid_scores_sql(table: str, split: str | None = None) -> str:
    """Build SQL that selects rows with a valid label and score, optionally restricted to `split`."""
    split_filter = f"AND split = '{split}'" if split else ""
    return f"(FROM {table} WHERE label IN (0, 1) AND NOT isnan(score) AND score BETWEEN 0 AND 1 {split_filter})"


def metric_block_sql(
    scores: str, group_by: str, prediction: str = "score > 0.5"
) -> str:
    """Build SQL for per-group classification metrics, computing ROC AUC from the mid-ranks of positive cases."""
    return f"""
    SELECT {group_by}, count(*) AS n,
        count(*) FILTER (label = 0 AND NOT ({prediction})) AS tn, count(*) FILTER (label = 0 AND {prediction}) AS fp,
        count(*) FILTER (label = 1 AND NOT ({prediction})) AS fn, count(*) FILTER (label = 1 AND {prediction}) AS tp,
        (tp + tn) / n AS accuracy, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
        (sum(mid_rank * label) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank FROM {scores})
    GROUP BY {group_by}"""


def curve_sql(scores: str, group_by: str) -> str:
    """Build SQL for per-group counts and metrics, using each distinct score as a threshold."""
    return f"""
    SELECT DISTINCT {group_by}, score AS threshold, (sum(label) OVER higher)::BIGINT AS tp,
        (sum(1 - label) OVER higher)::BIGINT AS fp, sum(label) OVER (PARTITION BY {group_by}) AS positives,
        tp / (tp + fp) AS precision, tp / greatest(positives, 1) AS recall, 2 * tp / (tp + fp + positives) AS f1
    FROM {scores} WINDOW higher AS (PARTITION BY {group_by} ORDER BY score DESC)"""


def best_f1_sql(scores: str, group_by: str) -> str:
    """Build SQL that selects the threshold maximising F1 in each group."""
    return f"""
    SELECT {group_by}, threshold, f1, precision, recall FROM ({curve_sql(scores, group_by)})
    QUALIFY row_number() OVER (PARTITION BY {group_by} ORDER BY f1 DESC, threshold) = 1"""


_USABLE, _VAL, _TEST = (
    valid_scores_sql("holdout_scores", split) for split in (None, "val", "test")
)


def metric_block(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all classification metrics per study, model and split, and quarantine invalid rows."""
    scores = read_table(spark, folder, "holdout_scores")
    set_aside(
        scores.filter(~has_valid_label_and_score()),
        new_work_folder(spark, "metrics"),
        "unusable_scores",
    )
    return metrics.compute_classification_metrics(
        filter_valid_scores(scores), MODEL_SPLIT_KEYS
    )


METRIC_BLOCK_SQL = metric_block_sql(_USABLE, _MODEL_SPLIT)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix per study, model and split."""
    return metrics.confusion_matrix(_read_valid_scores(spark, folder), MODEL_SPLIT_KEYS)


CONFUSION_MATRIX_SQL = (
    f"SELECT {_MODEL_SPLIT}, n, tn, fp, fn, tp FROM ({METRIC_BLOCK_SQL})"
)


def _compute_ratio_metric(
    spark: SparkSession, folder: str, metric_name: str
) -> DataFrame:
    return confusion_matrix(spark, folder).select(
        *MODEL_SPLIT_KEYS, confusion_ratios()[metric_name].alias(metric_name)
    )


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy per study, model and split, without ranking the scores."""
    return _compute_ratio_metric(spark, folder, "accuracy")


def precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision for the positive class (death), or 0 if there are no positive predictions."""
    return _compute_ratio_metric(spark, folder, "precision")


def recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recall for the positive class (death), or 0 if there are no positive labels."""
    return _compute_ratio_metric(spark, folder, "recall")


def f1(spark: SparkSession, folder: str) -> DataFrame:
    """Compute F1, the harmonic mean of precision and recall, or 0 if undefined."""
    return _compute_ratio_metric(spark, folder, "f1")


ACCURACY_SQL = f"SELECT {_MODEL_SPLIT}, accuracy FROM ({METRIC_BLOCK_SQL})"
PRECISION_SQL = f"SELECT {_MODEL_SPLIT}, precision FROM ({METRIC_BLOCK_SQL})"
RECALL_SQL = f"SELECT {_MODEL_SPLIT}, recall FROM ({METRIC_BLOCK_SQL})"
F1_SQL = f"SELECT {_MODEL_SPLIT}, f1 FROM ({METRIC_BLOCK_SQL})"


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with macro and weighted averages."""
    return metrics.classification_report(
        confusion_matrix(spark, folder), MODEL_SPLIT_KEYS
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS (
    SELECT {_MODEL_SPLIT}, class::VARCHAR AS entry,
        coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS precision,
        coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support, avg((label = prediction)::INT) AS accuracy
    FROM (SELECT *, (score > 0.5)::INT AS prediction, unnest([0, 1]) AS class FROM {_USABLE})
    GROUP BY {_MODEL_SPLIT}, class HAVING bool_or(class IN (label, prediction)))
FROM classes
UNION ALL SELECT {_MODEL_SPLIT}, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY {_MODEL_SPLIT}
UNION ALL SELECT {_MODEL_SPLIT}, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy) FROM classes GROUP BY {_MODEL_SPLIT}"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC per study, model and split, regardless of group size."""
    return metrics.roc_auc(_read_valid_scores(spark, folder), MODEL_SPLIT_KEYS)


ROC_AUC_SQL = f"SELECT {_MODEL_SPLIT}, tp + fn AS positives, tn + fp AS negatives, roc_auc FROM ({METRIC_BLOCK_SQL})"


def binned_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ROC AUC from 200 fixed thresholds in a single scan, and report an error bound."""
    return metrics.binned_auc(_read_valid_scores(spark, folder), MODEL_SPLIT_KEYS)


_BINNED_SCORES = (
    f"(SELECT * REPLACE (greatest(ceil(199 * score), 1) AS score) FROM {_USABLE})"
)

BINNED_AUC_SQL = f"""
SELECT {_MODEL_SPLIT}, n, roc_auc AS binned_auc, tied / 2 / nullif((tp + fn) * (tn + fp), 0) AS max_error
FROM ({metric_block_sql(_BINNED_SCORES, _MODEL_SPLIT)})
JOIN (SELECT DISTINCT {_MODEL_SPLIT}, sum(sum(label) * sum(1 - label)) OVER (PARTITION BY {_MODEL_SPLIT}) AS tied
      FROM {_BINNED_SCORES} GROUP BY {_MODEL_SPLIT}, score) USING ({_MODEL_SPLIT})"""


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unweighted and class-balanced log loss per study, model and split."""
    return metrics.log_loss(_read_valid_scores(spark, folder), MODEL_SPLIT_KEYS)


LOG_LOSS_SQL = f"""
SELECT {_MODEL_SPLIT}, count(*) AS n, avg(loss) AS log_loss, weighted_avg(loss, weight) AS balanced_log_loss
FROM (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p, -ln(CASE WHEN label = 1 THEN p ELSE 1 - p END) AS loss,
          1 / count(*) OVER (PARTITION BY {_MODEL_SPLIT}, label) AS weight
      FROM {_USABLE})
GROUP BY ALL"""


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's exact precision-recall curve on its validation split."""
    return curves.pr_curve(_read_valid_scores(spark, folder, "val"), MODEL_KEYS)


PR_CURVE_SQL = f"""
SELECT {_MODEL}, threshold, tp, fp, precision, recall FROM ({curve_sql(_VAL, _MODEL)})
UNION ALL SELECT DISTINCT {_MODEL}, NULL, 0, 0, 1, 0 FROM {_VAL}"""


def pr_curve_thinned(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each precision-recall curve to at most 200 evenly spaced, exact points for plotting."""
    return curves.downsample_pr_curve(
        _read_valid_scores(spark, folder, "val"), MODEL_KEYS
    )


def tune_threshold_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold that maximises F1 on each model's validation split."""
    tuned_df = thresholds.tune_threshold(
        _read_valid_scores(spark, folder, "val"), MODEL_KEYS, "f1"
    )
    return tuned_df.selectExpr(
        *MODEL_KEYS, "threshold", "objective AS f1", "precision", "recall"
    )


TUNE_THRESHOLD_F1_SQL = best_f1_sql(_VAL, _MODEL)


def tune_threshold_youden(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold that maximises the sum of recall and precision on each model's validation split."""
    tuned_df = thresholds.tune_threshold(
        _read_valid_scores(spark, folder, "val"), MODEL_KEYS, "youden"
    )
    return tuned_df.select(*MODEL_KEYS, "threshold", "objective", "precision", "recall")


TUNE_THRESHOLD_YOUDEN_SQL = f"""
SELECT {_MODEL}, threshold, recall + precision - 1 AS objective, precision, recall FROM ({curve_sql(_VAL, _MODEL)})
QUALIFY row_number() OVER (PARTITION BY {_MODEL} ORDER BY tp * (tp + fp + positives) / (tp + fp) DESC, threshold) = 1"""


def tune_threshold_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find a threshold whose validation F1 is within 0.01 of the maximum, without shuffling every distinct score."""
    return thresholds.tune_threshold_approx(
        _read_valid_scores(spark, folder, "val"), MODEL_KEYS
    )


def nearest_operating_point(spark: SparkSession, folder: str) -> DataFrame:
    """Find the points nearest the default and tuned thresholds on each model's validation precision-recall curve."""
    return thresholds.operating_points(
        _read_valid_scores(spark, folder, "val"), MODEL_KEYS
    )


NEAREST_OPERATING_POINT_SQL = f"""
SELECT {_MODEL}, point, requested, threshold, precision, recall
FROM (SELECT {_MODEL}, unnest(['default', 'tuned']) AS point, unnest([0.5, threshold]) AS requested
      FROM ({TUNE_THRESHOLD_F1_SQL}))
JOIN ({curve_sql(_VAL, _MODEL)}) USING ({_MODEL})
QUALIFY row_number() OVER (PARTITION BY {_MODEL}, point ORDER BY abs(threshold - requested), threshold) = 1"""


def apply_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each test case using the threshold tuned on the validation split of the same study and model."""
    test_scores = _read_valid_scores(spark, folder, "test").select(
        *MODEL_KEYS, "case_id", "label", "score"
    )
    return thresholds.apply_tuned_threshold(
        _read_valid_scores(spark, folder, "val"), test_scores, MODEL_KEYS
    )


APPLY_THRESHOLD_SQL = f"""
SELECT {_MODEL}, case_id, label, score, threshold, (score >= threshold)::INT AS prediction
FROM {_TEST} LEFT JOIN ({TUNE_THRESHOLD_F1_SQL}) USING ({_MODEL})"""


def tuned_holdout_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Tune each model's threshold on its validation split and evaluate it on its test split."""
    evaluated_df = evaluate_holdouts(read_table(spark, folder, "holdout_scores"))
    return thresholds.select_threshold_metrics(
        evaluated_df, MODEL_KEYS, col("tuned")
    ).withColumnRenamed("tuning_f1", "val_f1")


TUNED_HOLDOUT_EVAL_SQL = metric_block_sql(
    f"{_TEST} JOIN (SELECT {_MODEL}, threshold, f1 AS val_f1 FROM ({TUNE_THRESHOLD_F1_SQL})) USING ({_MODEL})",
    f"{_MODEL}, threshold, val_f1",
    "score >= threshold",
)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each study's test metrics for the baseline and its four variants, with one column per model."""
    return compare_models(read_table(spark, folder, "holdout_scores"))


MODEL_COMPARISON_SQL = f"""
WITH untuned AS (
    SELECT {_MODEL}, unnest({list(METRICS)}) AS metric, unnest([{", ".join(METRICS)}]) AS plain
    FROM ({METRIC_BLOCK_SQL}) WHERE split = 'test'),
tuned AS (
    SELECT {_MODEL}, unnest({list(METRICS)}) AS metric, unnest([{", ".join(METRICS)}]) AS best
    FROM ({TUNED_HOLDOUT_EVAL_SQL}))
SELECT study_id, metric, max(plain) FILTER (model = 'baseline') AS baseline,
    max(plain) FILTER (model = 'imp1_l2') AS imp1_l2, max(best) FILTER (model = 'imp1_l2') AS imp3_thr_tuned_l2,
    max(plain) FILTER (model = 'imp2_cw') AS imp2_cw, max(best) FILTER (model = 'imp2_cw') AS imp4_full_stack
FROM untuned LEFT JOIN tuned USING ({_MODEL}, metric) GROUP BY ALL"""
