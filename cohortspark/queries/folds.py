"""Compute metrics and summaries from logged cross-validation scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.functions.metrics import CONFUSION_CELLS, METRICS
from cohortspark.models.presets import MAX_SPECS
from cohortspark.operators import summaries
from cohortspark.operators.metrics import compute_classification_metrics
from cohortspark.operators.thresholds import select_threshold_metrics
from cohortspark.plans import logged
from cohortspark.plans.logged import FOLD_KEYS, MODEL_KEYS
from cohortspark.queries.evaluation import (
    METRIC_BLOCK_SQL,
    TUNE_THRESHOLD_F1_SQL,
    best_f1_sql,
    metric_block_sql,
    valid_scores_sql,
)
from cohortspark.runtime import collect_bounded, new_work_folder
from cohortspark.sources.outputs import Output
from cohortspark.sources.tables import read_table

_MODEL = ", ".join(MODEL_KEYS)
_FOLD = ", ".join(FOLD_KEYS)
_TEST_SCORES = valid_scores_sql("fold_scores", "test")
_TUNED_THRESHOLDS = f"(SELECT {_FOLD}, threshold, f1 AS inner_f1 FROM ({best_f1_sql(valid_scores_sql('fold_scores', 'inner'), _FOLD)}))"
_FOLD_METRICS = metric_block_sql(
    f"{_TEST_SCORES} LEFT JOIN {_TUNED_THRESHOLDS} USING ({_FOLD})",
    _FOLD,
    "coalesce(score >= threshold, score > 0.5)",
)


def _read_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fold_scores")


def cv_fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five classification metrics at the default threshold for each logged fold."""
    return compute_classification_metrics(
        logged.filter_valid_scores(_read_fold_scores(spark, folder), "test"), FOLD_KEYS
    )


CV_FOLD_METRICS_SQL = metric_block_sql(_TEST_SCORES, _FOLD)


def cv_tuned_fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Tune each logged fold's threshold on its inner split and evaluate it on its test split."""
    tuned_metrics_df = select_threshold_metrics(
        logged.evaluate_folds(_read_fold_scores(spark, folder)), FOLD_KEYS, col("tuned")
    )
    return tuned_metrics_df.withColumnRenamed("tuning_f1", "inner_f1").drop("roc_auc")


_AT_TUNED_THRESHOLD = metric_block_sql(
    f"{_TEST_SCORES} JOIN {_TUNED_THRESHOLDS} USING ({_FOLD})",
    f"{_FOLD}, threshold, inner_f1",
    "score >= threshold",
)

CV_TUNED_FOLD_METRICS_SQL = f"SELECT * EXCLUDE (roc_auc) FROM ({_AT_TUNED_THRESHOLD})"


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each model's fold metrics with the mean, standard deviation and 95% confidence interval."""
    return summaries.cv_summary(
        logged.fold_metrics(_read_fold_scores(spark, folder)), MODEL_KEYS
    )


CV_SUMMARY_SQL = f"""
SELECT {_MODEL}, metric, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    mean - 1.96 * std / sqrt(n) AS ci_low, mean + 1.96 * std / sqrt(n) AS ci_high
FROM (SELECT {_MODEL}, unnest({list(METRICS)}) AS metric, unnest([{", ".join(METRICS)}]) AS value
      FROM ({_FOLD_METRICS}))
WHERE value IS NOT NULL GROUP BY {_MODEL}, metric"""


def cv_interval_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return recall, F1 and ROC AUC with error bar widths and model ranks for a forest plot."""
    specs = collect_bounded(
        read_table(spark, folder, "model_specs"), MAX_SPECS, "model configurations"
    )
    model_ranks = {spec["model"]: spec["model_rank"] for spec in specs}
    return summaries.interval_table(
        logged.fold_metrics(_read_fold_scores(spark, folder)), MODEL_KEYS, model_ranks
    )


CV_INTERVAL_TABLE_SQL = f"""
SELECT {_MODEL}, metric, model_rank, mean, mean - ci_low AS err_low, ci_high - mean AS err_high
FROM ({CV_SUMMARY_SQL}) LEFT JOIN model_specs USING (model) WHERE metric IN {summaries.INTERVAL_METRICS}"""


def cv_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per study and model, with each metric's mean and standard deviation formatted as a string."""
    return summaries.leaderboard(
        logged.fold_metrics(_read_fold_scores(spark, folder)), MODEL_KEYS
    )


def results_json_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write one nested JSON results document per study, then read the metrics back in long format."""
    output = Output(spark, new_work_folder(spark, "study-results"))
    logged.write_study_documents(
        read_table(spark, folder, "holdout_scores"),
        _read_fold_scores(spark, folder),
        output,
    )
    return logged.read_study_metrics(output)


_ITEMS = ["n", *CONFUSION_CELLS, *METRICS]
_STATISTICS = ["mean", "std", "ci_low", "ci_high", "n"]

RESULTS_JSON_SINK_SQL = f"""
FROM (
    SELECT {_MODEL}, split AS section, unnest({_ITEMS}) AS item, unnest([{", ".join(_ITEMS)}]) AS value
    FROM ({METRIC_BLOCK_SQL}) WHERE split IN ('val', 'test')
    UNION ALL SELECT {_MODEL}, 'tuned', unnest(['best_threshold', 'best_f1_on_val']), unnest([threshold, f1])
    FROM ({TUNE_THRESHOLD_F1_SQL})
    UNION ALL SELECT {_MODEL}, 'cv_' || unnest({_STATISTICS}), metric, unnest([{", ".join(_STATISTICS)}])
    FROM ({CV_SUMMARY_SQL}))
WHERE value IS NOT NULL"""
