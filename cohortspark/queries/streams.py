"""Streaming queries that process all available input and return their sink tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.domain import MARKERS
from cohortspark.queries.evaluation import LOG_LOSS_SQL, METRIC_BLOCK_SQL
from cohortspark.queries.ingest import WIDE_TABLE_SQL
from cohortspark.queries.scoring import PREDICT_PROBA_SQL
from cohortspark.runtime import new_work_folder
from cohortspark.sources.shards import stream_release
from cohortspark.sources.tables import read_table, stream_table
from cohortspark.streaming import jobs
from cohortspark.streaming.sinks import Sinks


def _create_sinks(spark: SparkSession) -> Sinks:
    return Sinks(new_work_folder(spark, "stream"))


def stream_build_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the wide table from shard lines, which may arrive out of order."""
    return jobs.maintain_cohort(
        stream_release(spark, folder), _create_sinks(spark)
    ).result()


STREAM_BUILD_COHORT_SQL = WIDE_TABLE_SQL


def stream_score_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming cases with the saved models, processing each submission exactly once."""
    intake_stream = stream_table(spark, folder, "intake_cases")
    models_df = read_table(spark, folder, "saved_models")
    return jobs.score_intake(intake_stream, models_df, _create_sinks(spark)).result()


STREAM_SCORE_INTAKE_SQL = PREDICT_PROBA_SQL


def stream_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each model's confusion matrix, metrics and log loss as its scores are logged."""
    return jobs.maintain_metrics(
        stream_table(spark, folder, "holdout_scores"), _create_sinks(spark)
    ).result()


STREAM_HOLDOUT_METRICS_SQL = f"""
SELECT * EXCLUDE (roc_auc, balanced_log_loss)
FROM ({METRIC_BLOCK_SQL}) JOIN ({LOG_LOSS_SQL}) USING (study_id, model, split, n)"""


def stream_intake_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Track null counts per marker for incoming cases, grouped by sample date."""
    return jobs.track_missingness(
        stream_table(spark, folder, "intake_cases"), _create_sinks(spark)
    ).result()


STREAM_INTAKE_MISSINGNESS_SQL = " UNION ALL ".join(
    f"""SELECT make_timestamp(epoch_us(sampled_at))::DATE AS sampled_on, '{name}' AS column_name,
        count(DISTINCT intake_id) AS n_cases, count(DISTINCT intake_id) FILTER ({name} IS NULL) AS n_null
    FROM intake_cases GROUP BY sampled_on"""
    for name in MARKERS
)
