"""Structured Streaming jobs. Each matches its batch counterpart regardless of micro-batching or row order.

Laboratory results and logged scores arrive days or weeks late and must still be included, so no job uses a watermark.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr
from pyspark.sql.streaming import StreamingQuery

from cohortspark.domain import KEY_COLUMN, MARKERS
from cohortspark.functions.metrics import (
    CONFUSION_CELLS,
    RATIOS,
    predict_above,
    binary_cross_entropy,
    class_counts,
    confusion_counts,
    confusion_ratios,
)
from cohortspark.operators.profile import null_counts
from cohortspark.plans.build import MISSING_KEYS, merge_release
from cohortspark.plans.intake import score_submissions, deduplicate_submissions
from cohortspark.plans.logged import MODEL_SPLIT_KEYS, filter_valid_scores
from cohortspark.sources.shards import Release
from cohortspark.streaming.sinks import Sinks


@dataclass(frozen=True)
class RunningJob:
    """Handle to a job's streaming queries. Call `read` at any time to load its output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for all queries to terminate and return the output table. If one query fails, stop the others."""
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. Restarting the job with the same output folder resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


def maintain_cohort(release: Release, sinks: Sinks) -> RunningJob:
    """Upsert a stream of shard rows into `live_cohort`. Earlier lines take precedence even if they arrive late."""
    merge_query, table = sinks.upsert(
        merge_release(release), "live_cohort", [KEY_COLUMN]
    )
    quarantine_query = sinks.append(
        release.keyless_lines(), f"quarantine/live_{MISSING_KEYS}"
    )
    return RunningJob([merge_query, quarantine_query], table.read)


def score_intake(
    intake: DataFrame, saved_models: DataFrame, sinks: Sinks
) -> RunningJob:
    """Append each submission's scores to `live_scores` exactly once, ignoring duplicate deliveries."""
    scores_df = score_submissions(intake, saved_models)
    reader = intake.sparkSession.read.schema(scores_df.schema)
    return RunningJob(
        [sinks.append(scores_df, "live_scores")],
        lambda: reader.parquet(sinks.path("live_scores")),
    )


def maintain_metrics(scores: DataFrame, sinks: Sinks) -> RunningJob:
    """Upsert confusion counts, metrics and log loss per study, model and split into `live_metrics`."""
    metrics_df = (
        filter_valid_scores(scores)
        .withColumns(class_counts())
        .groupBy(*MODEL_SPLIT_KEYS)
        .agg(
            *confusion_counts(predict_above()),
            avg(binary_cross_entropy()).alias("log_loss"),
        )
        .withColumns(confusion_ratios())
        .select(*MODEL_SPLIT_KEYS, "n", *CONFUSION_CELLS, *RATIOS, "log_loss")
    )
    query, table = sinks.upsert(metrics_df, "live_metrics", MODEL_SPLIT_KEYS)
    return RunningJob([query], table.read)


def track_missingness(intake: DataFrame, sinks: Sinks) -> RunningJob:
    """Upsert null counts per marker and UTC sampling date into `live_missingness`."""
    utc_date = expr("date_from_unix_date(int(floor(unix_seconds(sampled_at) / 86400)))")
    cases_df = deduplicate_submissions(
        intake.withColumn("sampled_on", utc_date), ["sampled_on", *MARKERS]
    )
    counts_df = null_counts(cases_df, MARKERS, ["sampled_on"]).withColumnRenamed(
        "n_rows", "n_cases"
    )
    query, table = sinks.upsert(
        counts_df, "live_missingness", ["sampled_on", "column_name"]
    )
    return RunningJob([query], table.read)
