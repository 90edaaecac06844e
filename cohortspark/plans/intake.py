"""Score new, unlabelled cases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortspark.domain import INTERACTIONS, KEY_COLUMN, MARKERS, NUMERIC_COLUMNS
from cohortspark.functions.metrics import predict_above
from cohortspark.models.saved import score_with_saved_models
from cohortspark.operators.copies import drop_duplicates_by_key


def deduplicate_submissions(intake: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `intake_id` and `columns`, and deduplicate by `intake_id`. Rows sharing an ID are assumed to be duplicates."""
    return drop_duplicates_by_key(intake.select("intake_id", *columns), ["intake_id"])


def score_submissions(intake: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Score batch or streaming submissions with each saved model, and predict at the default threshold."""
    scored_df = score_with_saved_models(
        deduplicate_submissions(intake, [KEY_COLUMN, *MARKERS, *NUMERIC_COLUMNS]),
        saved_models,
        INTERACTIONS,
    )
    return scored_df.select(
        "model_name",
        "intake_id",
        KEY_COLUMN,
        "score",
        predict_above().cast("int").alias("prediction"),
    )
