"""Holdout study comparing a baseline neural network with four variants on a single train/validation/test split."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, when

from cohortspark.domain import KEY_COLUMN, MARKERS, OUTCOME
from cohortspark.functions.metrics import (
    CONFUSION_CELLS,
    DEFAULT_THRESHOLD,
    METRICS,
    predict_above,
    predict_at_or_above,
)
from cohortspark.models import presets
from cohortspark.models.fitted import HISTORY_SCHEMA, Model
from cohortspark.models.saved import saved_models_table
from cohortspark.models.validation import Holdout
from cohortspark.operators.curves import pr_curve
from cohortspark.operators.labels import filter_valid_labels
from cohortspark.operators.metrics import compute_classification_metrics
from cohortspark.operators.summaries import side_by_side
from cohortspark.operators.thresholds import operating_points
from cohortspark.operators.weights import class_weights
from cohortspark.runtime import collect_bounded, create_local_dataframe, materialize
from cohortspark.sources.outputs import write_tables

NETWORKS = (presets.BASELINE, presets.REGULARISED, presets.CLASS_WEIGHTED)


@dataclass(frozen=True)
class HoldoutStudy:
    """Study results: the holdout split and a `metrics` table with one row per model and held-out split."""

    holdout: Holdout
    metrics: DataFrame


def split_cohort(cohort: DataFrame, columns: Sequence[str] = MARKERS) -> Holdout:
    """Split cases with a valid label into train, validation and test sets (70/15/15)."""
    return Holdout.split(filter_valid_labels(cohort, OUTCOME), KEY_COLUMN, columns)


def train_class_weights(holdout: Holdout) -> list[float]:
    """Return the balanced weights for classes 0 and 1, computed on the training split."""
    weights_df = class_weights(
        holdout.counts.filter("split = 'train'"), amount=col("cases")
    )
    return [
        row["weight"]
        for row in sorted(
            collect_bounded(weights_df, 2, "classes"), key=lambda row: row["label"]
        )
    ]


def history_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return a network's training history: loss and metrics per epoch and split."""
    return create_local_dataframe(spark, model.history, HISTORY_SCHEMA)


def loss_curve(spark: SparkSession, model: Model) -> DataFrame:
    """Return a network's `train_loss` per `epoch` and the number of epochs without improvement (`stale`)."""
    return (
        history_table(spark, model)
        .filter("split = 'train'")
        .selectExpr("epoch", "loss AS train_loss", "stale")
    )


def run_holdout_study(cohort: DataFrame, output_folder: str) -> HoldoutStudy:
    """Train three networks, tune two thresholds on validation data, and evaluate all five variants on validation and test.

    Writes `holdout_metrics`, `model_comparison`, `loss_curve`, `pr_curve`, `operating_points` and `saved_models`.
    """
    spark = cohort.sparkSession
    holdout = split_cohort(cohort)
    fit_results = holdout.fit_all(NETWORKS)
    models = {name: result.model for name, result in fit_results.items()}
    scores = holdout.held_out_scores(fit_results)
    val_scores = scores.filter("split = 'val'")
    operating_points_df = materialize(operating_points(val_scores, ["model"], "cases"))
    metrics_df = materialize(_evaluate_variants(scores, models, operating_points_df))

    is_regularised = col("model") == presets.REGULARISED.name
    tables = {
        "holdout_metrics": metrics_df,
        "model_comparison": side_by_side(
            metrics_df.filter("split = 'test'"), [], presets.COMPARISON_ORDER
        ),
        "loss_curve": loss_curve(spark, models[presets.BASELINE.name]),
        "pr_curve": pr_curve(val_scores.filter(is_regularised), ["model"], "cases"),
        "operating_points": operating_points_df.filter(is_regularised),
        "saved_models": saved_models_table(spark, models),
    }
    write_tables(spark, output_folder, tables)
    return HoldoutStudy(holdout, metrics_df)


def _evaluate_variants(
    scores: DataFrame, models: Mapping[str, Model], operating_points_df: DataFrame
) -> DataFrame:
    """Evaluate each model at the default threshold and each tuned variant at its base model's tuned threshold."""
    tuned_points = collect_bounded(
        operating_points_df.filter("point = 'tuned'"), len(models), "thresholds"
    )
    tuned_thresholds = {row["model"]: row["threshold"] for row in tuned_points}
    variant_rows = [
        (name, name, False, DEFAULT_THRESHOLD, model.iterations)
        for name, model in models.items()
    ]
    for name, base_name in presets.TUNED_VARIANTS.items():
        variant_rows.append(
            (
                name,
                base_name,
                True,
                tuned_thresholds[base_name],
                models[base_name].iterations,
            )
        )
    schema = "model string, base string, is_tuned boolean, threshold double, epochs int"
    variants_df = create_local_dataframe(scores.sparkSession, variant_rows, schema)

    # Safe to broadcast: the lookup table has only one row per variant.
    variant_scores = scores.withColumnRenamed("model", "base").join(
        broadcast(variants_df), "base"
    )
    prediction = when(col("is_tuned"), predict_at_or_above(col("threshold"))).otherwise(
        predict_above()
    )
    metrics_df = compute_classification_metrics(
        variant_scores, [*variants_df.columns, "split"], prediction, "cases"
    )
    return metrics_df.select(
        "model",
        "split",
        "n",
        expr("tp + fn AS positives"),
        "threshold",
        *CONFUSION_CELLS,
        *METRICS,
        "epochs"
    )
