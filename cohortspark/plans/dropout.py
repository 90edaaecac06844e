"""Compare a network without dropout against dropout networks with and without class weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from cohortspark.domain import OUTCOME
from cohortspark.functions.metrics import CONFUSION_CELLS, METRICS, predict_at_or_above
from cohortspark.models import presets
from cohortspark.models.saved import saved_models_table
from cohortspark.operators.labels import quarantine_invalid_labels
from cohortspark.operators.metrics import compute_classification_metrics
from cohortspark.plans.build import load_cohort
from cohortspark.plans.experiment import format_metric_entry
from cohortspark.plans.holdout import history_table, split_cohort, train_class_weights
from cohortspark.runtime import collect_bounded, create_local_dataframe, materialize
from cohortspark.sources.outputs import Output, write_tables

NETWORKS = (presets.FIXED_EPOCHS, presets.DROPOUT, presets.DROPOUT_WEIGHTED)
RESULTS = "dropout_results"


def run_dropout_study(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Return each network's test metrics. Writes `dropout_results`, `training_history` and `dropout_models`."""
    cohort = load_cohort(spark, input_folder, output_folder)
    invalid_labels = quarantine_invalid_labels(cohort, OUTCOME, output_folder)
    holdout = split_cohort(cohort)
    fit_results = holdout.fit_all(NETWORKS)
    models = {name: result.model for name, result in fit_results.items()}
    weights = train_class_weights(holdout)

    metadata_rows = [
        (
            spec.name,
            *(weights if spec.use_class_weight else (1.0, 1.0)),
            models[spec.name].iterations,
        )
        for spec in NETWORKS
    ]
    metadata_df = create_local_dataframe(
        spark,
        metadata_rows,
        "model string, weight_0 double, weight_1 double, epochs int",
    )
    metrics_df = compute_classification_metrics(
        holdout.held_out_scores(fit_results).filter("split = 'test'"),
        ["model"],
        predict_at_or_above(),
        "cases",
    )
    metrics_df = metrics_df.select(
        "model", "n", expr("tp + fn AS positives"), *CONFUSION_CELLS, *METRICS
    )
    results_df = materialize(metrics_df.join(broadcast(metadata_df), "model"))

    tables = {
        "training_history": history_table(
            spark, models[presets.FIXED_EPOCHS.name]
        ).drop("stale"),
        "dropout_models": saved_models_table(spark, models),
    }
    write_tables(spark, output_folder, tables)
    metrics_by_model = {
        row["model"]: row
        for row in collect_bounded(results_df, len(NETWORKS), "metric blocks")
    }
    Output(spark, f"{output_folder}/{RESULTS}").write_document(
        {
            **{
                f"{name}_test": format_metric_entry(metrics_by_model[name])
                for name in models
            },
            "class_weights": dict(enumerate(weights)),
            "set_aside": {"invalid_labels": invalid_labels},
        }
    )
    return results_df
