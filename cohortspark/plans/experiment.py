"""Run profiling, holdout evaluation, threshold tuning and cross-validation, and write one results document."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortspark.domain import OUTCOME
from cohortspark.functions.metrics import METRICS
from cohortspark.models import presets
from cohortspark.operators.labels import quarantine_invalid_labels
from cohortspark.operators.metrics import classification_report
from cohortspark.operators.splits import SPLITS, split_summary
from cohortspark.operators.summaries import cv_summary
from cohortspark.plans.build import load_cohort
from cohortspark.plans.crossval import FOLDS, REPEATS, run_cross_validation
from cohortspark.plans.holdout import (
    HoldoutStudy,
    run_holdout_study,
    train_class_weights,
)
from cohortspark.plans.inputs import load_specs
from cohortspark.plans.profile import run_profile
from cohortspark.runtime import (
    collect_bounded,
    create_local_dataframe,
    run_concurrently,
)
from cohortspark.sources.outputs import Output

RESULTS = "results"

_DETAIL_KEYS = ("confusion_matrix", "report", "set_aside")


def run_experiment(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Run the three studies concurrently, write their tables and `results`, and return the summary metrics."""
    cohort = load_cohort(spark, input_folder, output_folder)
    specs = load_specs(spark, input_folder)
    fold_metrics_df, study, profile, invalid_labels = run_concurrently(
        spark,
        lambda: run_cross_validation(cohort, specs, output_folder),
        lambda: run_holdout_study(cohort, output_folder),
        lambda: run_profile(cohort, output_folder),
        lambda: quarantine_invalid_labels(cohort, OUTCOME, output_folder),
    )
    output = Output(spark, f"{output_folder}/{RESULTS}")
    output.write_document(
        {
            "split_sizes": _split_sizes(study),
            "eda_summary": profile,
            "set_aside": {"invalid_labels": invalid_labels},
            "cv_summary": _cv_section(fold_metrics_df, [spec.name for spec in specs]),
            **_model_sections(study),
        }
    )
    return create_local_dataframe(
        spark,
        flatten_summary_metrics(output.read_document()),
        "path string, value double",
    )


def flatten_summary_metrics(
    node: Mapping | list, prefix: str = ""
) -> Iterator[tuple[str, float | None]]:
    """Yield a results document's numeric (path, value) pairs, skipping the sections in `_DETAIL_KEYS`."""
    for name, value in node.items() if isinstance(node, Mapping) else enumerate(node):
        if name in _DETAIL_KEYS or isinstance(value, str):
            continue
        if isinstance(value, Mapping | list):
            yield from flatten_summary_metrics(value, f"{prefix}{name}/")
        else:
            yield f"{prefix}{name}", None if value is None else float(value)


def format_metric_entry(row: Mapping) -> dict:
    """Format a metrics row for the results document. The confusion matrix has one row per true class."""
    matrix = [[row["tn"], row["fp"]], [row["fn"], row["tp"]]]
    return {name: row[name] for name in METRICS} | {"confusion_matrix": matrix}


def _split_sizes(study: HoldoutStudy) -> dict:
    rows = collect_bounded(
        split_summary(study.holdout.counts, "cases"), len(SPLITS), "splits"
    )
    return {row["split"]: row["n"] for row in rows} | {
        f"{row['split']}_pos_frac": row["pos_frac"] for row in rows
    }


def _cv_section(fold_metrics_df: DataFrame, models: list[str]) -> dict:
    section = {model: dict.fromkeys(METRICS) for model in models}
    for row in collect_bounded(
        cv_summary(fold_metrics_df, ["model"]),
        len(models) * len(METRICS),
        "summary rows",
    ):
        section[row["model"]][row["metric"]] = {
            name: row[name] for name in ("mean", "std", "ci_low", "ci_high", "n")
        }
    return section | {
        "_meta": {
            "n_splits": FOLDS,
            "n_repeats": REPEATS,
            "n_folds_total": FOLDS * REPEATS,
        }
    }


def _model_sections(study: HoldoutStudy) -> dict:
    n_groups = 2 * len(presets.COMPARISON_ORDER)
    metric_rows = {
        (row["model"], row["split"]): row
        for row in collect_bounded(study.metrics, n_groups, "metric blocks")
    }
    entries = {
        group: format_metric_entry(row) | {"report": {"accuracy": row["accuracy"]}}
        for group, row in metric_rows.items()
    }
    for row in collect_bounded(
        classification_report(study.metrics, ["model", "split"]),
        4 * n_groups,
        "report entries",
    ):
        entries[row["model"], row["split"]]["report"][row["entry"]] = {
            "precision": row["precision"],
            "recall": row["recall"],
            "f1-score": row["f1"],
            "support": row["support"],
        }

    sections = {}
    for model in presets.COMPARISON_ORDER:
        val_metrics = metric_rows[model, "val"]
        base_model = presets.TUNED_VARIANTS.get(model)
        tuning_summary = {
            "best_threshold": val_metrics["threshold"],
            "best_f1_on_val": val_metrics["f1"],
            "applied_to": base_model,
        }
        sections[model] = {"test": entries[model, "test"]} | (
            tuning_summary if base_model else {"n_iter": val_metrics["epochs"]}
        )
    sections[presets.BASELINE.name]["val"] = entries[presets.BASELINE.name, "val"]
    sections[presets.CLASS_WEIGHTED.name]["class_weights"] = train_class_weights(
        study.holdout
    )
    return sections
