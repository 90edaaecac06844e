"""Recompute the results of external studies from their logged per-case scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from cohortspark.functions.metrics import (
    CONFUSION_CELLS,
    METRICS,
    has_valid_label_and_score,
)
from cohortspark.models.presets import COMPARISON_ORDER, TUNED_VARIANTS
from cohortspark.operators.metrics import compute_classification_metrics
from cohortspark.operators.summaries import cv_summary, side_by_side
from cohortspark.operators.thresholds import (
    best_operating_point,
    select_threshold_metrics,
    evaluate_thresholds,
)
from cohortspark.runtime import run_concurrently
from cohortspark.sources.outputs import Output

MODEL_KEYS = ("study_id", "model")
MODEL_SPLIT_KEYS = (*MODEL_KEYS, "split")
FOLD_KEYS = (*MODEL_KEYS, "repeat_no", "fold_no")

DOCUMENT_SCHEMA = (
    "study_id bigint, models map<string, map<string, map<string, double>>>"
)


def filter_valid_scores(scores: DataFrame, *splits: str) -> DataFrame:
    """Return rows with a valid label and score, optionally restricted to `splits`."""
    valid_df = scores.filter(has_valid_label_and_score())
    return valid_df.filter(col("split").isin(*splits)) if splits else valid_df


def evaluate_holdouts(holdout_scores: DataFrame) -> DataFrame:
    """Evaluate each model's test split at the default threshold and the threshold tuned on its validation split."""
    return evaluate_thresholds(
        filter_valid_scores(holdout_scores, "val", "test"),
        MODEL_KEYS,
        col("split") == "val",
    )


def evaluate_folds(fold_scores: DataFrame) -> DataFrame:
    """Evaluate each fold's test split at the default threshold and the threshold tuned on its inner split."""
    return evaluate_thresholds(
        filter_valid_scores(fold_scores, "inner", "test"),
        FOLD_KEYS,
        col("split") == "inner",
    )


def fold_metrics(fold_scores: DataFrame) -> DataFrame:
    """Compute each fold's metrics at its tuned threshold, falling back to the default if it has no inner split."""
    return select_threshold_metrics(
        evaluate_folds(fold_scores), FOLD_KEYS, coalesce("tuned", "untuned")
    )


def compare_models(holdout_scores: DataFrame) -> DataFrame:
    """Compare the baseline with its variants per study and test metric. Two of the variants use tuned thresholds."""
    tuned_name_by_base = create_map(
        *(
            lit(value)
            for name, base_name in TUNED_VARIANTS.items()
            for value in (base_name, name)
        )
    )
    # Null out logged model names that collide with a tuned variant. Keep the rows so the study still appears in the output.
    untuned_name = when(~col("model").isin(*TUNED_VARIANTS), col("model"))
    variants = array(
        struct(untuned_name.alias("model"), col("untuned").alias("cutoff")),
        struct(
            try_element_at(tuned_name_by_base, col("model")).alias("model"),
            col("tuned").alias("cutoff"),
        ),
    )
    evaluated_df = evaluate_holdouts(holdout_scores).select(
        "study_id", "roc_auc", inline(variants)
    )
    return side_by_side(
        select_threshold_metrics(evaluated_df, MODEL_KEYS, col("cutoff")),
        ["study_id"],
        COMPARISON_ORDER,
    )


def write_study_documents(
    holdout_scores: DataFrame, fold_scores: DataFrame, output: Output
) -> None:
    """Write one JSON document per study, nested by model, section and item. Documents are built in parallel."""
    holdout_metrics_df, cv_summary_df = run_concurrently(
        output.spark,
        lambda: compute_classification_metrics(
            filter_valid_scores(holdout_scores, "val", "test"),
            MODEL_SPLIT_KEYS,
            best=best_operating_point("f1"),
        ),
        lambda: cv_summary(fold_metrics(fold_scores), MODEL_KEYS),
    )
    holdout_items = [
        ("split", f"'{name}'", name) for name in ("n", *CONFUSION_CELLS, *METRICS)
    ]
    for item, value in {
        "best_threshold": "best.threshold",
        "best_f1_on_val": "best.objective",
    }.items():
        holdout_items.append(
            ("'tuned'", f"'{item}'", f"IF(split = 'val', {value}, NULL)")
        )
    summary_items = [
        (f"'cv_{name}'", "metric", name)
        for name in ("mean", "std", "ci_low", "ci_high", "n")
    ]
    unpivoted_df = _unpivot_metrics(holdout_metrics_df, holdout_items).union(
        _unpivot_metrics(cv_summary_df, summary_items)
    )
    output.write_json(
        # Repartition by study so all three aggregations share one shuffle. Each study has only a few dozen rows per model.
        unpivoted_df.repartition("study_id")
        .groupBy(*MODEL_KEYS, "section")
        .agg(_collect_sorted_map("item", "value").alias("items"))
        .groupBy(*MODEL_KEYS)
        .agg(_collect_sorted_map("section", "items").alias("sections"))
        .groupBy("study_id")
        .agg(_collect_sorted_map("model", "sections").alias("models"))
    )


def read_study_metrics(output: Output) -> DataFrame:
    """Read the study documents and flatten them to one row per study, model, section and item."""
    return (
        output.read_json(DOCUMENT_SCHEMA)
        .select("study_id", explode("models").alias("model", "sections"))
        .select(*MODEL_KEYS, explode("sections").alias("section", "items"))
        .select(*MODEL_KEYS, "section", explode("items").alias("item", "value"))
    )


def _unpivot_metrics(df: DataFrame, items: list[tuple[str, str, str]]) -> DataFrame:
    structs_sql = ", ".join(
        f"struct({section} AS section, {item} AS item, double({value}) AS value)"
        for section, item, value in items
    )
    return df.selectExpr(*MODEL_KEYS, f"inline(array({structs_sql}))").filter(
        "value IS NOT NULL"
    )


def _collect_sorted_map(key_column: str, value_column: str) -> Column:
    key_comparator = f"(a, b) -> int(a.{key_column} > b.{key_column}) - int(a.{key_column} < b.{key_column})"
    return expr(
        f"map_from_entries(array_sort(collect_list(struct({key_column}, {value_column})), {key_comparator}))"
    )
