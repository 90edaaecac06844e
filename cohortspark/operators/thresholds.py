"""Tune and apply a decision threshold for each group of scores.

A tuned threshold is one of the observed scores, and scores at or above it are classified as 1. Ties are broken
by the lowest threshold. Objectives use a single division of integer values, so equal fractions compare equal.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by, struct, when

from cohortspark.functions.metrics import (
    CONFUSION_CELLS,
    DEFAULT_THRESHOLD,
    METRICS,
    predict_above,
    predict_at_or_above,
    class_counts,
    confusion_counts,
    confusion_ratios,
    safe_divide,
)
from cohortspark.operators.curves import (
    SKETCH_ACCURACY,
    operating_point,
    score_curve,
    approx_score_curve,
)
from cohortspark.operators.lookup import join_lookup
from cohortspark.operators.metrics import area_under_curve


def objective(criterion: str, prefix: str = "") -> Column:
    """Return the expression to maximise over a `score_curve` when tuning a threshold.

    'f1' is the F1 of class 1. 'youden' is recall + precision - 1: unlike Youden's J, it ignores specificity.
    """
    tp = f"{prefix}pos_running"
    positives = f"{prefix}pos_total"
    predicted_pos = f"({tp} + {prefix}neg_running)"
    if criterion == "f1":
        return safe_divide(f"2 * {tp}", f"{predicted_pos} + {positives}")
    if criterion == "youden":
        return (
            safe_divide(
                f"double({tp}) * ({predicted_pos} + {positives})",
                f"double({positives}) * {predicted_pos}",
            )
            - 1
        )
    raise ValueError(f"Unknown criterion {criterion!r}; choose 'f1' or 'youden'.")


def best_operating_point(criterion: str) -> Column:
    """Aggregate a `score_curve` into a struct of the best `threshold` and its `precision`, `recall` and `objective`."""
    objective_col = objective(criterion)
    fields = (
        value.alias(name)
        for name, value in (operating_point() | {"objective": objective_col}).items()
    )
    return max_by(struct(*fields), struct(objective_col, -col("score")))


def tune_threshold(
    scores: DataFrame,
    by: Sequence[str],
    criterion: str = "f1",
    count: str | None = None,
) -> DataFrame:
    """Return the best `threshold` per group, with its `precision`, `recall` and `objective`."""
    best_point = best_operating_point(criterion)
    return (
        score_curve(scores, by, class_counts(count))
        .groupBy(*by)
        .agg(best_point.alias("best"))
        .select(*by, "best.*")
    )


def tune_threshold_approx(
    scores: DataFrame, by: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Return each group's size `n`, a `threshold` whose F1 is within `tolerance` of the optimum, and its exact `f1`.

    Candidates are quantiles of the positive-class scores. Raising the optimal threshold to the next candidate
    misses a fraction of the positives and adds no false positives, which lowers F1 by at most twice that fraction.
    """
    quantile_step = tolerance / 2 - 2 / SKETCH_ACCURACY
    if quantile_step <= 0:
        raise ValueError(
            f"A tolerance of {tolerance} needs the exact search of tune_threshold."
        )
    curve_df = approx_score_curve(
        scores, by, math.ceil(1 / quantile_step), among=col("label") == 1
    )
    best_points_df = curve_df.groupBy(*by).agg(
        expr("sum(pos + neg) AS n"), best_operating_point("f1").alias("best")
    )
    return best_points_df.select(
        *by, "n", "best.threshold", expr("best.objective AS f1")
    )


def operating_points(
    scores: DataFrame, by: Sequence[str], count: str | None = None
) -> DataFrame:
    """Return each group's curve points nearest the 'default' and F1-'tuned' thresholds, preferring the lower on ties."""
    point = struct(*(value.alias(name) for name, value in operating_point().items()))
    nearest_point = min_by(
        point, expr(f"struct(abs(score - {DEFAULT_THRESHOLD}D), score)")
    )
    points_sql = ", ".join(
        f"struct('{name}' AS point, {requested} AS requested, {column}.threshold, {column}.precision, {column}.recall)"
        for name, requested, column in [
            ("default", f"{DEFAULT_THRESHOLD}D", "nearest"),
            ("tuned", "best.threshold", "best"),
        ]
    )
    return (
        score_curve(scores, by, class_counts(count))
        .groupBy(*by)
        .agg(nearest_point.alias("nearest"), best_operating_point("f1").alias("best"))
        .select(*by, expr(f"inline(array({points_sql}))"))
    )


def apply_tuned_threshold(
    tuning_df: DataFrame, df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each group's best-F1 `threshold` on `tuning_df` and a `prediction` to `df`; null without tuning rows."""
    # Measure skew on the rows being classified, since the tuning data may not have the same hot keys.
    group_counts_df = df.groupBy(*by).agg(F.count("*").alias("uses"))
    thresholds_df = tune_threshold(tuning_df, by).select(*by, "threshold")
    lookup = group_counts_df.unionByName(
        thresholds_df, allowMissingColumns=True
    ).groupBy(*by)
    lookup = lookup.agg(expr("max(threshold) AS threshold"), expr("max(uses) AS uses"))
    return join_lookup(df, lookup, by).withColumn(
        "prediction", predict_at_or_above(col("threshold")).cast("int")
    )


def evaluate_thresholds(
    scores: DataFrame, by: Sequence[str], is_tuning: Column, count: str | None = None
) -> DataFrame:
    """Evaluate each group's test rows at the default threshold and at the best-F1 threshold of its tuning rows.

    Rows that do not match `is_tuning` are test rows, and groups without test rows are dropped. The result
    has `roc_auc` and the structs `untuned` and `tuned` (null without tuning rows), for `select_threshold_metrics`.
    Tuning and test rows share one curve, so the best threshold's row also contains the test counts,
    which avoids joining thresholds back to the scores.
    """
    count_columns = {}
    for name, case_count in class_counts(count).items():
        count_columns[name] = when(is_tuning, 0).otherwise(case_count)
        count_columns[f"tuning_{name}"] = when(is_tuning, case_count).otherwise(0)
    candidate = expr(
        "struct(score AS threshold, tuning_f1, pos_total + neg_total AS n, neg_total - neg_running AS tn, "
        "neg_running AS fp, pos_total - pos_running AS fn, pos_running AS tp)"
    )
    ranking_key = expr(
        "IF(tuning_pos + tuning_neg > 0, struct(tuning_f1, -score), NULL)"
    )
    untuned = struct(
        lit(DEFAULT_THRESHOLD).alias("threshold"),
        expr("double(NULL) AS tuning_f1"),
        *confusion_counts(predict_above()),
    )
    return (
        score_curve(scores, by, count_columns)
        .withColumn("tuning_f1", objective("f1", "tuning_"))
        .groupBy(*by)
        .agg(
            area_under_curve().alias("roc_auc"),
            untuned.alias("untuned"),
            max_by(candidate, ranking_key).alias("tuned"),
        )
        .filter("untuned.n > 0")
    )


def select_threshold_metrics(
    evaluation_df: DataFrame, by: Sequence[str], threshold_struct: Column
) -> DataFrame:
    """Return the threshold, confusion counts and metrics for a struct from `evaluate_thresholds`, skipping nulls."""
    selected_df = evaluation_df.select(
        *by, "roc_auc", threshold_struct.alias("cutoff")
    ).filter("cutoff IS NOT NULL")
    metrics_df = selected_df.select(*by, "roc_auc", "cutoff.*").withColumns(
        confusion_ratios()
    )
    return metrics_df.select(
        *by, "threshold", "tuning_f1", "n", *CONFUSION_CELLS, *METRICS
    )
