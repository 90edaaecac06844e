"""Classification metrics for any number of groups in one job.

`scores` has a `label` of 0 or 1 and a `score` in [0, 1]. `by` lists the grouping columns, and `count`
names the case count column of pre-aggregated input. `predicted` is the condition for predicting 1; it may
reference `score` and the grouping columns, and defaults to a score above 0.5.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from cohortspark.functions.metrics import (
    AUC_BINS,
    CONFUSION_CELLS,
    METRICS,
    predict_above,
    binary_cross_entropy,
    class_counts,
    confusion_counts,
    confusion_ratios,
    safe_divide,
)
from cohortspark.operators.curves import score_curve
from cohortspark.operators.ranking import small_running_totals


def confusion_matrix(
    scores: DataFrame,
    by: Sequence[str],
    predicted: Column | None = None,
    count: str | None = None,
) -> DataFrame:
    """Compute `n` and the confusion counts `tn`, `fp`, `fn` and `tp` per group."""
    return (
        scores.withColumns(class_counts(count))
        .groupBy(*by)
        .agg(*confusion_counts(_prediction_or_default(predicted)))
    )


def area_under_curve(prefix: str = "") -> Column:
    """Aggregate a `score_curve` to ROC AUC: the fraction of correctly ranked positive-negative pairs.

    Ties count as half, and single-class groups give null. Pair counts are doubles because they overflow
    64-bit integers at billions of rows.
    """
    pos, neg = f"{prefix}pos", f"{prefix}neg"
    return F.expr(
        f"try_divide(sum({neg} * ({pos}_running - {pos} / 2)), double(sum({pos})) * sum({neg}))"
    )


def roc_auc(
    scores: DataFrame, by: Sequence[str], count: str | None = None
) -> DataFrame:
    """Compute the class counts and exact ROC AUC per group."""
    return (
        score_curve(scores, by, class_counts(count))
        .groupBy(*by)
        .agg(
            F.expr("sum(pos) AS positives"),
            F.expr("sum(neg) AS negatives"),
            area_under_curve().alias("roc_auc"),
        )
    )


def binned_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ROC AUC per group using fixed thresholds. `max_error` bounds the difference from the exact AUC."""
    bin_counts = scores.groupBy(
        *by, F.expr(f"greatest(ceil({AUC_BINS} * score), 1) AS bin")
    ).agg(
        *(F.sum(count_expr).alias(name) for name, count_expr in class_counts().items())
    )
    return (
        small_running_totals(bin_counts, by, desc("bin"), ["pos"])
        .groupBy(*by)
        .agg(
            F.expr("sum(pos + neg) AS n"),
            area_under_curve().alias("binned_auc"),
            F.expr(
                "try_divide(sum(neg * (pos / 2)), double(sum(pos)) * sum(neg)) AS max_error"
            ),
        )
    )


def compute_classification_metrics(
    scores: DataFrame,
    by: Sequence[str],
    predicted: Column | None = None,
    count: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and exact ROC AUC per group.

    `extra_aggs` are additional aggregates over the group's `score_curve`, computed in the same pass. Input without
    a `score` column is evaluated using `predicted` or its 0/1 `prediction` column, and has a null ROC AUC.
    """
    if "score" not in scores.columns:
        counts = confusion_matrix(
            scores,
            by,
            col("prediction") == 1 if predicted is None else predicted,
            count,
        )
        return counts.withColumns(
            confusion_ratios() | {"roc_auc": lit(None).cast("double")}
        )
    agg_exprs = {"roc_auc": area_under_curve(), **extra_aggs}
    return (
        score_curve(scores, by, class_counts(count))
        .groupBy(*by)
        .agg(
            *confusion_counts(_prediction_or_default(predicted)),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .withColumns(confusion_ratios())
        .select(*by, "n", *CONFUSION_CELLS, *METRICS, *extra_aggs)
    )


def classification_report(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert confusion counts to one `entry` per observed or predicted class, plus macro and weighted averages."""
    class_metrics = {}
    for label, (tp, fp, fn) in enumerate([("tn", "fn", "fp"), ("tp", "fp", "fn")]):
        class_metrics[f"class_{label}"] = struct(
            lit(str(label)).alias("entry"),
            safe_divide(tp, f"{tp} + {fp}").alias("precision"),
            safe_divide(tp, f"{tp} + {fn}").alias("recall"),
            safe_divide(f"2 * {tp}", f"2 * {tp} + fp + fn").alias("f1"),
            F.expr(f"{tp} + {fn} AS support"),
            F.expr(f"int({tp} + fp + fn > 0) AS present"),
        )

    def build_average_expr(entry: str, weight_field: str) -> str:
        weight_0 = f"class_0.{weight_field}"
        weight_1 = f"class_1.{weight_field}"
        means = ", ".join(
            f"(class_0.{name} * {weight_0} + class_1.{name} * {weight_1}) / ({weight_0} + {weight_1}) AS {name}"
            for name in ("precision", "recall", "f1")
        )
        return f"struct('{entry}' AS entry, {means}, n AS support, 1 AS present)"

    entries = f"array(class_0, class_1, {build_average_expr('macro avg', 'present')}, {build_average_expr('weighted avg', 'support')})"
    return (
        confusion_df.withColumns(class_metrics)
        .select(
            *by,
            F.expr(f"inline({entries})"),
            confusion_ratios()["accuracy"].alias("accuracy"),
        )
        .filter("present = 1")
        .drop("present")
    )


def log_loss(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean cross-entropy per group, both unweighted and class-balanced."""
    return (
        scores.withColumn("loss", binary_cross_entropy())
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(loss) AS log_loss"),
            F.expr(
                "(avg(IF(label = 0, loss, NULL)) + avg(IF(label = 1, loss, NULL))) / 2 AS balanced"
            ),
        )
        .select(
            *by,
            "n",
            "log_loss",
            F.expr("coalesce(balanced, log_loss) AS balanced_log_loss"),
        )
    )


def _prediction_or_default(predicted: Column | None) -> Column:
    return predict_above() if predicted is None else predicted
