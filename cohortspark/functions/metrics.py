"""Classification metrics as column expressions, shared by the batch and streaming operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from cohortspark.functions.values import row_count

DEFAULT_THRESHOLD = 0.5

# Clip scores to [LOSS_CLIP, 1 - LOSS_CLIP] so the loss is always finite.
LOSS_CLIP = 1e-7

# Number of bins between 200 evenly spaced thresholds.
AUC_BINS = 199

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
RATIOS = ("accuracy", "precision", "recall", "f1")
METRICS = (*RATIOS, "roc_auc")


def has_valid_label_and_score() -> Column:
    """Return whether a row has a `label` of 0 or 1 and a `score` in [0, 1]."""
    return expr(
        "label IS NOT NULL AND score IS NOT NULL AND label IN (0, 1) AND score >= 0 AND score <= 1"
    )


def predict_above(threshold: Column | float = DEFAULT_THRESHOLD) -> Column:
    """Predict 1 for a `score` strictly above the threshold, as models do by default."""
    return col("score") > threshold


def predict_at_or_above(threshold: Column | float = DEFAULT_THRESHOLD) -> Column:
    """Predict 1 for a `score` at or above the threshold. Required for tuned thresholds, which are observed scores."""
    return col("score") >= threshold


def class_counts(count_col: str | None = None) -> dict[str, Column]:
    """Return the `pos` and `neg` columns, which count the positive and negative cases in each row."""
    label = col("label").cast("long")
    case_count = row_count(count_col)
    return {"pos": label * case_count, "neg": (1 - label) * case_count}


def confusion_counts(predicted: Column) -> list[Column]:
    """Return aggregates over `pos` and `neg` for the total `n` and the four confusion matrix cells."""
    cells = {
        "tn": (~predicted, "neg"),
        "fp": (predicted, "neg"),
        "fn": (~predicted, "pos"),
        "tp": (predicted, "pos"),
    }
    return [
        expr("sum(pos + neg) AS n"),
        *(
            F.sum(when(cond, col(count_col)).otherwise(0)).alias(name)
            for name, (cond, count_col) in cells.items()
        ),
    ]


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 when undefined. Equal fractions produce identical doubles."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def confusion_ratios() -> dict[str, Column]:
    """Compute accuracy and positive-class precision, recall and F1 from the confusion matrix."""
    return {
        "accuracy": safe_divide("tp + tn", "tn + fp + fn + tp"),
        "precision": safe_divide("tp", "tp + fp"),
        "recall": safe_divide("tp", "tp + fn"),
        "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    }


def binary_cross_entropy() -> Column:
    """Compute the binary cross-entropy of each row's `score` against its `label`."""
    clipped = f"least(greatest(score, {LOSS_CLIP}D), 1 - {LOSS_CLIP}D)"
    return expr(f"-ln(IF(label = 1, {clipped}, 1 - {clipped}))")
