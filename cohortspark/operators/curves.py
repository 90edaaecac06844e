"""Cumulative counts at every threshold or at selected quantiles, and the resulting precision-recall curves.

`scores` must have a `label` of 0 or 1 and a `score` in [0, 1]. `by` lists the grouping columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, percentile_approx, when

from cohortspark.functions.metrics import class_counts, safe_divide
from cohortspark.operators.lookup import join_lookup
from cohortspark.operators.ranking import (
    RangeBoundaries,
    small_running_totals,
    with_range_index,
)

# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000


def score_curve(
    scores: DataFrame, by: Sequence[str], measures: Mapping[str, Column] | None = None
) -> DataFrame:
    """Sum each measure (by default `pos` and `neg`) per group and distinct `score`.

    `<measure>_running` is the cumulative sum at or above the score, and `<measure>_total` is the group total.
    """
    measures = measures or class_counts()
    df = scores.withColumns(dict(measures))
    score_totals = df.groupBy(*by, "score").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return RangeBoundaries.sample(scores, by, "score").running_totals(
        score_totals, list(measures), descending=True, unreduced=df
    )


def approx_score_curve(
    scores: DataFrame, by: Sequence[str], num_bins: int, among: Column | None = None
) -> DataFrame:
    """Compute `score_curve` at the minimum score and at `num_bins` score quantiles, up to the maximum.

    Only the thresholds are approximate; all counts are exact. If given, `among` filters the rows used to
    compute the quantiles. Shuffle volume is bounded for large groups. If there are too many groups to
    broadcast all bin boundaries, the rows of the smaller groups are shuffled once; see `LookupTable`.
    """
    sketch_input = col("score") if among is None else when(among, col("score"))
    probabilities = expr(
        f"array({', '.join(f'{i / num_bins}D' for i in range(num_bins + 1))})"
    )
    boundaries = scores.groupBy(*by).agg(
        percentile_approx(sketch_input, probabilities, SKETCH_ACCURACY).alias(
            "quantiles"
        ),
        expr("min(score) AS lowest"),
        expr("count(*) AS uses"),
    )
    boundaries = boundaries.select(
        *by,
        "uses",
        expr("array_distinct(array_prepend(nvl(quantiles, array()), lowest)) AS _cuts"),
    )
    bin_counts = (
        with_range_index(join_lookup(scores, boundaries, by), "score", num_bins + 2)
        .groupBy(*by, expr("_cuts[_position - 1] AS score"))
        .agg(
            *(
                F.sum(count_expr).alias(name)
                for name, count_expr in class_counts().items()
            )
        )
    )
    return small_running_totals(bin_counts, by, desc("score"), ["pos", "neg"])


def operating_point(prefix: str = "") -> dict[str, Column]:
    """Return `threshold`, `precision` and `recall` expressions for a curve of `<prefix>pos` and `<prefix>neg`."""
    tp = f"{prefix}pos_running"
    fp = f"{prefix}neg_running"
    return {
        "threshold": col("score"),
        "precision": safe_divide(tp, f"{tp} + {fp}"),
        "recall": safe_divide(tp, f"{prefix}pos_total"),
    }


def pr_curve(
    scores: DataFrame, by: Sequence[str], count: str | None = None
) -> DataFrame:
    """Compute precision and recall at every distinct score, plus a null-threshold endpoint predicting no positives."""
    point = "struct(score AS threshold, pos_running AS tp, neg_running AS fp, precision, recall)"
    endpoint = "struct(CAST(NULL AS DOUBLE) AS threshold, 0L AS tp, 0L AS fp, 1D AS precision, 0D AS recall)"
    is_max_score = "pos_running + neg_running = pos + neg"
    curve = score_curve(scores, by, class_counts(count)).withColumns(operating_point())
    return curve.select(
        *by,
        expr(f"inline(IF({is_max_score}, array({point}, {endpoint}), array({point})))"),
    )


def downsample_pr_curve(
    scores: DataFrame, by: Sequence[str], max_points: int = 200
) -> DataFrame:
    """Return at most `max_points` exact points per curve, from its lowest to its highest score.

    At most 1 / (max_points - 1) + 2 / `SKETCH_ACCURACY` of a group's rows fall between adjacent points.
    """
    point = operating_point()
    return (
        approx_score_curve(scores, by, max_points - 1)
        .withColumns(point)
        .select(*by, *point)
    )
