"""The learner protocol and the schema of its training data.

An examples table holds the training sets of any number of fits, such as all folds or all sites:

    fit        bigint  ID of the model that the row trains
    <features>         the raw feature columns
    label      int     0 or 1
    cases      bigint  number of training cases with exactly these values
    weight     double  sample weight of each case
    val_cases  bigint  number of validation cases with these values; used for evaluation, never for training

Aggregating identical cases is lossless, and with categorical features it leaves a few hundred rows per fit
regardless of cohort size.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cohortspark.models.encoding import Features
from cohortspark.models.fitted import FitResult
from cohortspark.operators.labels import require_columns
from cohortspark.operators.weights import with_class_weight

# Fit ID used when there is only one fit.
DEFAULT_FIT_ID = 0


class Learner(Protocol):
    """Trains one model per `fit`. Learners that compare equal are assumed to produce identical models."""

    def fit(self, examples: DataFrame, features: Features) -> FitResult:
        """Train on an examples table."""


def aggregate_examples(
    df: DataFrame,
    features: Features,
    fit_id: Column | None = None,
    cases: Column | None = None,
    val_cases: Column | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Aggregate labelled rows into examples. By default each row is one training case of weight 1 in a single fit."""
    require_columns(df, [*features.columns, "label"])
    fit_id, cases, val_cases, weight = (
        lit(default) if column is None else column
        for column, default in [
            (fit_id, DEFAULT_FIT_ID),
            (cases, 1),
            (val_cases, 0),
            (weight, 1.0),
        ]
    )
    return (
        df.filter(cases + val_cases > 0)
        .groupBy(
            fit_id.cast("long").alias("fit"),
            *features.columns,
            "label",
            weight.cast("double").alias("weight")
        )
        .agg(F.sum(cases).alias("cases"), F.sum(val_cases).alias("val_cases"))
    )


def balance_classes(examples: DataFrame) -> DataFrame:
    """Rescale the weights so that both classes have equal total weight within each fit. This is idempotent."""
    scaled_df = with_class_weight(examples, ["fit"], expr("cases * weight"), "_scale")
    return scaled_df.withColumn("weight", expr("weight * coalesce(_scale, 1)")).drop(
        "_scale"
    )
