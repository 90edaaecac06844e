"""The simplest model that captures every interaction: the outcome rate per feature combination.

It is the baseline for the other learners on categorical features, and shows how to implement a learner
using only DataFrame operations.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from cohortspark.models.encoding import Features
from cohortspark.models.learner import balance_classes
from cohortspark.operators.lookup import LookupTable

# Equal rates can differ by floating-point error when summed from different counts. Rounding preserves ties.
_WEIGHTED_RATE_SQL = "round(sum(cases * weight * label) / sum(cases * weight), 12)"


@dataclass(frozen=True)
class FittedRates:
    """Lookup tables of `score` per fit and feature combination, and `fallback` per fit for unseen combinations."""

    features: Features
    combinations: LookupTable
    fallbacks: LookupTable

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column, using the fit's fallback for unseen combinations."""
        joined_df = self.fallbacks.attach_to(self.combinations.attach_to(df))
        return joined_df.withColumn("score", coalesce("score", "fallback")).drop(
            "fallback"
        )


@dataclass(frozen=True)
class GroupRateLearner:
    """Scores a case by the weighted outcome rate of the training cases with the same raw feature values.

    Matching is null-safe. Unseen combinations get `unseen_score` if set, otherwise the fit's overall rate.
    If `balanced` is set, the learner reweights both classes to equal total weight.
    """

    balanced: bool = False
    unseen_score: float | None = None

    def fit(self, examples: DataFrame, features: Features) -> FittedRates:
        """Compute the outcome rates for every fit."""
        train_df = (balance_classes(examples) if self.balanced else examples).filter(
            "cases > 0"
        )
        keys = ["fit", *features.columns]
        case_count = expr("sum(cases) AS uses")
        fallback = (
            expr(_WEIGHTED_RATE_SQL)
            if self.unseen_score is None
            else lit(self.unseen_score)
        )
        return FittedRates(
            features,
            LookupTable.store(
                train_df.groupBy(*keys).agg(
                    expr(f"{_WEIGHTED_RATE_SQL} AS score"), case_count
                ),
                keys,
            ),
            LookupTable.store(
                train_df.groupBy("fit").agg(fallback.alias("fallback"), case_count),
                ["fit"],
            ),
        )
