"""Train one model of each type on the numeric and marker features, and save the models for later scoring."""

from pyspark.sql import DataFrame

from cohortspark.models import presets
from cohortspark.models.fitted import FittedModels
from cohortspark.models.saved import saved_models_table
from cohortspark.models.validation import Holdout
from cohortspark.plans.holdout import split_cohort
from cohortspark.sources.outputs import write_tables

MODELS = (presets.CLINICAL_LOGISTIC, presets.CLINICAL_BOOSTED, presets.CLINICAL_NETWORK)
CLINICAL_MODELS = "clinical_models"


def train_clinical_models(
    cohort: DataFrame, output_folder: str
) -> tuple[Holdout, dict[str, FittedModels]]:
    """Fit the models on the training split, and write each with its preprocessing as a row of `clinical_models`."""
    holdout = split_cohort(cohort, presets.CLINICAL_FEATURES.columns)
    fit_results = holdout.fit_all(MODELS)
    models_df = saved_models_table(
        cohort.sparkSession,
        {name: result.model for name, result in fit_results.items()},
    )
    write_tables(cohort.sparkSession, output_folder, {CLINICAL_MODELS: models_df})
    return holdout, fit_results
