"""Load job inputs: the cohort with label validation, model configurations and saved models."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortspark.domain import OUTCOME
from cohortspark.models.presets import DEFAULT_SPECS, specs_from_table
from cohortspark.models.saved import SAVED_MODELS_SCHEMA
from cohortspark.models.validation import ModelSpec
from cohortspark.operators.labels import quarantine_invalid_labels
from cohortspark.plans.build import load_cohort
from cohortspark.runtime import Result, run_concurrently
from cohortspark.sources.files import HadoopFileSystem
from cohortspark.sources.outputs import Output
from cohortspark.sources.tables import read_table, table_path


def run_with_label_validation(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    job: Callable[[DataFrame], Result],
) -> Result:
    """Run `job` on the cohort while concurrently quarantining and counting cases without a valid label."""
    cohort = load_cohort(spark, input_folder, output_folder)
    return run_concurrently(
        spark,
        lambda: job(cohort),
        lambda: quarantine_invalid_labels(cohort, OUTCOME, output_folder),
    )[0]


def load_specs(spark: SparkSession, input_folder: str) -> Sequence[ModelSpec]:
    """Load configurations from the `model_specs` input table, or return the nine defaults if it does not exist."""
    if HadoopFileSystem(spark, input_folder).exists(
        table_path(input_folder, "model_specs")
    ):
        return specs_from_table(read_table(spark, input_folder, "model_specs"))
    return DEFAULT_SPECS


def load_saved_models(
    spark: SparkSession, input_folder: str, study_output: str | None = None
) -> DataFrame:
    """Load models from `study_output` if given, otherwise from the `saved_models` input table."""
    if study_output:
        return Output(spark, study_output).read_parquet(SAVED_MODELS_SCHEMA)
    return read_table(spark, input_folder, "saved_models")
