"""Fit the recommended model, a class-balanced logistic regression on the markers, cohort-wide and per site."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from cohortspark.domain import KEY_COLUMN, MARKERS, OUTCOME, SITE
from cohortspark.functions.metrics import predict_above
from cohortspark.models.fitted import MODEL_SCHEMA, FittedModels, ModelTable
from cohortspark.models.learner import DEFAULT_FIT_ID, aggregate_examples
from cohortspark.models.logistic import coefficient_table
from cohortspark.models.presets import BALANCED_LOGISTIC, MARKER_FEATURES
from cohortspark.operators.labels import filter_valid_labels
from cohortspark.operators.lookup import join_lookup
from cohortspark.plans.intake import deduplicate_submissions
from cohortspark.runtime import create_local_dataframe, materialize, run_concurrently
from cohortspark.sources.outputs import Output

SITE_MODELS = "site_models"


def cohort_coefficients(cohort: DataFrame) -> DataFrame:
    """Fit on all labelled cases and return each feature's coefficient and odds ratio. Fails if either class is missing."""
    return coefficient_table(_fit_cohort_model(cohort)).drop("fit")


def site_coefficients(cohort: DataFrame) -> DataFrame:
    """Return coefficients and odds ratios for each site that has both classes.

    Imputation, encoding and class weights are fitted separately for each site.
    """
    return coefficient_table(_fit_site_models(cohort)).withColumnRenamed("fit", SITE)


def store_site_models(cohort: DataFrame, output_folder: str) -> DataFrame:
    """Write and return the `site_models` table: the per-site models plus the cohort-wide model, whose site is null."""
    spark = cohort.sparkSession
    site_models, cohort_model = run_concurrently(
        spark, lambda: _fit_site_models(cohort), lambda: _fit_cohort_model(cohort)
    )
    output = Output(spark, f"{output_folder}/{SITE_MODELS}")
    output.write_parquet(
        site_models.union(cohort_model.withColumn("fit", lit(None))).withColumnRenamed(
            "fit", SITE
        )
    )
    return output.read_parquet()


def score_per_site(intake: DataFrame, site_models: DataFrame) -> DataFrame:
    """Score each submission with its site's model, falling back to the cohort model. `model` records which was used."""
    models_df = site_models.withColumnRenamed(SITE, "fit")
    default_fit_id = lit(DEFAULT_FIT_ID)
    site_model_table = ModelTable(MARKER_FEATURES, models_df.filter("fit IS NOT NULL"))
    cohort_model = FittedModels.collect(
        MARKER_FEATURES,
        models_df.filter("fit IS NULL").withColumn("fit", default_fit_id),
    )
    site_scores = site_model_table.score(
        deduplicate_submissions(intake, [KEY_COLUMN, SITE, *MARKERS]).withColumn(
            "fit", col(SITE)
        )
    )
    combined_scores = cohort_model.score(
        site_scores.withColumnRenamed("score", "site_score").withColumn(
            "fit", default_fit_id
        )
    )
    model_used = expr("IF(site_score IS NULL, 'cohort', 'site') AS model")
    scored_df = combined_scores.select(
        "intake_id",
        KEY_COLUMN,
        SITE,
        model_used,
        coalesce("site_score", "score").alias("score"),
    )
    return scored_df.withColumn("prediction", predict_above().cast("int"))


def _fit_cohort_model(cohort: DataFrame) -> DataFrame:
    return BALANCED_LOGISTIC.fit_table(
        aggregate_examples(filter_valid_labels(cohort, OUTCOME), MARKER_FEATURES),
        MARKER_FEATURES,
    )


def _fit_site_models(cohort: DataFrame) -> DataFrame:
    examples_df = materialize(
        aggregate_examples(
            filter_valid_labels(cohort, OUTCOME).dropna(subset=[SITE]),
            MARKER_FEATURES,
            col(SITE),
        )
    )
    site_stats_df = examples_df.groupBy("fit").agg(
        expr("count(*) AS uses"), expr("min(label) < max(label) AS two_classes")
    )
    train_df = join_lookup(
        examples_df,
        site_stats_df.filter("two_classes").drop("two_classes"),
        ["fit"],
        "inner",
    )
    if train_df.isEmpty():
        return create_local_dataframe(cohort.sparkSession, [], MODEL_SCHEMA)
    return BALANCED_LOGISTIC.fit_table(train_df, MARKER_FEATURES)
