"""Single-model training queries. Each query first quarantines and counts the cases without a valid label."""

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from cohortspark.domain import KEY_COLUMN, MARKERS, NUMERIC_COLUMNS, OUTCOME
from cohortspark.functions.metrics import predict_above, predict_at_or_above
from cohortspark.models import presets
from cohortspark.models.fitted import FitResult, FittedModels
from cohortspark.models.resumable import TrainingRun, fit_resumably
from cohortspark.models.saved import score_with_saved_models
from cohortspark.models.stages import Classifier, ModeImputer
from cohortspark.models.validation import Holdout, ModelSpec
from cohortspark.operators.labels import (
    filter_valid_labels,
    quarantine_invalid_labels,
    with_label_problems,
)
from cohortspark.operators.splits import train_val_test_split
from cohortspark.plans import holdout as holdout_plan
from cohortspark.plans.build import build_cohort
from cohortspark.plans.inputs import load_saved_models, run_with_label_validation
from cohortspark.plans.intake import deduplicate_submissions
from cohortspark.plans.regression import (
    cohort_coefficients,
    score_per_site,
    site_coefficients,
    store_site_models,
)
from cohortspark.plans.training import CLINICAL_MODELS, train_clinical_models
from cohortspark.runtime import Result, run_concurrently, new_work_folder
from cohortspark.sources.outputs import Output
from cohortspark.sources.shards import read_release
from cohortspark.sources.tables import read_table

INTERRUPTED_AFTER_EPOCH = 10


def _run_on_cohort(
    spark: SparkSession, folder: str, job: Callable[[DataFrame], Result]
) -> Result:
    return run_with_label_validation(
        spark, folder, new_work_folder(spark, "training"), job
    )


def _fit_on_train(
    spark: SparkSession, folder: str, spec: ModelSpec
) -> tuple[Holdout, FitResult]:
    holdout = _run_on_cohort(
        spark,
        folder,
        lambda cohort_df: holdout_plan.split_cohort(cohort_df, spec.features.columns),
    )
    return holdout, holdout.fit(spec)


def _scored_cases(
    holdout: Holdout, fitted: FitResult, is_positive: Column
) -> DataFrame:
    prediction = is_positive.cast("int").alias("prediction")
    return holdout.case_scores(fitted).select(
        KEY_COLUMN, "split", "label", "score", prediction
    )


def _network_scores(
    holdout: Holdout, fitted: FittedModels, is_positive: Column
) -> DataFrame:
    return _scored_cases(holdout, fitted, is_positive).withColumn(
        "epochs", lit(fitted.model.iterations)
    )


def logreg_balanced(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the class-balanced logistic regression on all labelled cases and return its coefficients."""
    return _run_on_cohort(spark, folder, cohort_coefficients)


def logreg_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one class-balanced logistic regression per site, regardless of site size, in a single job."""
    return _run_on_cohort(spark, folder, site_coefficients)


def score_intake_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Save a model per site, then score each intake case with its site's model, falling back to the cohort model."""
    models = _run_on_cohort(
        spark,
        folder,
        lambda cohort_df: store_site_models(
            cohort_df, new_work_folder(spark, "models")
        ),
    )
    return score_per_site(read_table(spark, folder, "intake_cases"), models)


def build_and_fit_logreg(spark: SparkSession, folder: str) -> DataFrame:
    """Merge and store the release, then fit the class-balanced logistic regression on the stored table."""
    output_folder = new_work_folder(spark, "cohort")
    cohort_df = build_cohort(read_release(spark, folder), output_folder)
    quarantine_invalid_labels(cohort_df, OUTCOME, output_folder)
    return cohort_coefficients(cohort_df)


def fit_and_score_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Fit preprocessing and a balanced logistic regression on numeric and marker features, then score intake cases."""
    classifier = Classifier(presets.BALANCED_LOGISTIC, presets.CLINICAL_FEATURES)
    model = _run_on_cohort(
        spark,
        folder,
        lambda cohort_df: classifier.fit(filter_valid_labels(cohort_df, OUTCOME)),
    )
    intake_df = deduplicate_submissions(
        read_table(spark, folder, "intake_cases"),
        [KEY_COLUMN, *MARKERS, *NUMERIC_COLUMNS],
    )
    return model.transform(intake_df).select(
        "intake_id", KEY_COLUMN, "score", "prediction"
    )


def fit_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a `Pipeline` of mode imputation and balanced logistic regression on the train split, and score every case."""
    cases_df = _run_on_cohort(
        spark,
        folder,
        lambda cohort_df: train_val_test_split(
            filter_valid_labels(cohort_df, OUTCOME), KEY_COLUMN
        ),
    )
    stages = [
        ModeImputer(MARKERS),
        Classifier(presets.BALANCED_LOGISTIC, presets.MARKER_FEATURES),
    ]
    model = Pipeline(stages=stages).fit(cases_df.filter("split = 'train'"))
    return model.transform(cases_df).select(
        KEY_COLUMN, "split", "label", "score", "prediction"
    )


def gbt(spark: SparkSession, folder: str) -> DataFrame:
    """Train 200 gradient-boosted trees on the train split's markers, and score every case."""
    return _scored_cases(
        *_fit_on_train(spark, folder, presets.BOOSTED), predict_above()
    )


def gbt_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Train the boosted trees on age and node count as well as the markers, and score every case."""
    return _scored_cases(
        *_fit_on_train(spark, folder, presets.CLINICAL_BOOSTED), predict_above()
    )


def save_and_reload_models(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole cohort with each model type, using both the in-memory model and its saved and reloaded copy."""
    output_folder = new_work_folder(spark, "models")
    cohort_df, holdout, fitted = _run_on_cohort(
        spark, folder, lambda df: (df, *train_clinical_models(df, output_folder))
    )
    unlabelled_df = with_label_problems(cohort_df, OUTCOME).filter("label IS NULL")
    cases_df = holdout.cases.unionByName(unlabelled_df, allowMissingColumns=True)
    in_memory_models = FittedModels(
        presets.CLINICAL_FEATURES,
        dict(enumerate(result.model for result in fitted.values())),
    )
    loaded_models = load_saved_models(
        spark, folder, f"{output_folder}/{CLINICAL_MODELS}"
    )
    scored_df = in_memory_models.score_with_all(cases_df).withColumnRenamed(
        "scores", "before"
    )
    return score_with_saved_models(scored_df, loaded_models).select(
        col("model_name").alias("model"),
        KEY_COLUMN,
        "split",
        "label",
        map_from_arrays(lit(list(fitted)), "before")[col("model_name")].alias(
            "score_fitted"
        ),
        col("score").alias("score_loaded"),
        predict_above().cast("int").alias("prediction"),
    )


def mlp_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Train the network with one hidden layer until its training loss plateaus, and score every case."""
    return _network_scores(
        *_fit_on_train(spark, folder, presets.BASELINE), predict_above()
    )


def mlp_l2_early_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Train the deeper network with an L2 penalty and early stopping on an inner hold-out, and score every case."""
    return _network_scores(
        *_fit_on_train(spark, folder, presets.REGULARISED), predict_above()
    )


def mlp_class_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Train the deeper network with balanced class weights, and score every case."""
    return _network_scores(
        *_fit_on_train(spark, folder, presets.CLASS_WEIGHTED), predict_above()
    )


def mlp_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Train the class-weighted network on the markers and the five interaction flags, and score every case."""
    holdout, fitted = _fit_on_train(spark, folder, presets.WITH_INTERACTIONS)
    return _network_scores(holdout, fitted, predict_above()).withColumn(
        "n_features", lit(len(fitted.model.encoder.names))
    )


def mlp_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Train the baseline network on age and node count as well as the markers, and score every case."""
    return _network_scores(
        *_fit_on_train(spark, folder, presets.CLINICAL_NETWORK), predict_above()
    )


def mlp_fixed_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Train the plain network for exactly 200 epochs, store each epoch's train and val loss, and score every case."""
    holdout, fitted = _fit_on_train(spark, folder, presets.FIXED_EPOCHS)
    Output(spark, new_work_folder(spark, "training-history")).write_parquet(
        holdout_plan.history_table(spark, fitted.model)
    )
    return _network_scores(holdout, fitted, predict_at_or_above())


def mlp_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """Train the deeper network with dropout and early stopping on the val loss, and score every case."""
    return _network_scores(
        *_fit_on_train(spark, folder, presets.DROPOUT), predict_at_or_above()
    )


def mlp_dropout_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Train the dropout network with balanced class weights, and score every case."""
    return _network_scores(
        *_fit_on_train(spark, folder, presets.DROPOUT_WEIGHTED), predict_at_or_above()
    )


def loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Report the baseline network's training loss per epoch, up to the epoch at which it stops."""
    _, fitted = _fit_on_train(spark, folder, presets.BASELINE)
    return holdout_plan.loss_curve(spark, fitted.model)


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report the plain network's loss and metrics on train and val at the end of each of its 200 epochs."""
    _, fitted = _fit_on_train(spark, folder, presets.FIXED_EPOCHS)
    return holdout_plan.history_table(spark, fitted.model).drop("stale")


def resume_training(spark: SparkSession, folder: str) -> DataFrame:
    """Score every case with an uninterrupted dropout fit and with one resumed from a checkpoint after epoch 10."""
    network = presets.DROPOUT_NETWORK
    features = presets.MARKER_FEATURES
    holdout = _run_on_cohort(spark, folder, holdout_plan.split_cohort)
    examples = holdout.examples(features)
    checkpoint_folder = new_work_folder(spark, "training-state")

    def interrupt_and_resume() -> TrainingRun:
        fit_resumably(
            network,
            examples,
            features,
            checkpoint_folder,
            stop_after=INTERRUPTED_AFTER_EPOCH,
        )
        return fit_resumably(network, examples, features, checkpoint_folder)

    uninterrupted, resumed = run_concurrently(
        spark, lambda: network.fit(examples, features), interrupt_and_resume
    )
    scored_df = resumed.fitted.score(
        uninterrupted.score(holdout.cases).withColumnRenamed("score", "score_straight")
    )
    return scored_df.select(
        KEY_COLUMN,
        "split",
        "label",
        "score_straight",
        col("score").alias("score_resumed"),
        lit(uninterrupted.model.iterations).alias("epochs_straight"),
        lit(resumed.fitted.model.iterations).alias("epochs_resumed"),
        lit(resumed.first_epoch).alias("resumed_at"),
    )
