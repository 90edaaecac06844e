"""Queries that score new cases and the cohort with saved models and rule-based classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortspark.domain import INTERACTIONS, MARKERS, NUMERIC_COLUMNS, OUTCOME
from cohortspark.functions.metrics import CONFUSION_CELLS, predict_at_or_above
from cohortspark.models.saved import score_with_saved_models
from cohortspark.operators.labels import filter_valid_labels
from cohortspark.operators.metrics import (
    classification_report,
    compute_classification_metrics,
)
from cohortspark.operators.profile import count_combinations
from cohortspark.plans.intake import score_submissions
from cohortspark.queries.evaluation import metric_block_sql
from cohortspark.queries.profile import FLAG_COLUMNS_SQL, LABELLED_CASES_SQL
from cohortspark.runtime import (
    create_local_dataframe,
    materialize,
    materialize_columnar,
    new_work_folder,
)
from cohortspark.sources.outputs import Output
from cohortspark.sources.tables import read_table


def _scored_sql(source: str, passthrough_columns: str) -> str:
    numeric_entries = ", ".join(
        f"'{name}': CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"
        for name in NUMERIC_COLUMNS
    )
    categorical_entries = ", ".join(f"'{name}': {name}::VARCHAR" for name in MARKERS)
    return f"""
    WITH RECURSIVE forward AS (
        SELECT model_name, {passthrough_columns}, 0 AS depth,
            [(coalesce(numbers[i.name], i.fill) - i.mean) / i.sd FOR i IN numeric_inputs]
            || [(coalesce(texts[i.name], i.fill) = i.category)::DOUBLE FOR i IN category_inputs] AS x
        FROM (SELECT *, MAP {{{numeric_entries}}} AS numbers, MAP {{{categorical_entries}}} AS texts FROM {source}), saved_models
        UNION ALL
        SELECT model_name, {passthrough_columns}, depth + 1,
            list(greatest(list_dot_product(x, weights) + bias, CASE WHEN depth + 1 < n_layers THEN 0 END) ORDER BY unit)
        FROM forward JOIN (
            SELECT model_name, depth, n_layers, unnest(range(len(layer.bias))) AS unit,
                unnest(layer.weights) AS weights, unnest(layer.bias) AS bias
            FROM (SELECT model_name, len(layers) AS n_layers, unnest(range(len(layers))) AS depth,
                      unnest(layers) AS layer FROM saved_models)) USING (model_name, depth)
        GROUP BY ALL)
    SELECT model_name, {passthrough_columns}, 1 / (1 + exp(-x[1])) AS score
    FROM forward QUALIFY depth = max(depth) OVER (PARTITION BY model_name)"""


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Score every new case with each saved model, and predict its class at the default threshold."""
    return score_submissions(
        read_table(spark, folder, "intake_cases"),
        read_table(spark, folder, "saved_models"),
    )


PREDICT_PROBA_SQL = f"""
SELECT *, (score > 0.5)::INT AS prediction
FROM ({_scored_sql("(SELECT DISTINCT ON (intake_id) * FROM intake_cases)", "intake_id, case_id")})"""


def predict_label(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every new case with each saved model at the default threshold."""
    return predict_proba(spark, folder).drop("score")


PREDICT_LABEL_SQL = f"SELECT * EXCLUDE (score) FROM ({PREDICT_PROBA_SQL})"


def evaluate_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Score the labelled cohort with each saved model, and report its confusion matrix, F1 and ROC AUC."""
    labelled_df = filter_valid_labels(
        read_table(spark, folder, "cohort_cases"), OUTCOME
    )
    scored_df = score_with_saved_models(
        labelled_df, read_table(spark, folder, "saved_models"), INTERACTIONS
    )
    counts_df = materialize_columnar(
        count_combinations(scored_df, ["model_name", "label", "score"])
    )
    metrics_df = compute_classification_metrics(
        counts_df, ["model_name"], predict_at_or_above(), "cases"
    )
    return metrics_df.select("model_name", "n", *CONFUSION_CELLS, "f1", "roc_auc")


_SCORED_COHORT = _scored_sql(LABELLED_CASES_SQL, "case_id, label")

EVALUATE_SAVED_MODELS_SQL = f"""
SELECT * EXCLUDE (accuracy, precision, recall)
FROM ({metric_block_sql(f"({_SCORED_COHORT})", "model_name", "score >= 0.5")})"""


def metrics_from_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each interaction flag as a mortality classifier against a baseline that always predicts survival."""
    rules = {"always_survives": lit(False)} | {
        flag.name: flag.condition() for flag in INTERACTIONS
    }
    counts_df = count_combinations(
        filter_valid_labels(read_table(spark, folder, "cohort_cases"), OUTCOME),
        [*MARKERS, "label"],
    )
    # Add a zero-count row so every rule gets a metrics row even when the cohort has no labelled cases.
    counts_df = counts_df.union(
        create_local_dataframe(spark, [{"label": 0, "cases": 0}], counts_df.schema)
    )
    flagged_df = counts_df.withColumns(
        {name: rule.cast("int") for name, rule in rules.items()}
    )
    predictions_df = flagged_df.unpivot(
        ["label", "cases"], list(rules), "model", "prediction"
    )
    metrics_df = materialize(
        compute_classification_metrics(predictions_df, ["model"], count="cases")
    )
    Output(spark, new_work_folder(spark, "reports")).write_parquet(
        classification_report(metrics_df.filter("n > 0"), ["model"])
    )
    return metrics_df


_RULE_PREDICTIONS = f"""(
    UNPIVOT (SELECT {OUTCOME} AS label, 0 AS always_survives, {FLAG_COLUMNS_SQL}
             FROM cohort_cases WHERE label IN (0, 1))
    ON COLUMNS(* EXCLUDE label) INTO NAME model VALUE score)"""
METRICS_FROM_PREDICTIONS_SQL = f"""
SELECT * REPLACE (NULL::DOUBLE AS roc_auc) FROM ({metric_block_sql(_RULE_PREDICTIONS, "model")})"""
