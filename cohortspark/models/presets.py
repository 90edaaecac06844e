"""Preset feature sets, learners and model specs for the cohort studies."""

from dataclasses import replace

from pyspark.sql import DataFrame

from cohortspark.domain import INTERACTIONS, MARKERS, NUMERIC_COLUMNS
from cohortspark.models.descent import GradientDescent
from cohortspark.models.encoding import Features
from cohortspark.models.logistic import LogisticRegression
from cohortspark.models.network import Network, EarlyStopping
from cohortspark.models.trees import BoostedTrees
from cohortspark.models.validation import ModelSpec
from cohortspark.runtime import collect_bounded

MAX_SPECS = 1_000

MARKER_FEATURES = Features(categorical=MARKERS)
INTERACTION_FEATURES = Features(categorical=MARKERS, flags=INTERACTIONS)
CLINICAL_FEATURES = Features(categorical=MARKERS, numeric=NUMERIC_COLUMNS)

BASELINE_NETWORK = Network(
    GradientDescent(hidden=(16,), batch_l2=0.0001, batch_size=200),
    max_epochs=400,
    stopping=EarlyStopping("train_loss", patience=11, min_gain=0.0001, keep_best=False),
)
L2_NETWORK = Network(
    GradientDescent(hidden=(32, 16), batch_l2=0.01, batch_size=200),
    max_epochs=600,
    stopping=EarlyStopping("holdout_accuracy", patience=21, min_gain=0.0001),
)
FIXED_EPOCHS_NETWORK = Network(
    GradientDescent(hidden=(16,), batch_size=32, epsilon=1e-7, random_bias=False),
    max_epochs=200,
)
DROPOUT_NETWORK = Network(
    replace(
        FIXED_EPOCHS_NETWORK.descent,
        hidden=(32, 16),
        dropout=(0.3, 0.2),
        hidden_l2=0.001,
    ),
    max_epochs=400,
    stopping=EarlyStopping("val_loss", patience=20),
)
BALANCED_LOGISTIC = LogisticRegression(l2=1.0, balanced=True, max_iterations=1_000)
BOOSTED_TREES = BoostedTrees(trees=200, depth=3, learning_rate=0.05)

# Valid values for the `learner` column of a `model_specs` table.
LEARNERS = {
    "mlp_baseline": BASELINE_NETWORK,
    "mlp_l2_early_stop": L2_NETWORK,
    "logreg_balanced": BALANCED_LOGISTIC,
    "gbt": BOOSTED_TREES,
}

BASELINE = ModelSpec("baseline", BASELINE_NETWORK, MARKER_FEATURES)
REGULARISED = ModelSpec("imp1_l2", L2_NETWORK, MARKER_FEATURES)
CLASS_WEIGHTED = ModelSpec(
    "imp2_cw", L2_NETWORK, MARKER_FEATURES, use_class_weight=True
)
WITH_INTERACTIONS = ModelSpec(
    "interact_cw", L2_NETWORK, INTERACTION_FEATURES, use_class_weight=True
)
LOGISTIC = ModelSpec(
    "logreg_cw", BALANCED_LOGISTIC, MARKER_FEATURES, class_weight_in_model=True
)
BOOSTED = ModelSpec("gbt", BOOSTED_TREES, MARKER_FEATURES)

# One spec per model type, using both the numeric features and the markers.
CLINICAL_LOGISTIC = ModelSpec(
    "logreg", BALANCED_LOGISTIC, CLINICAL_FEATURES, class_weight_in_model=True
)
CLINICAL_BOOSTED = ModelSpec("gbt", BOOSTED_TREES, CLINICAL_FEATURES)
CLINICAL_NETWORK = ModelSpec("mlp", BASELINE_NETWORK, CLINICAL_FEATURES)

FIXED_EPOCHS = ModelSpec("baseline", FIXED_EPOCHS_NETWORK, MARKER_FEATURES)
DROPOUT = ModelSpec("imp1_l2_dropout", DROPOUT_NETWORK, MARKER_FEATURES)
DROPOUT_WEIGHTED = ModelSpec(
    "imp2_classweighted", DROPOUT_NETWORK, MARKER_FEATURES, use_class_weight=True
)

# Maps each threshold-tuned variant to the base model whose scores it reuses.
TUNED_VARIANTS = {
    "imp3_thr_tuned_l2": REGULARISED.name,
    "imp4_full_stack": CLASS_WEIGHTED.name,
}

# Display order for the hold-out comparison: each tuned variant follows its base model.
COMPARISON_ORDER = (
    "baseline",
    "imp1_l2",
    "imp3_thr_tuned_l2",
    "imp2_cw",
    "imp4_full_stack",
)

# Specs to cross-validate when a study's input provides none.
DEFAULT_SPECS = (
    BASELINE,
    REGULARISED,
    CLASS_WEIGHTED,
    REGULARISED.tuned("imp3_thr_tuned_l2"),
    CLASS_WEIGHTED.tuned("imp4_full_stack"),
    LOGISTIC,
    BOOSTED,
    WITH_INTERACTIONS,
    WITH_INTERACTIONS.tuned("interact_thr"),
)


def specs_from_table(model_specs: DataFrame) -> list[ModelSpec]:
    """Build a `ModelSpec` from each row of a `model_specs` table, in display order."""
    rows = sorted(
        collect_bounded(model_specs, MAX_SPECS, "model configurations"),
        key=lambda row: row["model_rank"],
    )
    unknown = {row["learner"] for row in rows} - LEARNERS.keys()
    if unknown:
        raise ValueError(
            f"Unknown learners {sorted(unknown)}; choose among {sorted(LEARNERS)}."
        )
    return [
        ModelSpec(
            row["model"],
            LEARNERS[row["learner"]],
            INTERACTION_FEATURES if row["use_interactions"] else MARKER_FEATURES,
            row["use_class_weight"],
            row["class_weight_in_model"],
            row["tune_threshold"],
        )
        for row in rows
    ]
