"""Evaluate model configurations with a holdout split or repeated cross-validation.

Both aggregate case counts by features, label and split role, in one scan per feature set. All fits, thresholds and
metrics are computed from those counts; the cases are rescanned only when per-case scores are requested.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from cohortspark.functions.metrics import (
    CONFUSION_CELLS,
    DEFAULT_THRESHOLD,
    METRICS,
    predict_above,
    predict_at_or_above,
)
from cohortspark.models.encoding import Features
from cohortspark.models.fitted import FitResult
from cohortspark.models.learner import (
    DEFAULT_FIT_ID,
    Learner,
    balance_classes,
    aggregate_examples,
)
from cohortspark.operators import splits
from cohortspark.operators.labels import require_columns
from cohortspark.operators.lookup import join_lookup
from cohortspark.operators.profile import count_combinations
from cohortspark.operators.thresholds import (
    select_threshold_metrics,
    evaluate_thresholds,
    tune_threshold,
)
from cohortspark.runtime import (
    collect_bounded,
    create_local_dataframe,
    map_concurrently,
    materialize,
    materialize_columnar,
)


class FitConfig(NamedTuple):
    """The settings that determine a fitted model. Specs with equal fit configs share their fits."""

    learner: Learner
    features: Features
    balanced: bool

    def fit(self, examples: DataFrame) -> FitResult:
        """Train on unweighted examples, applying class weights first if `balanced` is set."""
        return self.learner.fit(
            balance_classes(examples) if self.balanced else examples, self.features
        )


@dataclass(frozen=True)
class ModelSpec:
    """A named model configuration.

    `use_class_weight` passes balanced weights to the learner, unless `class_weight_in_model` indicates that it
    balances classes internally. `tune_threshold` replaces the 0.5 threshold with the one that maximizes F1.
    """

    name: str
    learner: Learner
    features: Features
    use_class_weight: bool = False
    class_weight_in_model: bool = False
    tune_threshold: bool = False

    @property
    def recipe(self) -> FitConfig:
        """The part of the configuration that affects training."""
        return FitConfig(
            self.learner,
            self.features,
            self.use_class_weight and not self.class_weight_in_model,
        )

    def tuned(self, name: str) -> Self:
        """Return a copy named `name` with threshold tuning enabled."""
        return replace(self, name=name, tune_threshold=True)


@dataclass(frozen=True)
class Holdout:
    """Labelled `cases` with their `split` assignment, and their `counts` by split, features and label."""

    cases: DataFrame
    counts: DataFrame

    @classmethod
    def split(
        cls, cases: DataFrame, key: str, columns: Sequence[str], seed: int = splits.SEED
    ) -> Self:
        """Create a 70/15/15 train/validation/test split for models that use `columns` as features."""
        require_columns(cases, [key, *columns])
        cases = splits.train_val_test_split(cases, key, seed=seed).withColumn(
            "fit", lit(DEFAULT_FIT_ID)
        )
        return cls(
            cases,
            materialize(count_combinations(cases, ["fit", "split", *columns, "label"])),
        )

    def examples(self, features: Features) -> DataFrame:
        """Return the train and validation cases as unweighted examples, excluding test cases."""
        train_count, val_count = (
            expr(f"IF(split = '{name}', cases, 0)") for name in ("train", "val")
        )
        return aggregate_examples(
            self.counts, features, cases=train_count, val_cases=val_count
        )

    def fit(self, spec: ModelSpec) -> FitResult:
        """Train one model spec on the train split."""
        return spec.recipe.fit(self.examples(spec.features))

    def fit_all(self, specs: Sequence[ModelSpec]) -> dict[str, FitResult]:
        """Train several model specs concurrently and return the results by name."""
        return dict(
            zip(
                (spec.name for spec in specs),
                map_concurrently(self.cases.sparkSession, self.fit, specs),
            )
        )

    def case_scores(self, fit_result: FitResult) -> DataFrame:
        """Return every case with its `score`."""
        if fit_result.features.numeric:
            return fit_result.score(self.cases)
        return _score_distinct_combinations(
            fit_result.score, self.cases, self.counts, fit_result.features.columns
        )

    def held_out_scores(self, models: Mapping[str, FitResult]) -> DataFrame:
        """Return the number of validation and test `cases` by `model`, `split`, `label` and `score`."""
        held_out_df = self.counts.filter("split != 'train'")
        scored_dfs = (
            model.score(held_out_df).withColumn("model", lit(name))
            for name, model in models.items()
        )
        return materialize(
            reduce(DataFrame.unionByName, scored_dfs).select(
                "model", "split", "label", "score", "cases"
            )
        )


class CrossValidation:
    """Fits `specs` on every fold of a repeated stratified k-fold split of labelled `cases`.

    All specs share the same folds, and preprocessing and class weights are learned separately for each fit.
    A spec with threshold tuning is fitted twice per fold: once with the fold's tuning cases held out to
    select the threshold, and once on all training cases to score the test cases.
    """

    def __init__(
        self,
        cases: DataFrame,
        key: str,
        specs: Sequence[ModelSpec],
        folds: int = 5,
        repeats: int = 5,
        seed: int = splits.SEED,
    ):
        if len({spec.name for spec in specs}) != len(specs):
            raise ValueError("Every model configuration needs a name of its own.")
        columns = list(
            dict.fromkeys(name for spec in specs for name in spec.features.columns)
        )
        require_columns(cases, [key, *columns, "label"])
        tuning_fraction = (
            splits.TUNING_SHARE if any(spec.tune_threshold for spec in specs) else None
        )
        self.specs = list(specs)
        self.folds = folds
        self.repeats = repeats
        self.assigned = splits.repeated_stratified_kfold(
            cases.select(key, *columns, "label"),
            key,
            folds,
            repeats,
            seed,
            tuning_fraction,
        )
        feature_sets = {
            frozenset(spec.features.columns): spec.features for spec in specs
        }
        self._counts = dict(
            zip(
                feature_sets,
                map_concurrently(
                    cases.sparkSession, self._count_roles, feature_sets.values()
                ),
            )
        )
        # Learners may not be hashable, so deduplicate fit configs by equality.
        configs = [spec.recipe for spec in specs]
        self._recipes = [
            config
            for index, config in enumerate(configs)
            if config not in configs[:index]
        ]
        self._fitted = map_concurrently(cases.sparkSession, self._fit, self._recipes)

    def scores(self) -> DataFrame:
        """Return `assigned` with a struct per spec: the case's out-of-fold `score`, `threshold` and `prediction`."""
        cases = self.assigned.withColumn(
            "fit", expr(f"repeat_no * {self.folds} + fold_no")
        )
        for columns, spec_group in groupby(
            self.specs, lambda spec: spec.features.columns
        ):
            specs = list(spec_group)
            if any(spec.features.numeric for spec in specs):
                cases = self._with_outcomes(specs, cases)
            else:
                test_counts = self._counts[frozenset(columns)].filter("tested > 0")
                test_counts = test_counts.withColumnsRenamed(
                    {"fold": "fit", "tested": "cases"}
                )
                cases = _score_distinct_combinations(
                    partial(self._with_outcomes, specs), cases, test_counts, columns
                )
        return cases.drop("fit")

    def fold_metrics(self) -> DataFrame:
        """Return the threshold, confusion counts and metrics for each `model`, `repeat_no` and `fold_no`."""
        materialize_fn = (
            materialize_columnar
            if any(spec.features.numeric for spec in self.specs)
            else materialize
        )
        scored_df = materialize_fn(
            reduce(DataFrame.union, map(self._scored_counts, range(len(self._recipes))))
        )
        models_df = create_local_dataframe(
            scored_df.sparkSession,
            [
                (spec.name, self._recipes.index(spec.recipe), spec.tune_threshold)
                for spec in self.specs
            ],
            "model string, recipe int, is_tuned boolean",
        )
        evaluated_df = (
            evaluate_thresholds(
                scored_df, ["recipe", "fold"], col("is_tuning"), "cases"
            )
            .join(broadcast(models_df), "recipe")
            .selectExpr(
                "*",
                f"int(fold DIV {self.folds}) AS repeat_no",
                f"fold % {self.folds} AS fold_no",
            )
        )
        group_cols = ["model", "repeat_no", "fold_no"]
        metrics_df = select_threshold_metrics(
            evaluated_df, group_cols, expr("IF(is_tuned, tuned, untuned)")
        )
        return metrics_df.select(
            *group_cols, "n", "threshold", *CONFUSION_CELLS, *METRICS
        )

    def _count_roles(self, features: Features) -> DataFrame:
        """Count test, tuning and fitting cases by `fold` (numbered across repeats), `features` and label.

        Numeric features make nearly every case distinct, so a repeat's folds are shuffled and materialized as one row.
        """
        agg_exprs, fold_exprs = ["count(*) AS cases"], []
        for fold in range(self.folds):
            is_tuning = (
                f"substr(roles, {fold + 1}, 1) = '{splits.TUNING}'"
                if "roles" in self.assigned.columns
                else "false"
            )
            agg_exprs += [
                f"count_if(fold_no = {fold}) AS _tested_{fold}",
                f"count_if({is_tuning}) AS _tuning_{fold}",
            ]
            fold_exprs.append(
                f"repeat_no * {self.folds} + {fold}, _tested_{fold}, _tuning_{fold}, "
                f"cases - _tested_{fold} - _tuning_{fold}"
            )
        materialize_fn = materialize_columnar if features.numeric else materialize
        counts = materialize_fn(
            self.assigned.groupBy("repeat_no", *features.columns, "label").agg(
                *map(expr, agg_exprs)
            )
        )
        unpivot_expr = expr(
            f"stack({self.folds}, {', '.join(fold_exprs)}) AS (fold, tested, tuning, fitting)"
        )
        return counts.select(*features.columns, "label", unpivot_expr)

    def _tunes(self, config: FitConfig) -> bool:
        return any(spec.tune_threshold and spec.recipe == config for spec in self.specs)

    def _per_fit(
        self, config: FitConfig, final_count_expr: str, tuning_count_expr: str
    ) -> DataFrame:
        """Return counts for each fold's final fit (ID = fold) and any tuning fit (ID = total folds + fold)."""
        fit_structs = [
            f"struct(fold AS fit, false AS is_tuning, {final_count_expr} AS cases)"
        ]
        if self._tunes(config):
            id_offset = self.folds * self.repeats
            fit_structs.append(
                f"struct({id_offset} + fold AS fit, true AS is_tuning, {tuning_count_expr} AS cases)"
            )
        counts = self._counts[frozenset(config.features.columns)]
        return counts.selectExpr(
            "*", f"inline(array({', '.join(fit_structs)}))"
        ).filter("cases > 0")

    def _fit(self, config: FitConfig) -> FitResult:
        train_df = self._per_fit(config, "fitting + tuning", "fitting")
        # Rows are already distinct within a fit, so they can be used as examples without re-aggregating.
        fit_id, weight, val_cases = map(
            expr, ("bigint(fit) AS fit", "1D AS weight", "0L AS val_cases")
        )
        return config.fit(
            train_df.select(
                fit_id, *config.features.columns, "label", weight, "cases", val_cases
            )
        )

    def _scored_counts(self, config_index: int, condition: str = "true") -> DataFrame:
        held_out_df = self._per_fit(
            self._recipes[config_index], "tested", "tuning"
        ).filter(condition)
        scored_df = self._fitted[config_index].score(held_out_df)
        return scored_df.select(
            lit(config_index).alias("recipe"),
            "fold",
            "is_tuning",
            "label",
            "score",
            "cases",
        )

    def _with_outcomes(self, specs: Sequence[ModelSpec], df: DataFrame) -> DataFrame:
        for spec in specs:
            config_index = self._recipes.index(spec.recipe)
            threshold = (
                self._tuned_threshold(config_index)
                if spec.tune_threshold
                else lit(DEFAULT_THRESHOLD)
            )
            predicted = (
                predict_at_or_above(threshold)
                if spec.tune_threshold
                else predict_above(threshold)
            )
            result = struct(
                "score",
                threshold.alias("threshold"),
                predicted.cast("int").alias("prediction"),
            )
            df = (
                self._fitted[config_index]
                .score(df)
                .withColumn(spec.name, result)
                .drop("score")
            )
        return df

    def _tuned_threshold(self, config_index: int) -> Column:
        """Return an expression that looks up the tuned threshold for the fold in each row's `fit` column."""
        tuned_df = tune_threshold(
            materialize(self._scored_counts(config_index, "is_tuning")),
            ["fold"],
            count="cases",
        )
        folds = range(self.folds * self.repeats)
        thresholds = {
            row["fold"]: row["threshold"]
            for row in collect_bounded(tuned_df, len(folds), "thresholds")
        }
        return lit([thresholds.get(fold) for fold in folds]).cast("array<double>")[
            col("fit")
        ]


def _score_distinct_combinations(
    score_fn: Callable[[DataFrame], DataFrame],
    cases: DataFrame,
    counts: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Score only the distinct fit and feature combinations in `counts`, then join the results back to `cases`."""
    join_keys = ["fit", *columns]
    return join_lookup(
        cases,
        score_fn(counts.groupBy(*join_keys).agg(F.sum("cases").alias("uses"))),
        join_keys,
    )
