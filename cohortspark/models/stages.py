"""Preprocessing and classification as `pyspark.ml` stages, to use alone or in a `Pipeline`.

Each estimator learns only from the rows passed to `fit`. The fitted preprocessing stages are plain column
expressions, so they need no shuffle and support streaming DataFrames. Fitted stages can be saved and loaded.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark import ml
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, coalesce, col, concat, lit, size, when

from cohortspark.functions.metrics import predict_above
from cohortspark.functions.values import finite_or_null, indicators, is_missing
from cohortspark.models.encoding import Encoder, Features, NumericInput
from cohortspark.models.fitted import FitResult, FittedModels, Model
from cohortspark.models.learner import DEFAULT_FIT_ID, Learner, aggregate_examples
from cohortspark.operators.statistics import (
    approximate_medians,
    category_statistics,
    exact_medians,
    column_modes,
)
from cohortspark.runtime import collect_bounded


class FittedStage(ml.Model, DefaultParamsWritable, DefaultParamsReadable):
    """Base class for stages that store their fitted state in a single JSON `Param`, which `save` persists."""

    state = Param(Params._dummy(), "state", "what the stage has learned, as JSON")

    def __init__(self, learned: Mapping | None = None):
        super().__init__()
        self.set(self.state, json.dumps(learned))

    @property
    def learned(self) -> dict:
        """The fitted state, deserialised to plain lists and dictionaries."""
        return json.loads(self.getOrDefault(self.state))


class ColumnEstimator(ml.Estimator):
    """Base class for estimators that compute statistics for each of `columns`."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = tuple(columns)

    def _fetch(self, statistics: DataFrame, statistic_name: str) -> dict:
        rows = collect_bounded(statistics, len(self.columns), "column statistics")
        return dict.fromkeys(self.columns) | {
            row["column_name"]: row[statistic_name] for row in rows
        }


class ModeImputerModel(FittedStage):
    """Model fitted by `ModeImputer`. Stores each column's mode as a string."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_cols = {}
        for name, mode in self.learned.items():
            field = dataset.schema[name]
            imputed_cols[name] = when(
                is_missing(field), lit(mode).cast(field.dataType)
            ).otherwise(col(name))
        return dataset.withColumns(imputed_cols)


class ModeImputer(ColumnEstimator):
    """Imputes nulls with the mode, breaking ties by smallest value. All-null columns stay null."""

    def _fit(self, dataset: DataFrame) -> ModeImputerModel:
        return ModeImputerModel(
            self._fetch(column_modes(dataset, self.columns), "mode")
        )


class MedianImputerModel(FittedStage):
    """Model fitted by `MedianImputer`. Stores each column's median."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_cols = {
            name: coalesce(finite_or_null(name), lit(median))
            for name, median in self.learned.items()
        }
        return dataset.withColumns(
            imputed_cols
            | {f"{name}_filled": finite_or_null(name).isNull() for name in imputed_cols}
        )


class MedianImputer(ColumnEstimator):
    """Imputes null, NaN and infinite values with the median, and flags them in `<column>_filled`.

    The `approximate` median takes one scan instead of several, with a relative rank error of at most 0.01%.
    """

    def __init__(self, columns: Sequence[str], approximate: bool = False):
        super().__init__(columns)
        self.approximate = approximate

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        compute_medians = approximate_medians if self.approximate else exact_medians
        return MedianImputerModel(
            self._fetch(compute_medians(dataset, self.columns), "median")
        )


class StandardScalerModel(FittedStage):
    """Model fitted by `StandardScaler`. Stores the `NumericInput` fields for each column with observed values."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        null_col = lit(None).cast("double")
        scaled_cols = {
            name: NumericInput(*entry).column() if entry else null_col
            for name, entry in self.learned.items()
        }
        return dataset.withColumns(scaled_cols)


class StandardScaler(ColumnEstimator):
    """Imputes with the median, centres, and divides by the population standard deviation (1 for a constant column)."""

    def _fit(self, dataset: DataFrame) -> StandardScalerModel:
        inputs = (
            Preprocessor(Features(numeric=self.columns))
            .fit(dataset)
            .encoder.numeric_inputs
        )
        return StandardScalerModel(
            dict.fromkeys(self.columns) | {entry.name: entry for entry in inputs}
        )


class OneHotEncoderModel(FittedStage):
    """Model fitted by `OneHotEncoder`. Stores each column's categories."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        categories = self.learned
        vectors = (
            indicators(col(name).cast("string"), values or [], "int")
            for name, values in categories.items()
        )
        non_null_count = sum(col(name).isNotNull().cast("int") for name in categories)
        encoded_df = dataset.withColumn("indicators", concat(*vectors))
        return encoded_df.withColumn(
            "n_unseen", non_null_count - size(array_remove("indicators", 0))
        )


class OneHotEncoder(ColumnEstimator):
    """Adds `indicators`, with one element per fitted category, and `n_unseen`. Nothing is imputed or dropped."""

    def _fit(self, dataset: DataFrame) -> OneHotEncoderModel:
        return OneHotEncoderModel(
            self._fetch(category_statistics(dataset, self.columns), "categories")
        )


class PreprocessorModel(FittedStage):
    """Adds the `features` array column; `encoder.names` gives the feature name at each index."""

    @property
    def encoder(self) -> Encoder:
        """The fitted feature encoder."""
        return Encoder.from_record(self.learned)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encoder.with_vector(
            dataset, Features.from_record(self.learned["features"])
        )


class Preprocessor(ml.Estimator):
    """Fits the same imputation, scaling and encoding of `features` that every learner uses."""

    def __init__(self, features: Features):
        super().__init__()
        self.features = features

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        statistics = collect_bounded(
            self.features.statistics(dataset),
            len(self.features.columns),
            "column statistics",
        )
        encoder = Encoder.from_statistics(self.features, statistics)
        return PreprocessorModel(
            {"features": asdict(self.features), **encoder.to_record()}
        )


class ClassifierModel(FittedStage):
    """Adds `score` and `prediction` (1 if `score` > 0.5) to raw rows. Regressions, trees and networks can be saved."""

    def __init__(self, fitted: FitResult | None = None):
        super().__init__()
        self._fitted = fitted

    @property
    def fitted(self) -> FitResult:
        """The learner's fit result, restored lazily if the stage was loaded from storage."""
        if self._fitted is None:
            features = Features.from_record(self.learned["features"])
            self._fitted = FittedModels(
                features, {DEFAULT_FIT_ID: Model.from_record(self.learned)}
            )
        return self._fitted

    def write(self) -> MLWriter:
        if not isinstance(self.fitted, FittedModels):
            raise ValueError(
                f"{type(self.fitted).__name__} cannot be saved as a stage."
            )
        self.set(
            self.state,
            json.dumps(
                {
                    "features": asdict(self.fitted.features),
                    **self.fitted.model.to_record(),
                }
            ),
        )
        return super().write()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.fitted.score(
            dataset.withColumn("fit", lit(DEFAULT_FIT_ID))
        ).drop("fit")
        return scored_df.withColumn("prediction", predict_above().cast("int"))


class Classifier(ml.Estimator):
    """Fits preprocessing and `learner` together on rows with a `label`, optionally weighted by a column."""

    def __init__(self, learner: Learner, features: Features, weight: str | None = None):
        super().__init__()
        self.learner = learner
        self.features = features
        self.weight = weight

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        examples = aggregate_examples(
            dataset, self.features, weight=col(self.weight) if self.weight else None
        )
        return ClassifierModel(self.learner.fit(examples, self.features))
