"""Fitted models: serialization to table rows and scoring of raw data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, expr, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from cohortspark.models.encoding import Encoder, Features
from cohortspark.models.inputs import FeatureMatrix
from cohortspark.operators.lookup import join_lookup
from cohortspark.runtime import collect_bounded, materialize, parallelism, ship_package
from cohortspark.sources.tables import MODEL_PARAMETERS

HISTORY_SCHEMA = "epoch int, split string, loss double, accuracy double, precision double, recall double, auc double, stale int"
PARAMETERS = f"{MODEL_PARAMETERS}, trees array<struct<inputs: array<int>, cuts: array<double>, leaves: array<double>>>"
MODEL_SCHEMA = (
    f"fit bigint, {PARAMETERS}, iterations int, history array<struct<{HISTORY_SCHEMA}>>"
)

# Up to MAX_SCORING_MODELS models are sent to every task. Above that, models are joined to their rows,
# with one copy per ROWS_PER_MODEL_COPY rows.
MAX_SCORING_MODELS = 2_000
ROWS_PER_MODEL_COPY = 100_000


class Layer(NamedTuple):
    """A dense layer: `weights[unit][input]` and `bias[unit]`."""

    weights: np.ndarray
    bias: np.ndarray

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Return pre-activations for `values[input][case]`, summed one input at a time as in `FeatureMatrix.times`."""
        outputs = np.repeat(self.bias[:, None], values.shape[1], axis=1)
        for weights, value in zip(self.weights.T, values, strict=True):
            outputs += weights[:, None] * value
        return outputs


class Tree(NamedTuple):
    """A complete binary tree in level order. Node i sends a row right if feature `inputs[i]` exceeds `cuts[i]`."""

    inputs: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def apply(self, x: FeatureMatrix) -> np.ndarray:
        """Return the leaf value for each row of `x`."""
        return self.leaves[find_leaf_indices(x, self.inputs, self.cuts)]


def find_leaf_indices(
    x: FeatureMatrix, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index, numbered left to right, in the complete `Tree` with the given splits."""
    goes_right = np.array(
        [
            x.exceeds(index, threshold)
            for index, threshold in zip(split_features, thresholds)
        ]
    ).ravel()
    row_indices = np.arange(len(x))
    node = np.zeros(len(x), dtype=np.intp)
    for _ in range(len(split_features).bit_length()):
        node = 2 * node + 1 + goes_right.take(node * len(x) + row_indices)
    return node - len(split_features)


@dataclass(frozen=True)
class Model:
    """A feature encoder plus a classifier: either ReLU layers (a single layer is a logistic regression) or trees."""

    encoder: Encoder
    layers: Sequence[Layer] = ()
    trees: Sequence[Tree] = ()
    iterations: int = 0
    history: Sequence[dict] = ()

    @classmethod
    def from_record(cls, record: Mapping) -> Self:
        """Deserialize a `MODEL_SCHEMA` row or a row of a saved model table."""
        return cls(
            Encoder.from_record(record),
            [
                Layer(*(np.array(layer[name], dtype=float) for name in Layer._fields))
                for layer in record["layers"]
            ],
            [
                Tree(*(np.array(tree[name]) for name in Tree._fields))
                for tree in record.get("trees") or ()
            ],
            record.get("iterations", 0),
            record.get("history", ()),
        )

    def to_record(self) -> dict:
        """Serialize the model to the columns of `MODEL_SCHEMA`, excluding `fit`."""
        return self.encoder.to_record() | {
            "layers": [_arrays_to_lists(layer) for layer in self.layers],
            "trees": [_arrays_to_lists(tree) for tree in self.trees],
            "iterations": self.iterations,
            "history": list(self.history),
        }

    def score(self, batch: pa.Table) -> np.ndarray:
        """Return the positive-class probability for each row of an Arrow batch."""
        x = self.encoder.inputs(batch)
        if self.trees:
            return sigmoid(sum(tree.apply(x) for tree in self.trees))
        first_layer, *remaining_layers = self.layers
        outputs = np.ascontiguousarray(
            (x.times(first_layer.weights.T) + first_layer.bias).T
        )
        for layer in remaining_layers:
            outputs = layer.apply(np.maximum(outputs, 0))
        return sigmoid(outputs[0])


class FitResult(Protocol):
    """The result of training a learner: one model per `fit` value in its examples."""

    features: Features

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column with the positive-class probability from the model for each row's `fit`."""


@dataclass(frozen=True)
class FittedModels:
    """In-memory `Model`s keyed by fit ID."""

    features: Features
    models: Mapping[int, Model]

    @classmethod
    def collect(cls, features: Features, table: DataFrame) -> Self:
        """Collect a `MODEL_SCHEMA` table to the driver."""
        records = collect_bounded(table, MAX_SCORING_MODELS, "models to score with")
        return cls(
            features, {record["fit"]: Model.from_record(record) for record in records}
        )

    @property
    def model(self) -> Model:
        """The only model. Requires exactly one fit."""
        (model,) = self.models.values()
        return model

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column. This is a narrow transformation, so it needs no shuffle and supports streaming."""
        ship_package(df.sparkSession)
        models = self.models

        @arrow_udf("double")
        def predict_proba(batch: pa.Array) -> pa.Array:
            distinct, inverse = _deduplicate_rows(pa.Table.from_struct_array(batch))
            fit_ids = distinct["fit"].to_numpy()
            scores = np.empty(distinct.num_rows)
            for fit_id in np.unique(fit_ids):
                scores[fit_ids == fit_id] = models[fit_id].score(
                    distinct.filter(fit_ids == fit_id)
                )
            return pa.array(scores[inverse])

        return df.withColumn(
            "score", predict_proba(struct("fit", *self.features.readable(df)))
        )

    def score_with_all(self, df: DataFrame) -> DataFrame:
        """Add a `scores` array with one entry per model, in order. Each row is serialized to Python only once."""
        ship_package(df.sparkSession)
        models = list(self.models.values())

        @arrow_udf("array<double>")
        def predict_proba_all(batch: pa.Array) -> pa.Array:
            distinct, inverse = _deduplicate_rows(pa.Table.from_struct_array(batch))
            scores = np.column_stack([model.score(distinct) for model in models])[
                inverse
            ]
            return pa.ListArray.from_arrays(
                np.arange(len(inverse) + 1, dtype=np.int32) * len(models),
                scores.ravel(),
            )

        return df.withColumn(
            "scores", predict_proba_all(struct(*self.features.readable(df)))
        )


@dataclass(frozen=True)
class ModelTable:
    """Any number of models, held in a materialized `table` with `fit` and `PARAMETERS` columns."""

    features: Features
    table: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column, null where the `fit` has no model. Large fits are salted across tasks to avoid skew."""
        spark = df.sparkSession
        ship_package(spark)
        sizes = materialize(df.groupBy("fit").agg(expr("count(*) AS uses")))
        sizes = sizes.withColumn("copies", ceil(col("uses") / ROWS_PER_MODEL_COPY))
        num_tasks = max(
            parallelism(spark),
            (sizes.agg(F.sum("uses")).first()[0] or 0) // (10 * ROWS_PER_MODEL_COPY),
        )
        packed = df.select(
            "fit",
            struct("*").alias("row"),
            struct(*self.features.readable(df)).alias("x"),
        )
        rows = join_lookup(packed, sizes, ["fit"]).withColumn(
            "copy", expr("pmod(xxhash64(row), copies)")
        )
        models = self.table.join(sizes, "fit").withColumn(
            "copy", expr("explode(sequence(0, copies - 1))")
        )

        def score_group(batch: pa.Table, model: pa.Table) -> pa.Table:
            scores = pa.nulls(len(batch), pa.float64())
            if len(batch) and len(model):
                scores = Model.from_record(model.to_pylist()[0]).score(
                    pa.Table.from_struct_array(batch["x"])
                )
            return pa.table({"row": batch["row"], "score": scores})

        rows, models = (
            side.withColumn("fit", col("fit").cast("long"))
            .repartition(num_tasks, "fit", "copy")
            .groupBy("fit", "copy")
            for side in (rows, models)
        )
        schema = StructType([packed.schema["row"], StructField("score", DoubleType())])
        return (
            rows.cogroup(models)
            .applyInArrow(score_group, schema)
            .select("row.*", "score")
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + e^-x). Overflow in the exponential is ignored because it correctly yields 0."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def _deduplicate_rows(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return a batch's distinct rows and each row's index into them. Categorical data has many duplicate rows."""

    def factorize(values: pa.Array) -> np.ndarray:
        return (
            pc.dictionary_encode(values, null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )

    inverse = np.zeros(table.num_rows, dtype=np.int64)
    for column in table.columns:
        inverse = factorize(
            pa.array(inverse * table.num_rows + factorize(column.combine_chunks()))
        )
    return table.take(np.unique(inverse, return_index=True)[1]), inverse


def _arrays_to_lists(arrays: NamedTuple) -> dict:
    return {name: values.tolist() for name, values in arrays._asdict().items()}
