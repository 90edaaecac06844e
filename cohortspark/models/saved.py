"""Tables of saved models: dense layers or trees with their preprocessing, one row per `model_name`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from cohortspark.functions.flags import Flag
from cohortspark.models.encoding import Features
from cohortspark.models.fitted import (
    MAX_SCORING_MODELS,
    PARAMETERS,
    FittedModels,
    Model,
)
from cohortspark.runtime import collect_bounded, create_local_dataframe

SAVED_MODELS_SCHEMA = f"model_name string, {PARAMETERS}"


def saved_models_table(spark: SparkSession, models: Mapping[str, Model]) -> DataFrame:
    """Serialise named models to a DataFrame that can be saved and used for scoring later."""
    records = [
        {"model_name": name, **model.to_record()} for name, model in models.items()
    ]
    return create_local_dataframe(spark, records, SAVED_MODELS_SCHEMA)


def score_with_saved_models(
    df: DataFrame, saved_models: DataFrame, flags: Sequence[Flag] = ()
) -> DataFrame:
    """Return one row per input row and saved model, adding `model_name` and `score`. Supports a streaming `df`.

    `flags` defines the interaction flags used as inputs by any of the models.
    """
    records = collect_bounded(saved_models, MAX_SCORING_MODELS, "saved models")
    if not records:
        raise ValueError("There is no saved model to score with.")
    models = dict(enumerate(map(Model.from_record, records)))
    encoders = [model.encoder for model in models.values()]
    categorical = {
        entry.name for encoder in encoders for entry in encoder.category_inputs
    }
    features = Features(
        categorical=tuple(sorted(categorical - {flag.name for flag in flags})),
        numeric=tuple(
            sorted(
                {entry.name for encoder in encoders for entry in encoder.numeric_inputs}
            )
        ),
        flags=tuple(flag for flag in flags if flag.name in categorical),
    )
    model_name_col = lit([record["model_name"] for record in records])[
        col("number")
    ].alias("model_name")
    scored_df = FittedModels(features, models).score_with_all(df)
    exploded_df = scored_df.select(
        *df.columns, posexplode("scores").alias("number", "score")
    )
    return exploded_df.select(*df.columns, model_name_col, "score")
