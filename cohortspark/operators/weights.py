"""Balanced class weights: total count / (2 * class count), so that both classes have the same total weight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline, lit

from cohortspark.operators.lookup import join_lookup


def class_weights(
    df: DataFrame, by: Sequence[str] = (), amount: Column | None = None
) -> DataFrame:
    """Return the class size `n_class` and the `weight` of each `label` present in each group.

    `amount` is an optional per-row weight and defaults to 1.
    """
    return _class_weights(df, by, amount).drop("uses")


def with_class_weight(
    df: DataFrame,
    by: Sequence[str] = (),
    amount: Column | None = None,
    name: str = "weight",
) -> DataFrame:
    """Add a column with each row's class weight within its group."""
    weights_df = (
        _class_weights(df, by, amount).drop("n_class").withColumnRenamed("weight", name)
    )
    return join_lookup(df, weights_df, [*by, "label"])


def _class_weights(
    df: DataFrame, by: Sequence[str], amount: Column | None
) -> DataFrame:
    class_counts_sql = ", ".join(
        f"struct({label} AS label, sum(IF(label = {label}, _amount, 0)) AS n_class, count_if(label = {label}) AS uses)"
        for label in (0, 1)
    )
    return (
        df.withColumn("_amount", lit(1) if amount is None else amount)
        .groupBy(*by)
        .agg(
            expr(f"array({class_counts_sql}) AS classes"), expr("sum(_amount) AS total")
        )
        .select(*by, "total", inline("classes"))
        .filter("n_class > 0")
        .select(
            *by, "label", "n_class", expr("total / (2 * n_class) AS weight"), "uses"
        )
    )
