"""Merge per-attribute shard lines into one row per case, and audit what the merge discards.

`lines` comes from `Release.lines`. Deduplication keeps the first line per attribute and case, ordered by
file rank and then line number, even if its value is missing. It always uses an aggregation rather than
a window, so a case with millions of lines is reduced map-side before the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from cohortspark.functions.values import parse_binary
from cohortspark.operators.ranking import with_row_numbers


def append_files(lines: DataFrame) -> DataFrame:
    """Drop redelivered lines and number the rest from 0 within each attribute, in file and line order."""
    distinct_df = lines.drop("file_name").distinct()
    numbered_df = with_row_numbers(
        distinct_df, ["attribute"], struct("file_rank", "line_no"), "row_no", like=lines
    )
    return numbered_df.select("attribute", "row_no", "case_id", "value")


def attribute_table(lines: DataFrame, attribute: str) -> DataFrame:
    """Select `case_id` and the value for one attribute, naming the value column after the attribute."""
    return lines.filter(col("attribute") == attribute).select(
        "case_id", col("value").alias(attribute)
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the first line per attribute and case, with the number of distinct candidate lines in `n_lines`."""
    return (
        _drop_null_keys(lines)
        .distinct()
        .groupBy("attribute", "case_id")
        .agg(
            expr("min(struct(file_rank, line_no, file_name, value)) AS first"),
            expr("count(*) AS n_lines"),
        )
        .select(
            "attribute",
            "case_id",
            "first.file_name",
            "first.line_no",
            "first.value",
            "n_lines",
        )
    )


def build_wide_table(
    lines: DataFrame, attributes: Sequence[str], binary_attributes: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per case with the first value of each attribute, parsing `binary_attributes` as 0/1.

    Equivalent to deduplicating each attribute and joining the results, but needs only one shuffle.
    Duplicate deliveries cannot change a minimum, so it also works unchanged on a stream.
    """
    wide_df = (
        _drop_null_keys(lines)
        .groupBy("case_id")
        .agg(*(_first_line(name)["value"].alias(name) for name in attributes))
    )
    return wide_df.withColumns(
        {
            name: parse_binary(col(name))
            for name in attributes
            if name in binary_attributes
        }
    )


def find_conflicts(
    lines: DataFrame, binary_attributes: Sequence[str] = ()
) -> DataFrame:
    """Find the attribute and case pairs with a line whose value differs from the first line's.

    Values of `binary_attributes` are normalized first, so different spellings of one code do not conflict.
    """
    binary_code = when(
        col("attribute").isin(*binary_attributes),
        parse_binary(col("value")).cast("string"),
    )
    value_stats = (
        _drop_null_keys(lines)
        .distinct()
        .groupBy("attribute", "case_id", coalesce(binary_code, "value").alias("value"))
        .agg(
            expr("min(struct(file_rank, line_no)) AS place"),
            expr("count(*) AS n"),
            expr("collect_set(file_name) AS files"),  # Bounded by the manifest size.
        )
    )
    return (
        value_stats.select("*", posexplode("files").alias("file_no", "file_name"))
        .groupBy("attribute", "case_id")
        .agg(
            expr("min(struct(place, value, n)) AS kept"),
            expr("sum(IF(file_no = 0, n, 0)) AS n_lines"),
            expr("CAST(size(collect_set(file_name)) AS BIGINT) AS n_files"),
        )
        .selectExpr(
            "attribute",
            "case_id",
            "kept.value AS kept_value",
            "n_lines",
            "n_lines - kept.n AS n_differing",
            "n_files",
        )
        .filter("n_differing > 0")
    )


def compute_attribute_coverage(lines: DataFrame) -> DataFrame:
    """Count cases by the exact set of attributes they appear in."""
    case_attributes = (
        _drop_null_keys(lines)
        .groupBy("case_id")
        .agg(expr("sort_array(collect_set(attribute)) AS present"))
    )
    return case_attributes.groupBy(
        array_join("present", ",").alias("attributes"),
        size("present").alias("n_attributes"),
    ).agg(count("*").alias("n_cases"))


def validate_files(
    df: DataFrame, manifest: DataFrame, allowed_labels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute data quality counts for each file that was delivered or is listed in the small `manifest` table.

    `allowed_labels` maps each attribute to its valid labels. Counts that depend on the manifest are null for
    unlisted files.
    """
    is_allowed = lit(False)
    for attribute, labels in allowed_labels.items():
        is_allowed |= (col("attribute") == attribute) & col("label").isin(*labels)
    is_label_missing = expr("label IS NULL OR array_contains(null_values, label)")
    lines = (
        df.join(broadcast(manifest), "file_name", "left")
        .groupBy(
            "file_name",
            "line_no",
            expr("IF(NOT array_contains(null_values, case_id), case_id, NULL) AS key"),
            is_label_missing.alias("no_label"),
            (~is_label_missing & ~is_allowed).alias("bad_label"),
        )
        .agg(count("*").alias("deliveries"))
    )
    delivery_counts = {"n_delivered": "sum(deliveries)", "n_lines": "count(*)"}
    content_counts = {
        "missing_keys": "count_if(key IS NULL)",
        "missing_labels": "count_if(no_label)",
        "bad_labels": "count_if(bad_label)",
        "repeated_keys": "count(key) - count(DISTINCT key)",
    }
    agg_exprs = (
        expr(f"{count_expr} AS {name}")
        for name, count_expr in (delivery_counts | content_counts).items()
    )
    file_stats = (
        lines.groupBy("file_name").agg(*agg_exprs).join(manifest, "file_name", "full")
    )
    return file_stats.selectExpr(
        "file_name",
        "attribute IS NOT NULL AS listed",
        *(f"coalesce({name}, 0) AS {name}" for name in delivery_counts),
        *(
            f"IF(attribute IS NULL, NULL, coalesce({name}, 0)) AS {name}"
            for name in content_counts
        ),
    )


def outer_merge(dfs: Sequence[DataFrame], join_key: str) -> DataFrame:
    """Full outer join DataFrames that are each unique on `join_key`. Unmatched sides contribute nulls."""
    return reduce(lambda merged_df, df: merged_df.join(df, join_key, "full"), dfs)


def upsert(
    target_df: DataFrame,
    lines: DataFrame,
    attributes: Sequence[str],
    binary_attributes: Sequence[str] = (),
) -> DataFrame:
    """Upsert a release into a table with one row per `case_id`, recording each case's change type in `action`.

    An incoming line overwrites the existing value even if the new value is missing. Other columns are preserved.
    """
    first_lines = struct(*(_first_line(name).alias(name) for name in attributes))
    updates_df = (
        _drop_null_keys(lines).groupBy("case_id").agg(first_lines.alias("_delivered"))
    )
    merged_values = {}
    for name in attributes:
        first_line = col("_delivered")[name]
        new_value = (
            parse_binary(first_line["value"])
            if name in binary_attributes
            else first_line["value"]
        )
        merged_values[name] = when(first_line.isNotNull(), new_value).otherwise(
            col(name)
        )
    before = col("_stored")
    after = struct(*attributes)
    action = (
        when(before.isNull(), "inserted")
        .when(before == after, "unchanged")
        .otherwise("updated")
    )
    merged_df = target_df.withColumn("_stored", struct(*attributes)).join(
        updates_df, "case_id", "full"
    )
    return merged_df.withColumns(merged_values).select(
        *target_df.columns, action.alias("action")
    )


def _drop_null_keys(lines: DataFrame) -> DataFrame:
    return lines.filter("case_id IS NOT NULL")


def _first_line(attribute: str) -> Column:
    return F.min(
        when(col("attribute") == attribute, struct("file_rank", "line_no", "value"))
    )
