"""Read CSV records in parallel across file splits, even when quoted fields contain line breaks.

A line ends inside a quoted field if and only if the cumulative quote count at its end is odd. Quotes are counted per
file split, and a running total gives the quote state at the start of each split. Only splits that contain part of a
multiline record are shuffled to merge their lines.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, expr, left, lit

from cohortspark.functions.csv_text import split_fields
from cohortspark.operators.lookup import join_lookup
from cohortspark.operators.ranking import small_running_totals
from cohortspark.runtime import materialize, materialize_columnar

MAX_RECORD_BYTES = 64 * 2**20

_LINE_COLUMNS = ("part", "block", "position", "text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's `text`, file path (`part`), split offset (`block`) and monotonically increasing `position`."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS text",
    )


def assemble_records(
    lines_df: DataFrame, parse_fn: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Assemble the rows of `read_lines` into records, each with its first line's location, and add `is_header`.

    The files are scanned once. `parse_fn` derives columns from a record's `text` in the same pass, so that later steps
    need not reread it. Extra columns of `lines_df` must be constant within a file. A stray quote makes record
    boundaries ambiguous, so it raises `ValueError`.
    """

    def parse_records(df: DataFrame) -> DataFrame:
        return parse_fn(
            df.withColumn(
                "record",
                expr(r"IF(endswith(text, '\r'), left(text, len(text) - 1), text)"),
            )
        )

    quote_parity = expr(
        """(octet_length(text) - octet_length(replace(text, '"'))) % 2"""
    )
    parsed_df = materialize_columnar(
        parse_records(lines_df).withColumn("toggles", quote_parity).drop("record")
    )
    columns = [
        *parsed_df.drop("toggles").columns,
        expr("block = 0 AND position = first AS is_header"),
    ]
    splits_df = parsed_df.groupBy("part", "block").agg(
        F.sum("toggles").alias("odd"),
        F.min("position").alias("first"),
        count("*").alias("uses"),
    )
    splits_df = materialize(small_running_totals(splits_df, ["part"], "block", ["odd"]))
    unbalanced_line_count, unclosed_quote_file = splits_df.selectExpr(
        "sum(odd)", "min(IF(odd_total % 2 = 1, part, NULL))"
    ).first()
    if unclosed_quote_file:
        raise ValueError(f"{unclosed_quote_file} has a quote that is never closed.")
    annotated_df = join_lookup(parsed_df, splits_df, ["part", "block"])
    if not unbalanced_line_count:
        return annotated_df.select(*columns)

    in_multiline_split = expr("odd > 0 OR odd_running % 2 = 1")
    passthrough_columns = [
        name for name in lines_df.columns if name not in _LINE_COLUMNS
    ]
    merged_df = materialize_columnar(
        parse_records(
            _merge_multiline_records(
                annotated_df.filter(in_multiline_split), passthrough_columns
            )
        )
    )
    malformed_df = merged_df.filter(
        col("text").contains("\n") & split_fields(col("record")).isNull()
    )
    if malformed_record := malformed_df.select("part", left("text", lit(200))).first():
        raise ValueError(
            f"{malformed_record[0]} has a stray quote in the record that begins {malformed_record[1]!r}."
        )
    return (
        annotated_df.filter(~in_multiline_split)
        .select(*columns)
        .union(merged_df.select(*columns))
    )


def _merge_multiline_records(
    lines_df: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    running_toggles = F.sum("toggles").over(
        Window.partitionBy("part", "block").orderBy("position")
    )
    counted_df = lines_df.withColumn(
        "before", running_toggles + expr("odd_running - odd - toggles")
    )
    # All lines of the nth multiline record share the grouping key -n. Single-line records are keyed by position.
    record_key = expr("IF(toggles = 1 OR before % 2 = 1, -1 - before DIV 2, position)")
    keyed_df = materialize_columnar(
        counted_df.select(
            *_LINE_COLUMNS, *passthrough_columns, "first", record_key.alias("key")
        )
    )
    sizes_df = (
        keyed_df.filter("key < 0")
        .groupBy("part", "key")
        .agg(expr("sum(octet_length(text) + 1) AS size"))
    )
    if oversized_record := sizes_df.filter(col("size") > MAX_RECORD_BYTES).first():
        raise ValueError(
            f"{oversized_record.part} has a quote that is not closed within {MAX_RECORD_BYTES:,} bytes."
        )
    records_df = keyed_df.groupBy("part", "key", *passthrough_columns).agg(
        expr("sort_array(collect_list(struct(block, position, first, text))) AS lines")
    )
    location_columns = (
        col("lines")[0][name].alias(name) for name in ("block", "position", "first")
    )
    return records_df.select(
        "part",
        *location_columns,
        array_join("lines.text", "\n").alias("text"),
        *passthrough_columns,
    )
