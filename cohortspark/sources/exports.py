"""Parse wide CSV exports whose schemas vary by file and whose lines may be malformed.

The input is a table of `file_name`, `line_no` and `line_text`, in which each file's lowest-numbered line is its
header. Lines are parsed in their existing partitions, so one large file costs no more than many small ones.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from cohortspark.functions.csv_text import (
    VALUE_TYPES,
    split_fields,
    unquote,
    value_type,
)
from cohortspark.functions.values import NULL_TOKENS, parse_binary
from cohortspark.operators.lookup import join_lookup
from cohortspark.operators.ranking import with_row_numbers
from cohortspark.runtime import collect_bounded

MAX_COLUMNS = 10_000
SPARK_TYPES = {
    "empty": "string",
    "integer": "bigint",
    "decimal": "double",
    "text": "string",
}


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a DataFrame of lines, numbered from 1 in each file."""
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "value AS line_text",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
    )
    numbered_df = with_row_numbers(
        lines, ["file_name"], struct("block", "position"), "line_no", start=1
    )
    return numbered_df.select("file_name", "line_no", "line_text")


class ParsedExports:
    """The non-empty data lines of CSV exports, each split into fields and joined to its file's header.

    A line is malformed if it or its header is invalid CSV, or if it has more fields than the header.
    """

    def __init__(self, lines: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS):
        self._null_words = list(null_tokens)
        first_lines_df = lines.groupBy("file_name").agg(
            expr("min(struct(line_no, line_text)) AS first"), expr("count(*) AS uses")
        )
        header_names = transform(split_fields(col("first.line_text")), unquote)
        headers_df = first_lines_df.select(
            "file_name",
            expr("first.line_no AS header_no"),
            header_names.alias("header"),
            "uses",
        )
        self._lines = (
            join_lookup(lines, headers_df, ["file_name"])
            .filter("line_text != '' OR line_no = header_no")
            .withColumn("is_data", expr("line_no != header_no"))
            # `explode` blocks predicate pushdown, which would reparse the line for filters on `malformed`.
            .withColumn("fields", explode(array(split_fields(col("line_text")))))
            .withColumn(
                "malformed",
                expr("header IS NULL OR fields IS NULL OR size(fields) > size(header)"),
            )
        )

    def rows(self, schema: str, binary_columns: Sequence[str] = ()) -> DataFrame:
        """Return one row per data line with the columns of `schema`, matched by header name.

        Missing fields, null tokens, values that fail to cast and all columns of a `malformed`
        line are null. `binary_columns` accept only representations of 0 and 1.
        """
        return self._typed(
            [
                (field.name, field.name, field.dataType)
                for field in StructType.fromDDL(schema)
            ],
            binary_columns,
        )

    def all_columns(
        self,
        schema: str,
        binary_columns: Sequence[str] = (),
        reserved: Collection[str] = (),
    ) -> DataFrame:
        """Return `rows` plus every other header column, each cast to the narrowest type that fits all its values.

        Names that Spark cannot resolve, or that are `reserved`, are sanitised with underscores. Each column's
        metadata records its original `header` name and its `value_type`.
        """
        declared_types = {
            field.name: field.dataType for field in StructType.fromDDL(schema)
        }
        value_types = {
            name: "integer" if name in binary_columns else "text"
            for name in declared_types
        }
        widest_type = max_by(
            "inferred_type",
            array_position(lit(list(VALUE_TYPES)), col("inferred_type")),
        )
        inferred_df = (
            self.column_types().groupBy("column_name").agg(widest_type.alias("kind"))
        )
        columns = [
            (name, name, data_type) for name, data_type in declared_types.items()
        ]
        used_names = {
            name.lower()
            for name in (
                *declared_types,
                *reserved,
                "file_name",
                "line_no",
                "malformed",
            )
        }
        for header, inferred_type in sorted(
            tuple(row.values())
            for row in collect_bounded(inferred_df, MAX_COLUMNS, "columns")
        ):
            if header not in declared_types:
                name = re.sub(r"\W", "_", header) or "_"
                while name.lower() in used_names:
                    name += "_"
                used_names.add(name.lower())
                columns.append((name, header, SPARK_TYPES[inferred_type]))
                value_types[name] = inferred_type
        column_metadata = {
            name: {"header": header, "value_type": value_types[name]}
            for name, header, _ in columns
        }
        annotated_columns = (
            col(name).alias(name, metadata=metadata)
            for name, metadata in column_metadata.items()
        )
        return self._typed(columns, binary_columns).select(
            "file_name", "line_no", "malformed", *annotated_columns
        )

    def malformed_lines(self) -> DataFrame:
        """Return the file name, line number and raw text of every malformed data line."""
        return self._lines.filter("is_data AND malformed").select(
            "file_name", "line_no", "line_text"
        )

    def column_types(self) -> DataFrame:
        """Infer, per file and column, the narrowest type that fits all values in well-formed lines."""
        # Include header lines with null values, so that a file with no data still lists its columns.
        cells_df = (
            self._lines.filter("NOT malformed")
            .select(
                "file_name",
                "is_data",
                "fields",
                posexplode("header").alias("column_no", "column_name"),
            )
            .withColumn(
                "value", unquote(expr("IF(is_data, get(fields, column_no), NULL)"))
            )
            .withColumn("value", self._present(col("value")))
        )
        return cells_df.groupBy("file_name", "column_no", "column_name").agg(
            get(lit(list(VALUE_TYPES)), F.max(value_type(col("value")))).alias(
                "inferred_type"
            ),
            count("value").alias("n_values"),
            expr("count_if(is_data AND value IS NULL) AS n_missing"),
        )

    def _typed(
        self,
        columns: Sequence[tuple[str, str, DataType | str]],
        binary_columns: Sequence[str],
    ) -> DataFrame:
        """Extract and cast `columns`, given as (output name, header name, data type) tuples, from the data lines."""
        cast_columns = {
            name: (
                parse_binary(col(name))
                if name in binary_columns
                else self._present(col(name)).try_cast(data_type)
            )
            for name, _, data_type in columns
        }
        return (
            self._lines.filter("is_data")
            .select(
                "file_name",
                "line_no",
                "malformed",
                *(_get_field(header).alias(name) for name, header, _ in columns),
            )
            .withColumns({name: unquote(col(name)) for name in cast_columns})
            .withColumns(cast_columns)
        )

    def _present(self, text: Column) -> Column:
        return when(~text.isin(self._null_words), text)


def _get_field(name: str) -> Column:
    position = (array_position("header", name) - 1).cast("int")
    return when(~col("malformed"), get("fields", position))
