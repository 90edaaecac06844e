"""Build the cohort table from a release of shard files and update it incrementally."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from cohortspark.domain import (
    ATTRIBUTES,
    BINARY_ATTRIBUTES,
    KEY_COLUMN,
    OUTCOME,
    WIDE_SCHEMA,
)
from cohortspark.functions.values import null_as_category
from cohortspark.models.encoding import RESERVED_NAMES
from cohortspark.operators.lookup import join_lookup
from cohortspark.operators.merge import upsert, build_wide_table
from cohortspark.operators.profile import null_counts, shape
from cohortspark.runtime import materialize_columnar, run_concurrently
from cohortspark.sources.exports import ParsedExports, read_export_lines
from cohortspark.sources.files import HadoopFileSystem
from cohortspark.sources.outputs import Output
from cohortspark.sources.quarantine import set_aside
from cohortspark.sources.shards import Release, read_release
from cohortspark.sources.tables import read_table, table_path

COHORT = "cohort"
STORED_CASES = "cohort_cases"
LOADED_CASES = "loaded_cases"
MISSING_KEYS = "missing_keys"
MALFORMED_LINES = "malformed_lines"
DUPLICATE_KEYS = "repeated_keys"


class CohortLoadResult(NamedTuple):
    """The stored cohort, and whether this call had to build it."""

    cohort: DataFrame
    built: bool


def merge_release(release: Release) -> DataFrame:
    """Merge a release into one row per case, keeping the first delivered value of each attribute."""
    return build_wide_table(release.lines(), ATTRIBUTES, BINARY_ATTRIBUTES)


def build_cohort(release: Release, output_folder: str) -> DataFrame:
    """Merge a release, write it as CSV sorted by key, and return the stored table.

    Lines that are malformed or have no case key are quarantined.
    """
    output = Output(release.rows.sparkSession, f"{output_folder}/{COHORT}")
    run_concurrently(
        output.spark,
        lambda: _quarantine_malformed_lines(release, output_folder),
        lambda: output.write_csv(
            merge_release(release).orderBy(KEY_COLUMN), quote_empty_text=True
        ),
    )
    return output.read_csv(WIDE_SCHEMA)


def load_or_build(
    spark: SparkSession, output_folder: str, open_release: Callable[[], Release]
) -> CohortLoadResult:
    """Read the cohort written by `build_cohort`. Open the release and build it only if no complete output exists."""
    output = Output(spark, f"{output_folder}/{COHORT}")
    if output.exists():
        return CohortLoadResult(output.read_csv(WIDE_SCHEMA), built=False)
    return CohortLoadResult(build_cohort(open_release(), output_folder), built=True)


def scan_exports(lines: DataFrame, output_folder: str) -> DataFrame:
    """Parse the lines of wide CSV exports into cohort rows. Malformed lines are flagged and also quarantined."""
    exports = ParsedExports(lines)
    set_aside(exports.malformed_lines(), output_folder, MALFORMED_LINES)
    return exports.rows(WIDE_SCHEMA, BINARY_ATTRIBUTES)


def load_exports(
    lines: DataFrame, output_folder: str, output_name: str = STORED_CASES
) -> DataFrame:
    """Load wide CSV exports into the Parquet output `output_name` with inferred column types, and return that table.

    Rows are deduplicated by case key, keeping the entire first row by file name and then line number. Duplicates,
    rows without a key and malformed lines are quarantined.
    """
    spark = lines.sparkSession
    exports = ParsedExports(lines)
    source_position = struct("file_name", "line_no")
    typed_df = exports.all_columns(
        WIDE_SCHEMA, BINARY_ATTRIBUTES, {*RESERVED_NAMES, "_first", "_row"}
    )
    parsed_df = materialize_columnar(typed_df.filter("NOT malformed").drop("malformed"))
    keyed_df = parsed_df.dropna(subset=[KEY_COLUMN])
    data_columns = parsed_df.drop("file_name", "line_no").columns
    deduped_df = keyed_df.groupBy(KEY_COLUMN).agg(
        F.min(source_position).alias("_first"),
        min_by(struct(*data_columns), source_position).alias("_row"),
        count("*").alias("uses"),
    )
    deduped_df, output = materialize_columnar(deduped_df), Output(
        spark, f"{output_folder}/{output_name}"
    )
    duplicates_df = join_lookup(
        keyed_df, deduped_df.filter("uses > 1").drop("_row"), [KEY_COLUMN], "inner"
    )
    run_concurrently(
        spark,
        lambda: output.write_parquet(
            deduped_df.select("_row.*").to(parsed_df.select(*data_columns).schema)
        ),
        lambda: set_aside(exports.malformed_lines(), output_folder, MALFORMED_LINES),
        lambda: set_aside(
            parsed_df.filter(isnull(KEY_COLUMN)), output_folder, MISSING_KEYS
        ),
        lambda: set_aside(
            duplicates_df.filter(source_position != col("_first")).drop("_first"),
            output_folder,
            DUPLICATE_KEYS,
        ),
    )
    return output.read_parquet()


def load_cohort(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Load `cohort_cases` from the input folder, falling back to a table built once from the input shards.

    `cohort_cases` may be the output of `upsert_release` or `load_exports`, a Parquet table or a wide CSV file.
    """
    fs = HadoopFileSystem(spark, input_folder)
    csv_path = f"{input_folder}/{STORED_CASES}.csv"
    versioned_table = Output(spark, f"{input_folder}/{STORED_CASES}")
    if versioned_table.exists():
        return versioned_table.read_parquet()
    if fs.exists(table_path(input_folder, STORED_CASES)):
        return read_table(spark, input_folder, STORED_CASES)
    if fs.exists(csv_path):
        return load_exports(
            read_export_lines(spark, csv_path), output_folder, LOADED_CASES
        )
    return load_or_build(
        spark, output_folder, lambda: read_release(spark, input_folder)
    ).cohort


def build_report(cohort: DataFrame) -> DataFrame:
    """Summarise a cohort's shape, null counts, outcome counts and first keys as (`section`, `item`, `n`) rows."""
    cohort = materialize_columnar(cohort)
    first_keys_df = (
        cohort.select(KEY_COLUMN)
        .orderBy(KEY_COLUMN)
        .limit(3)
        .agg(sort_array(collect_list(KEY_COLUMN)).alias("keys"))
    )
    sections = {
        "shape": shape(cohort).unpivot([], ["n_rows", "n_cols"], "item", "n"),
        "nulls": null_counts(cohort, cohort.columns).select("column_name", "n_null"),
        "outcome": cohort.groupBy(null_as_category(OUTCOME, "null")).count(),
        "head": first_keys_df.select(posexplode("keys")).select("col", "pos"),
    }
    section_dfs = (
        df.toDF("item", "n").select(lit(name).alias("section"), "*")
        for name, df in sections.items()
    )
    return reduce(DataFrame.union, section_dfs)


def upsert_release(release: Release, table: Output, output_folder: str) -> DataFrame:
    """Upsert a release into the Parquet cohort in `table`, and return the updated table with each case's `action`.

    The result is published atomically as a new version, so an interrupted run leaves either the old or the new table.
    """
    merged_df = upsert(
        table.read_parquet(), release.lines(), ATTRIBUTES, BINARY_ATTRIBUTES
    )
    # `action` is stored only in the partition paths, so one write serves both the table and the report.
    write = merged_df.write.partitionBy("action").parquet
    run_concurrently(
        table.spark,
        lambda: _quarantine_malformed_lines(release, output_folder),
        lambda: table.publish(write),
    )
    return table.spark.read.schema(merged_df.schema).parquet(table.path())


def _quarantine_malformed_lines(release: Release, output_folder: str) -> None:
    set_aside(release.keyless_lines(), output_folder, MISSING_KEYS)
    if release.malformed is not None:
        set_aside(release.malformed, output_folder, MALFORMED_LINES)
