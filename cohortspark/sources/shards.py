"""Read a release of shard files: a few CSV files per attribute, each with a header including `case_id` and `label`."""

import csv
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from cohortspark.functions.csv_text import split_fields, unquote
from cohortspark.functions.values import NULL_TOKENS
from cohortspark.operators.copies import drop_duplicates_by_key
from cohortspark.runtime import (
    collect_bounded,
    create_local_dataframe,
    map_concurrently,
)
from cohortspark.sources.files import HadoopFileSystem
from cohortspark.sources.records import assemble_records, read_lines
from cohortspark.sources.tables import SCHEMAS, read_table, stream_table, table_path

MAX_MANIFEST_FILES = 10_000


@dataclass(frozen=True)
class ShardFile:
    """A manifest entry: the attribute that a file provides, its read order and its null tokens."""

    file_name: str
    attribute: str
    file_rank: int
    null_values: Sequence[str] = NULL_TOKENS


@dataclass(frozen=True)
class Release:
    """A manifest and the raw rows (`file_name`, `line_no`, `case_id`, `label`), as a batch or streaming DataFrame.

    `line_no` may be of any type that sorts in file order. A line may have been delivered more than once.
    `malformed` holds the records excluded from `rows` because they are invalid CSV.
    """

    manifest: Sequence[ShardFile]
    rows: DataFrame
    malformed: DataFrame | None = None

    def __post_init__(self):
        attribute_ranks = {
            (shard.attribute, shard.file_rank) for shard in self.manifest
        }
        if not 0 < len(self.manifest) <= MAX_MANIFEST_FILES:
            raise ValueError(
                f"A manifest must list between 1 and {MAX_MANIFEST_FILES:,} files."
            )
        if (
            not len(self.manifest)
            == len(attribute_ranks)
            == len({shard.file_name for shard in self.manifest})
        ):
            raise ValueError(
                "A manifest must list each file once, with a rank of its own within its attribute."
            )

    def manifest_table(self) -> DataFrame:
        """Return the manifest as a DataFrame of at most `MAX_MANIFEST_FILES` rows."""
        return create_local_dataframe(
            self.rows.sparkSession,
            map(astuple, self.manifest),
            SCHEMAS["shard_manifest"],
        )

    def lines(self) -> DataFrame:
        """Return rows of listed files with `attribute` and `file_rank`; a missing `case_id` or `value` becomes null."""
        return self._listed().selectExpr(
            "attribute",
            "file_rank",
            "file_name",
            "line_no",
            "IF(array_contains(null_values, case_id), NULL, case_id) AS case_id",
            "IF(array_contains(null_values, label), NULL, label) AS value",
        )

    def keyless_lines(self) -> DataFrame:
        """Return the raw rows of listed files that have no `case_id`, deduplicated by file name and line number."""
        missing_key_df = self._listed().filter(
            "case_id IS NULL OR array_contains(null_values, case_id)"
        )
        return drop_duplicates_by_key(
            missing_key_df.select("file_name", "line_no", "case_id", "label"),
            ["file_name", "line_no"],
        )

    def _listed(self) -> DataFrame:
        return self.rows.join(broadcast(self.manifest_table()), "file_name")


def read_manifest(spark: SparkSession, folder: str) -> list[ShardFile]:
    """Read `shard_manifest.json` (one object per line; `null_values` is optional) or else the Parquet table."""
    json_path = f"{folder}/shard_manifest.json"
    if HadoopFileSystem(spark, folder).exists(json_path):
        manifest_df = spark.read.json(
            json_path, SCHEMAS["shard_manifest"], mode="FAILFAST"
        )
    else:
        manifest_df = read_table(spark, folder, "shard_manifest")
    entries = collect_bounded(manifest_df, MAX_MANIFEST_FILES, "manifest entries")
    return [
        ShardFile(**{name: value for name, value in entry.items() if value is not None})
        for entry in entries
    ]


def read_release(spark: SparkSession, folder: str) -> Release:
    """Read the release in `folder` from its `shard_rows` table if it exists, otherwise from its CSV files."""
    manifest = read_manifest(spark, folder)
    if HadoopFileSystem(spark, folder).exists(table_path(folder, "shard_rows")):
        return Release(manifest, read_table(spark, folder, "shard_rows"))
    return read_shard_files(spark, folder, manifest)


def stream_release(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> Release:
    """Read the `shard_rows` table in `folder` as a streaming release."""
    return Release(
        read_manifest(spark, folder),
        stream_table(spark, folder, "shard_rows", files_per_batch),
    )


def read_shard_files(
    spark: SparkSession, folder: str, manifest: Sequence[ShardFile]
) -> Release:
    """Parse the CSV files listed in `manifest` in a single scan, reading every column as a string.

    An entry may also be a folder of part files with the same header, read in name order. Quoted fields may span lines.
    A record with misplaced quotes or extra fields is `malformed`; see `assemble_records` for stray quotes.
    """
    fs = HadoopFileSystem(spark, folder)

    def read_shard(shard: ShardFile) -> DataFrame:
        path = f"{folder}/{shard.file_name}"
        metadata_columns = {
            "file_name": lit(shard.file_name),
            "header": lit(_read_shard_header(fs, path)),
        }
        return read_lines(spark, path).withColumns(metadata_columns)

    records = assemble_records(
        reduce(DataFrame.union, map_concurrently(spark, read_shard, manifest)),
        _with_key_and_label,
    )
    header_mismatch_error = (
        "raise_error(part || ' has another header than the first part.')"
    )
    data_df = records.filter(
        f"IF(is_header, IF(equals_header, false, {header_mismatch_error}), NOT is_empty)"
    )
    data_df = data_df.withColumn(
        "line_no",
        expr("struct(substring_index(part, '/', -1) AS part, block, position)"),
    )
    valid_df = data_df.filter("NOT malformed").select(
        "file_name", "line_no", "case_id", "label"
    )
    return Release(
        manifest,
        valid_df,
        data_df.filter("malformed").selectExpr(
            "file_name", "line_no", "text AS line_text"
        ),
    )


def _with_key_and_label(records: DataFrame) -> DataFrame:
    columns = {
        "is_empty": expr("record = ''"),
        "malformed": expr("fields IS NULL OR size(fields) > size(header)"),
        "equals_header": expr(
            """replace(record, '"') = replace(array_join(header, ','), '"')"""
        ),
    }
    for name in ("case_id", "label"):
        columns[name] = unquote(
            expr(f"nullif(get(fields, int(array_position(header, '{name}')) - 1), '')")
        )
    return (
        records.withColumn("fields", split_fields(col("record")))
        .withColumns(columns)
        .drop("fields")
    )


def _read_shard_header(fs: HadoopFileSystem, path: str) -> list[str]:
    part_paths = (
        [f"{path}/{name}" for name in fs.names(path)] if fs.is_folder(path) else [path]
    )
    if not part_paths or not fs.exists(part_paths[0]):
        raise FileNotFoundError(f"The manifest lists {path}, which is absent.")
    header = next(csv.reader([fs.first_line(part_paths[0])]))
    missing_columns = [name for name in ("case_id", "label") if name not in header]
    if missing_columns:
        raise ValueError(f"{path} lacks the column {' and '.join(missing_columns)}.")
    return header
