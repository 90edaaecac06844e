"""Versioned outputs that a rerun replaces atomically.

Spark's overwrite mode deletes the old files before it writes the new ones, so an interrupted write loses both, and
a job cannot overwrite a table that it is reading. Each output is instead stored as a folder of numbered versions.
A version is committed once its marker file exists, and readers use the latest committed version.
External readers can find that version's name in the `_CURRENT` file.
Nothing is ever deleted: expiring old versions is left to the storage retention policy.
"""

import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortspark.runtime import map_concurrently
from cohortspark.sources.files import HadoopFileSystem
from cohortspark.sources.records import assemble_records, read_lines

logger = logging.getLogger(__name__)

MARKER = "_COMPLETE"
POINTER = "_CURRENT"
DOCUMENT = "document.json"

_VERSION = re.compile("v[0-9]{6,}")

# Multiline CSV is not splittable (one task reads each file), so keep the files small.
CSV_RECORDS_PER_FILE = 500_000

# Spark reads the `nullValue` string as null. Setting it to a Unicode non-character distinguishes
# a quoted empty field from an unquoted one, which is always null.
CSV_READ_OPTIONS = {"header": True, "escape": '"', "nullValue": "\uffff"}

CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Spark quotes a first field that starts with the comment character. Use a comma, which is quoted anyway.
    "comment": ",",
}


class Output:
    """A versioned table or document stored under `folder`. Assumes a single writer."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = HadoopFileSystem(spark, folder)
        self._known: list[int] = []

    def versions(self) -> Iterator[str]:
        """Return the paths of the committed versions, newest first."""
        paths = (self._version_path(version) for version in reversed(self._numbers()))
        return (path for path in paths if self._files.exists(f"{path}/{MARKER}"))

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return next(self.versions(), None) is not None

    def path(self) -> str:
        """Return the path of the latest committed version."""
        path = next(self.versions(), None)
        if path is None:
            raise FileNotFoundError(f"No complete output under {self.folder}")
        return path

    def publish(self, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` with a new version's path, then commit it as the current version."""
        path = self._version_path(max(self._numbers(), default=0) + 1)
        write_fn(path)
        self._files.create(f"{path}/{MARKER}")
        self._files.create(
            f"{self.folder}/{POINTER}", path.rpartition("/")[2].encode(), replace=True
        )
        logger.info("Wrote %s", path)

    def write_parquet(self, df: DataFrame) -> None:
        """Replace the output with `df` as Parquet."""
        self.publish(df.write.parquet)

    def read_parquet(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current Parquet files."""
        return self.spark.read.load(
            self.path(), "parquet", schema, recursiveFileLookup=True
        )

    def write_csv(self, df: DataFrame, quote_empty_text: bool = False) -> None:
        """Replace the output with `df` as CSV with a header, preserving whitespace, quotes and line breaks.

        Nulls are written as empty fields. So are empty strings, unless `quote_empty_text` is true.
        """
        writer = df.write.options(
            **CSV_WRITE_OPTIONS, maxRecordsPerFile=CSV_RECORDS_PER_FILE
        )
        self.publish(writer.option("emptyValue", '""' if quote_empty_text else "").csv)

    def read_csv(self, schema: StructType | str) -> DataFrame:
        """Read the current CSV files, failing on a header or a value that does not match `schema`."""
        reader = self.spark.read.options(
            **CSV_READ_OPTIONS, multiLine=True, lineSep="\n"
        )
        return reader.csv(self.path(), schema, enforceSchema=False, mode="FAILFAST")

    def read_csv_records(self) -> DataFrame:
        """Read the raw text of every `record` in the current CSV files, excluding headers."""
        return (
            assemble_records(read_lines(self.spark, self.path()))
            .filter("NOT is_header")
            .selectExpr("text AS record")
        )

    def write_json(self, df: DataFrame) -> None:
        """Replace the output with one JSON document per row."""
        self.publish(df.write.json)

    def read_json(self, schema: StructType | str) -> DataFrame:
        """Read the current JSON documents, failing on any that does not match `schema`."""
        return self.spark.read.json(self.path(), schema, mode="FAILFAST")

    def write_document(self, document: Mapping, indent: int | None = 2) -> None:
        """Replace the output with one small JSON file."""
        text = json.dumps(document, indent=indent, allow_nan=False)
        self.publish(
            lambda path: self._files.create(f"{path}/{DOCUMENT}", text.encode())
        )

    def read_document(self) -> dict:
        """Read the current JSON file."""
        return json.loads(self._files.read(f"{self.path()}/{DOCUMENT}"))

    def _numbers(self) -> list[int]:
        """Return all version numbers, committed or not. The listing is cached because streams call this every batch."""
        if not self._known or not self._files.exists(
            self._version_path(self._known[-1])
        ):
            self._known = sorted(
                int(name[1:])
                for name in self._files.names(self.folder)
                if _VERSION.fullmatch(name)
            )
        while self._known and self._files.exists(
            self._version_path(self._known[-1] + 1)
        ):
            self._known = [*self._known, self._known[-1] + 1]
        return self._known

    def _version_path(self, version: int) -> str:
        return f"{self.folder}/v{version:06d}"


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write each table to the Parquet output `<folder>/<name>`."""
    map_concurrently(
        spark,
        lambda name: Output(spark, f"{folder}/{name}").write_parquet(tables[name]),
        tables,
    )
