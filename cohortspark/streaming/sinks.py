"""Append and upsert Parquet sinks, and helpers to start the streaming queries that write to them."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cohortspark.sources.files import HadoopFileSystem
from cohortspark.sources.outputs import Output

MAX_CHANGE_SETS = 16

# Without a watermark, state is never evicted, so it must be stored on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class UpsertTable:
    """A merge-on-read Parquet table with one row per key, stored as a snapshot plus subsequent change sets.

    An upsert writes only the changed rows, so its cost does not grow with the table. Reads return the latest
    row per key, which makes replaying a batch after a restart idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        """Open an existing table initialised by `create` in `folder`."""
        metadata = Output(spark, f"{folder}/layout").read_document()
        self._spark = spark
        self._schema = StructType.fromDDL(metadata["columns"])
        self._keys = metadata["keys"]
        self._output = Output(spark, folder)
        self._files = HadoopFileSystem(spark, folder)

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
    ) -> Self:
        """Create an empty table, or open the existing one if its schema and keys match."""
        metadata_output = Output(spark, f"{folder}/layout")
        metadata = {"columns": schema.toNullable().toDDL(), "keys": list(keys)}
        if not metadata_output.exists():
            metadata_output.write_document(metadata)
        elif metadata_output.read_document() != metadata:
            raise ValueError(f"The table in {folder} has other columns or keys.")
        return cls(spark, folder)

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, which must have unique keys. Periodically compact the change sets into a snapshot."""
        self._output.publish(lambda path: df.write.parquet(f"{path}/changes"))
        if len(self._live_parts()) > MAX_CHANGE_SETS:
            snapshot_df = self.read()
            self._output.publish(
                lambda path: snapshot_df.write.parquet(f"{path}/snapshot")
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        reader = self._spark.read.schema(self._schema)
        paths = self._live_parts()
        if len(paths) <= 1:
            return reader.parquet(*paths)
        dfs = (
            reader.parquet(path).selectExpr("struct(*) AS row", f"{age} AS age")
            for age, path in enumerate(paths)
        )
        keys = (col("row")[name] for name in self._keys)
        return (
            reduce(DataFrame.union, dfs)
            .groupBy(*keys)
            .agg(min_by("row", "age").alias("row"))
            .select("row.*")
        )

    def _live_parts(self) -> list[str]:
        paths = []
        for version in self._output.versions():
            if self._files.exists(f"{version}/snapshot"):
                return [*paths, f"{version}/snapshot"]
            paths.append(f"{version}/changes")
        return paths


@dataclass(frozen=True)
class Sinks:
    """Starts streaming queries that write under `output_folder` and resume from checkpoints there on restart.

    Without a trigger `interval` such as '1 minute', a query processes the available data and then terminates.
    """

    output_folder: str
    interval: str | None = None

    def append(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append each row to the Parquet table `name` exactly once."""
        return self._start(
            df, df.writeStream.format("parquet").option("path", self.path(name)), name
        )

    def upsert(
        self, agg_df: DataFrame, name: str, keys: Sequence[str]
    ) -> tuple[StreamingQuery, UpsertTable]:
        """Upsert a streaming aggregation's updated rows into the table `name` on each micro-batch."""
        table = UpsertTable.create(
            agg_df.sparkSession, self.path(name), agg_df.schema, keys
        )
        writer = agg_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        )
        return self._start(agg_df, writer, name), table

    def path(self, name: str) -> str:
        """Return the output path of the table `name`."""
        return f"{self.output_folder}/{name}"

    def _start(
        self, df: DataFrame, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _temporary_conf_defaults(df.sparkSession, _STATE_SETTINGS):
            return (
                writer.option("checkpointLocation", self.path(f"checkpoints/{name}"))
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. A streaming query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
