"""Utilities for Spark sessions, shared storage, concurrent jobs and data transfer between Python and the cluster."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortspark.sources.files import HadoopFileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_ARCHIVE = "cohortspark-tasks.zip"
_setup_lock = threading.RLock()


def build_session(
    app_name: str = "cohortspark", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Cluster size and memory are left to `spark-submit`."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # A study runs hundreds of small, similar stages; the default 100-entry codegen cache would force recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (config or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    A session without that setting uses a folder in its warehouse, which Spark also expects to be shared.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            folder = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(
                folder
                or f"{spark.conf.get('spark.sql.warehouse.dir')}/cohortspark-checkpoints"
            )
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage, without creating the folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage, so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_columnar(
    frame: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Like `materialize`, but as Parquet: slightly slower to write, much faster for repeated reads of a large table."""
    folder = new_work_folder(frame.sparkSession, "table")
    frame.write.parquet(folder, partitionBy=partition_by)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(folder)
    return materialized_df.select(frame.columns) if partition_by else materialized_df


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimiser's size estimate without running a job. Use it to partition work, never for results."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so that it need not be installed there."""
    package_path = Path(__file__).parent
    with _setup_lock:
        # A package that is not a folder was imported from an archive, which `--py-files` has already distributed.
        if not package_path.is_dir() or any(
            path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_path.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_path.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_work_folder(spark, 'code')}/{_ARCHIVE}"
        HadoopFileSystem(spark, path).create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, with a minimum of 2."""
    return max(spark.sparkContext.defaultParallelism, 2)


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[dict]:
    """Collect a small DataFrame to the driver as dictionaries, raising `ValueError` if it exceeds `limit` rows."""
    arrow_table = frame.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return arrow_table.to_pylist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples or dictionaries, using Arrow so that reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    schema = schema.toNullable()
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result], at_most: int = MAX_CONCURRENT_JOBS
) -> list[Result]:
    """Run independent Spark jobs concurrently, in the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(min(at_most, MAX_CONCURRENT_JOBS)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_most: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply `job` to each item using `run_concurrently`."""
    return run_concurrently(
        spark, *(partial(job, item) for item in items), at_most=at_most
    )
