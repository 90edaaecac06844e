"""Quarantine rejected rows so that they are not silently dropped."""

import logging

from pyspark.sql import DataFrame

from cohortspark.sources.outputs import Output

logger = logging.getLogger(__name__)


def set_aside(rejected_df: DataFrame, output_folder: str, reason: str) -> int:
    """Write `rejected_df` to the job's `quarantine/<reason>` output, then log and return the row count."""
    output = Output(rejected_df.sparkSession, f"{output_folder}/quarantine/{reason}")
    output.write_parquet(rejected_df)
    count = output.read_parquet(rejected_df.schema).count()
    logger.info("Set aside %d rows: %s", count, reason)
    return count
