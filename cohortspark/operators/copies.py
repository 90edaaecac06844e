"""Deduplicate batch or streaming DataFrames, and replicate rows by a count."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

DUPLICATES_PER_RUN = 2**14


def drop_duplicates_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows with equal `keys` are identical in every column.

    For streams, only the keys are kept in state. Spark would shuffle every duplicate to the task that owns its
    key, so each Arrow batch is first deduplicated map-side, like Spark's partial aggregation in batch queries.
    """
    if not rows.isStreaming:
        return rows.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(
        deduplicate_batches, rows.schema.toNullable()
    ).dropDuplicates(list(keys))


def repeat_rows(rows: DataFrame, times: str, number: str, tasks: int) -> DataFrame:
    """Replicate each row by the SQL expression `times` (at least 1), with a zero-based index in column `number`.

    Copies are generated in chunks spread over `tasks` partitions, to avoid skew when one row dominates the output.
    """
    chunks_df = rows.withColumn(
        "_run", expr(f"explode(sequence(0L, {times} - 1, {DUPLICATES_PER_RUN}L))")
    )
    copy_index = expr(
        f"explode(sequence(_run, least(_run + {DUPLICATES_PER_RUN}, {times}) - 1))"
    )
    return (
        chunks_df.repartition(tasks, *chunks_df.columns)
        .withColumn(number, copy_index)
        .drop("_run")
    )
