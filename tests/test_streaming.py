"""Tests for streaming jobs with out-of-order input files, restarts and micro-batch replay."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from cohortspark.queries import streams
from cohortspark.runtime import create_local_dataframe
from cohortspark.sources.shards import Release, read_manifest, read_release
from cohortspark.sources.tables import read_table, stream_table
from cohortspark.streaming import jobs, sinks
from cohortspark.streaming.sinks import Sinks, UpsertTable
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_table


def run_with_restart(
    spark, source_dir: str, table_name: str, work_dir: Path, start_job
):
    """Stream `table_name` as four files, restarting after two with the last commit deleted to force a batch replay."""
    rows = pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()
    random.Random(5).shuffle(rows)

    def write_parts_and_run(parts):
        for part in parts:
            write_table(
                work_dir / "in" / f"{table_name}.parquet" / f"{part}.parquet",
                table_name,
                rows[part::4],
            )
        return start_job(
            stream_table(spark, f"{work_dir}/in", table_name, files_per_batch=1),
            Sinks(f"{work_dir}/out"),
        ).result()

    write_parts_and_run([0, 1])
    commit_files = [
        *work_dir.glob("out/checkpoints/**/commits/1"),
        *work_dir.glob("out/checkpoints/**/commits/.1.crc"),
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    return write_parts_and_run([2, 3])


def test_streaming_cohort_matches_batch_after_restart(spark, odd_tables, tmp_path):
    def start_job(stream_df, output_sinks):
        return jobs.maintain_cohort(
            Release(read_manifest(spark, odd_tables), stream_df), output_sinks
        )

    cohort_df = run_with_restart(spark, odd_tables, "shard_rows", tmp_path, start_job)
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine/live_missing_keys")

    assert_same_rows(cohort_df, run_sql(streams.STREAM_BUILD_COHORT_SQL, odd_tables))
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        read_release(spark, odd_tables).keyless_lines()
    )


def test_streaming_scores_match_batch_after_restart(spark, odd_tables, tmp_path):
    def start_job(stream_df, output_sinks):
        return jobs.score_intake(
            stream_df, read_table(spark, odd_tables, "saved_models"), output_sinks
        )

    scores_df = run_with_restart(spark, odd_tables, "intake_cases", tmp_path, start_job)
    assert_same_rows(scores_df, run_sql(streams.STREAM_SCORE_INTAKE_SQL, odd_tables))


def test_streaming_metrics_match_batch_after_restart(spark, odd_tables, tmp_path):
    metrics_df = run_with_restart(
        spark, odd_tables, "holdout_scores", tmp_path, jobs.maintain_metrics
    )
    assert_same_rows(
        metrics_df, run_sql(streams.STREAM_HOLDOUT_METRICS_SQL, odd_tables)
    )


def test_streaming_missingness_groups_by_utc_day_regardless_of_session_time_zone(
    spark, odd_tables, tmp_path
):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        counts_df = run_with_restart(
            spark, odd_tables, "intake_cases", tmp_path, jobs.track_missingness
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(
        counts_df, run_sql(streams.STREAM_INTAKE_MISSINGNESS_SQL, odd_tables)
    )


def test_upsert_table_keeps_latest_row_per_key_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_CHANGE_SETS", 2)
    schema = StructType.fromDDL("key string, value int")
    expected = {}
    table = UpsertTable.create(spark, str(tmp_path), schema, ["key"])
    assert table.read().collect() == []
    for changes in [
        {"a": 1, None: 1},
        {"b": 2},
        {"a": None},
        {},
        {None: 5, "c": 5},
        {"b": 6},
    ]:
        table.upsert(create_local_dataframe(spark, changes.items(), schema))
        expected |= changes
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            create_local_dataframe(spark, expected.items(), schema)
        )
    assert len(list(tmp_path.glob("*/snapshot"))) == 2
    with pytest.raises(ValueError, match="other columns or keys"):
        UpsertTable.create(spark, str(tmp_path), schema, ["value"])


def test_active_stream_uses_rocksdb_state_store_and_sink_stays_readable(
    spark, tmp_path
):
    def write_part(part: int):
        row = {"study_id": 1, "model": "m", "split": "test", "label": 1, "score": 0.9}
        write_table(tmp_path / "new.parquet", "holdout_scores", [row] * 3)
        (tmp_path / "new.parquet").rename(
            tmp_path / "holdout_scores.parquet" / f"{part}.parquet"
        )

    (tmp_path / "holdout_scores.parquet").mkdir()
    original_conf = spark.conf.getAll
    scores_df = stream_table(spark, str(tmp_path), "holdout_scores")
    job = jobs.maintain_metrics(scores_df, Sinks(f"{tmp_path}/out", "1 second"))
    try:
        metrics_table = UpsertTable(spark, f"{tmp_path}/out/live_metrics")
        for part in (1, 2):
            write_part(part)
            job.queries[0].processAllAvailable()
            assert [row.tp for row in metrics_table.read().collect()] == [3 * part]
        assert "rocksdb" in job.queries[0].lastProgress.json
    finally:
        job.stop()
    assert spark.conf.getAll == original_conf
