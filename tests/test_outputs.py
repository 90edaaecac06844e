from pathlib import Path

import pytest

from cohortspark.runtime import create_local_dataframe
from cohortspark.sources import outputs
from cohortspark.sources.outputs import Output
from tests.odd_tables import EDGE_CASE_KEYS
from tests.support import collect_sorted_rows


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, f"{tmp_path}/table")


def test_rerun_overwrites_rows_and_preserves_unrelated_files(spark, output):
    output.write_parquet(spark.range(5))
    unrelated_file = Path(output.folder, "notes.txt")
    unrelated_file.write_text("not ours")
    Output(spark, output.folder).write_parquet(spark.range(2))

    assert collect_sorted_rows(output.read_parquet()) == [(0,), (1,)]
    assert unrelated_file.read_text() == "not ours"


def test_external_readers_resolve_current_version_from_pointer_file(spark, output):
    output.write_csv(spark.range(5))
    output.write_csv(spark.range(3))
    current_path = Path(output.folder, Path(output.folder, "_CURRENT").read_text())
    assert collect_sorted_rows(
        spark.read.csv(str(current_path), "id long", header=True)
    ) == [(0,), (1,), (2,)]


def test_query_can_overwrite_its_source_table(spark, output):
    output.write_parquet(spark.range(3))
    output.write_parquet(output.read_parquet().selectExpr("id * 2 AS id"))
    assert collect_sorted_rows(output.read_parquet()) == [(0,), (2,), (4,)]


def test_interrupted_write_is_not_visible_to_readers(spark, output):
    def fail_before_commit(path):
        spark.range(100).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        output.publish(fail_before_commit)
    assert not output.exists()
    with pytest.raises(FileNotFoundError):
        output.read_parquet()

    output.write_parquet(spark.range(1))
    with pytest.raises(InterruptedError):
        output.publish(fail_before_commit)
    assert collect_sorted_rows(output.read_parquet()) == [(0,)]


def test_csv_round_trip_is_exact(spark, output):
    values = [*EDGE_CASE_KEYS, "", None, " ", "\ufeff", "NA", "\n"]
    df = create_local_dataframe(
        spark,
        [(value, i, value) for i, value in enumerate(values)],
        "a string, b int, c string",
    )
    output.write_csv(df, quote_empty_text=True)
    assert collect_sorted_rows(output.read_csv(df.schema)) == collect_sorted_rows(df)


def test_csv_part_files_have_headers_and_filenames_preserve_row_order(
    spark, output, monkeypatch
):
    monkeypatch.setattr(outputs, "CSV_RECORDS_PER_FILE", 7)
    output.write_csv(spark.range(50).repartition(4).orderBy("id"))
    files = [
        path.read_text().splitlines()
        for path in sorted(Path(output.path()).glob("*.csv"))
    ]

    assert len(files) > 1 and {lines[0] for lines in files} == {"id"}
    assert [int(line) for lines in files for line in lines[1:]] == list(range(50))


def test_write_document_overwrites_entire_document(output):
    output.write_document({"old": 1})
    output.write_document({"é": [0.1 + 0.2, None]})
    assert output.read_document() == {"é": [0.1 + 0.2, None]}
