"""Tests for building and updating the stored cohort. All input files, including malformed lines, are synthetic."""

import gzip
from pathlib import Path

import pytest

from cohortspark.domain import ATTRIBUTES, MARKERS, OUTCOME
from cohortspark.operators.labels import select_for_modelling
from cohortspark.plans import build
from cohortspark.queries.ingest import CSV_SCAN_SQL
from cohortspark.sources.exports import read_export_lines
from cohortspark.sources.outputs import MARKER, Output
from cohortspark.sources.shards import ShardFile, read_release, read_shard_files
from cohortspark.sources.tables import read_table
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def make_release(
    spark, folder: Path, files: dict[str, str], attribute: str = "kras_status"
):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, newline="")
    names = dict.fromkeys(name.split("/")[0] for name in files)
    manifest = [ShardFile(name, attribute, rank) for rank, name in enumerate(names)]
    return read_shard_files(spark, str(folder), manifest)


def collect_kras_calls(cohort) -> dict:
    return dict(cohort.select("case_id", "kras_status").collect())


def read_quarantine(spark, folder, reason):
    return Output(spark, f"{folder}/quarantine/{reason}").read_parquet()


def test_deduplication_keeps_first_record_even_if_label_is_null(spark, tmp_path):
    files = {
        "z.csv": "\ufeffcase_id,slide,label\r\nA,1,NA\r\nB,2,M\r\nB,3,WT\r\n,4,M\r\n",
        "a.csv": 'label,case_id\nM,A\nWT,"C, ""c"""\nM, B\nWT,NaN\n',
        "parts/2.csv": "case_id,label\nD,WT\n",
        "parts/1.csv": "case_id,label\nE,M\nD,M\n",
        "empty.csv": "case_id,label\n",
    }
    cohort = build.build_cohort(
        make_release(spark, tmp_path / "in", files), f"{tmp_path}/out"
    )

    assert collect_kras_calls(cohort) == {
        "A": None,
        "B": "M",
        " B": "M",
        'C, "c"': "WT",
        "D": "M",
        "E": "M",
    }
    missing_keys_df = read_quarantine(
        spark, tmp_path / "out", build.MISSING_KEYS
    ).select("file_name", "case_id", "label")
    assert collect_sorted_rows(missing_keys_df) == [
        ("a.csv", "NaN", "WT"),
        ("z.csv", None, "M"),
    ]


def test_preserves_line_order_across_partitions(spark, tmp_path):
    text = "case_id,label\n" + "".join(f"PT-{i % 700},{i}\n" for i in range(3_000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        release = make_release(spark, tmp_path, {"large.csv": text})
        assert release.rows.rdd.getNumPartitions() > 10
        assert collect_kras_calls(build.merge_release(release)) == {
            f"PT-{i}": str(i) for i in range(700)
        }
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_reads_gzip_file_with_unnamed_and_duplicate_columns(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(b",case_id,label,label\n0,A,M,WT\n")
    )
    release = read_shard_files(
        spark, str(tmp_path), [ShardFile("a.csv.gz", "kras_status", 1)]
    )
    assert collect_kras_calls(build.merge_release(release)) == {"A": "M"}


def test_rejects_header_mismatch_between_part_files(spark, tmp_path):
    release = make_release(
        spark,
        tmp_path,
        {"parts/1.csv": "case_id,label\nA,M\n", "parts/2.csv": "case_id,x\nB,M\n"},
    )
    with pytest.raises(Exception, match="2.csv"):
        build.merge_release(release).collect()


def test_reads_multiline_records_across_input_splits(spark, tmp_path):
    labels = {
        f"PT-{n}": "M" if n % 400 > 60 else f'x\r\n\nGHOST,"{n}"\n'
        for n in range(1_200)
    }
    labels["PT-700"] = "GHOST,M\n" * 600
    quoted_records = (
        f'{key},"{label.replace(chr(34), 2 * chr(34))}"\r\n'
        for key, label in labels.items()
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        release = make_release(
            spark,
            tmp_path,
            {"large.csv": "case_id,label\r\n" + "".join(quoted_records)},
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert release.rows.select("line_no.block").distinct().count() > 8
    assert collect_kras_calls(build.merge_release(release)) == labels


def test_quarantines_malformed_records_and_rejects_stray_quotes(spark, tmp_path):
    release = make_release(
        spark, tmp_path, {"a.csv": 'case_id,label\nA,M,surplus\nB,"M"x\n\nC\nD,WT'}
    )
    assert collect_kras_calls(build.build_cohort(release, str(tmp_path))) == {
        "C": None,
        "D": "WT",
    }
    malformed_df = read_quarantine(spark, tmp_path, build.MALFORMED_LINES)
    assert collect_sorted_rows(malformed_df.select("line_text")) == [
        ("A,M,surplus",),
        ('B,"M"x',),
    ]
    with pytest.raises(ValueError, match="b.csv has a stray quote"):
        make_release(spark, tmp_path, {"b.csv": 'case_id,label\nA,5"\nB,M\nC,6"\n'})


def test_wide_exports_preserve_all_columns_and_deduplicate_cases(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "case_id,n,size.cm,Size_cm,label,none\nA,+1,2,x,1,NA\nB,2,2.5,3,,\n,9\nA,7\n"
    )
    (tmp_path / "b.csv").write_text('n,case_id,msi_status\n8,B,1\n3,C,1.0\n"\n')
    stored_df = build.load_exports(
        read_export_lines(spark, f"{tmp_path}/*.csv"), f"{tmp_path}/out"
    )
    extra_columns_df = stored_df.drop(*ATTRIBUTES)

    assert extra_columns_df.dtypes[1:] == [
        ("Size_cm", "string"),
        ("label_", "bigint"),
        ("n", "bigint"),
        ("none", "string"),
        ("size_cm_", "double"),
    ]
    assert collect_sorted_rows(extra_columns_df) == [
        ("A", "x", 1, 1, None, 2.0),
        ("B", "3", None, 2, None, 2.5),
        ("C", None, None, 3, None, None),
    ]
    for reason, line_numbers in {
        build.DUPLICATE_KEYS: [2, 5],
        build.MISSING_KEYS: [4],
        build.MALFORMED_LINES: [4],
    }.items():
        assert collect_sorted_rows(
            read_quarantine(spark, tmp_path / "out", reason).select("line_no")
        ) == list(zip(line_numbers))


def test_rejects_missing_column_missing_file_and_duplicate_file(spark, tmp_path):
    with pytest.raises(ValueError, match="b.csv lacks the column label"):
        make_release(
            spark,
            tmp_path,
            {"a.csv": "case_id,label\n", "b.csv": "case_id,Label\nA,M\n"},
        )
    with pytest.raises(FileNotFoundError, match="c.csv"):
        read_shard_files(spark, str(tmp_path), [ShardFile("c.csv", "kras_status", 1)])
    with pytest.raises(ValueError, match="each file once"):
        read_shard_files(
            spark,
            str(tmp_path),
            [ShardFile("a.csv", "kras_status", rank) for rank in (1, 2)],
        )


def test_reuses_stored_cohort_unless_partially_written(spark, tmp_path):
    def load(label):
        files = {"a.csv": f"case_id,label\nA,{label}\n"}
        loaded = build.load_or_build(
            spark,
            f"{tmp_path}/out",
            lambda: make_release(spark, tmp_path / label, files),
        )
        return collect_kras_calls(loaded.cohort), loaded.built

    assert load("M") == ({"A": "M"}, True)
    assert load("WT") == ({"A": "M"}, False)
    assert not (tmp_path / "WT").exists()
    Path(Output(spark, f"{tmp_path}/out/{build.COHORT}").path(), MARKER).unlink()
    assert load("WT") == ({"A": "WT"}, True)


def test_upsert_preserves_other_columns_and_is_idempotent(spark, odd_tables, tmp_path):
    cohort = read_table(spark, odd_tables, "cohort_cases")
    release = read_release(spark, odd_tables)
    table = Output(spark, f"{tmp_path}/{build.STORED_CASES}")
    table.write_parquet(cohort)

    first_result = build.upsert_release(release, table, str(tmp_path))
    stored_df = table.read_parquet()
    second_result = build.upsert_release(release, table, str(tmp_path))

    assert {row.action for row in first_result.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert cohort.drop(*ATTRIBUTES).exceptAll(stored_df.drop(*ATTRIBUTES)).isEmpty()
    assert {row.action for row in second_result.collect()} == {"unchanged"}
    assert repr(
        collect_sorted_rows(build.load_cohort(spark, str(tmp_path), str(tmp_path)))
    ) == repr(collect_sorted_rows(stored_df))
    assert collect_sorted_rows(
        read_quarantine(spark, tmp_path, build.MISSING_KEYS)
    ) == collect_sorted_rows(release.keyless_lines())


def test_malformed_export_lines_are_quarantined_with_raw_text(
    spark, odd_tables, tmp_path
):
    parsed_df = build.scan_exports(
        read_table(spark, odd_tables, "export_lines"), str(tmp_path)
    )
    malformed_sql = f"FROM export_lines SEMI JOIN (FROM ({CSV_SCAN_SQL}) WHERE malformed) USING (file_name, line_no)"
    assert_same_rows(
        read_quarantine(spark, tmp_path, build.MALFORMED_LINES),
        run_sql(malformed_sql, odd_tables),
    )
    well_formed_df = parsed_df.filter("file_name = 'plain.csv' AND NOT malformed").sort(
        "line_no"
    )
    assert [tuple(row[3:]) for row in well_formed_df.collect()] == [
        ("A", 1, 0, "M", "WT", None, None),
        ("B", 1, None, None, None, None, None),
        ("B", None, 1, " M", None, "wt", "FAIL"),
        (None, None, None, None, None, None, None),
        ('G "g", G', 0, None, None, '"', "WT", "M"),
        (" ", None, None, None, None, None, None),
    ]


def test_select_for_modelling_validates_columns_and_labels(spark, odd_tables, tmp_path):
    cohort = read_table(spark, odd_tables, "cohort_cases")
    selected_df = select_for_modelling(cohort, MARKERS, OUTCOME, str(tmp_path))
    assert (
        read_quarantine(spark, tmp_path, "invalid_labels").count()
        == selected_df.filter("label IS NULL").count()
        > 0
    )

    with pytest.raises(ValueError, match=f"lacks the columns: ras_status, {OUTCOME}"):
        select_for_modelling(
            cohort.drop("ras_status", OUTCOME), MARKERS, OUTCOME, str(tmp_path)
        )
    with pytest.raises(ValueError, match="no valid"):
        select_for_modelling(cohort, MARKERS, OUTCOME, str(tmp_path), strict=True)
    select_for_modelling(
        cohort.filter(f"{OUTCOME} < 2"), MARKERS, OUTCOME, str(tmp_path), strict=True
    )
