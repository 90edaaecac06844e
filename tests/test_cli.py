"""End-to-end CLI tests, from small synthetic CSV files to stored results."""

import json
import random

import pytest

from cohortspark.cli import main
from cohortspark.domain import ATTRIBUTES, BINARY_ATTRIBUTES, WIDE_COLUMNS, WIDE_SCHEMA
from cohortspark.sources.outputs import Output
from tests.support import collect_sorted_rows


@pytest.fixture
def cases() -> list[tuple]:
    rng = random.Random(11)
    return [
        (
            f"PT-{i}",
            *(
                rng.choice([0, 1] if name in BINARY_ATTRIBUTES else ["M", "WT"])
                for name in ATTRIBUTES
            ),
        )
        for i in range(80)
    ]


@pytest.fixture
def shard_folder(tmp_path, cases):
    folder = tmp_path / "shards"
    folder.mkdir()
    manifest = []
    for column_index, attribute in enumerate(ATTRIBUTES, start=1):
        for rank in (0, 1):
            name = f"{attribute}-{rank}.csv"
            lines = [f"{case[0]},{case[column_index]}" for case in cases[rank::2]]
            (folder / name).write_text("\n".join(["case_id,label", *lines]))
            manifest.append(
                json.dumps(
                    {"file_name": name, "attribute": attribute, "file_rank": rank}
                )
            )
    (folder / "shard_manifest.json").write_text("\n".join(manifest))
    return folder


def run(*job_args: str, source, target) -> None:
    main([*job_args, "--input", str(source), "--output", str(target)])


def test_build_from_csv_files(spark, shard_folder, cases, tmp_path, capsys):
    run("build", source=shard_folder, target=tmp_path)
    assert sorted(
        collect_sorted_rows(Output(spark, f"{tmp_path}/cohort").read_csv(WIDE_SCHEMA))
    ) == sorted(cases)
    assert "n_rows" in capsys.readouterr().out


def test_build_parses_multiline_records_and_rejects_unclosed_quotes(
    spark, shard_folder, tmp_path
):
    shard = shard_folder / "kras_status-0.csv"
    shard.write_text('case_id,label,remark\nA,M,"line one\nline two,WT"\n')
    run("build", source=shard_folder, target=tmp_path)
    new_cases_df = (
        Output(spark, f"{tmp_path}/cohort")
        .read_csv(WIDE_SCHEMA)
        .filter("case_id NOT LIKE 'PT-%'")
    )
    assert collect_sorted_rows(new_cases_df.select("case_id", "kras_status")) == [
        ("A", "M")
    ]

    shard.write_text('case_id,label\nA,"M\nB,WT\nC,M\n')
    with pytest.raises(
        ValueError, match="kras_status-0.csv has a quote that is never closed"
    ):
        run("build", source=shard_folder, target=tmp_path)


def test_modelling_supports_site_and_numeric_columns_from_wide_csv(
    spark, cases, odd_tables, tmp_path
):
    lines = [(*WIDE_COLUMNS, "age_years", "node_count", "site_id")]
    lines += [
        (*case, 40.5 + i % 37, i % 5, i % 2)
        for i, case in enumerate(cases + cases[:10])
    ]
    (tmp_path / "cohort_cases.csv").write_text(
        "".join(",".join(map(str, line)) + "\n" for line in lines)
    )
    run("regress", "--per-site", source=tmp_path, target=tmp_path)
    run("train", source=tmp_path, target=tmp_path)
    run(
        "score",
        "--models",
        f"{tmp_path}/clinical_models",
        source=odd_tables,
        target=tmp_path,
    )

    def read_output(name):
        return Output(spark, f"{tmp_path}/{name}").read_parquet()

    assert (
        read_output("loaded_cases").count(),
        read_output("quarantine/repeated_keys").count(),
    ) == (80, 10)
    assert collect_sorted_rows(
        read_output("site_coefficients").select("site_id").distinct()
    ) == [(0,), (1,)]
    assert (
        read_output("intake_scores").filter("score BETWEEN 0 AND 1").count() == 3 * 80
    )


def test_study_builds_cohort_once_and_saved_models_score_new_cases(
    spark, shard_folder, odd_tables, tmp_path
):
    run("dropout", source=shard_folder, target=tmp_path)
    run("dropout", source=shard_folder, target=tmp_path)
    run(
        "score",
        "--models",
        f"{tmp_path}/dropout_models",
        source=odd_tables,
        target=tmp_path,
    )

    for name, n_versions in {"cohort": 1, "dropout_results": 2}.items():
        assert len(list(Output(spark, f"{tmp_path}/{name}").versions())) == n_versions
    assert (
        Output(spark, f"{tmp_path}/intake_scores")
        .read_parquet()
        .filter("score BETWEEN 0 AND 1")
        .count()
        == 3 * 80
    )


def test_experiment_runs_on_single_wide_csv(spark, cases, tmp_path):
    lines = [WIDE_COLUMNS, *cases, ("", 1), ('"broken',)]
    (tmp_path / "cohort_cases.csv").write_text(
        "".join(",".join(map(str, line)) + "\n" for line in lines)
    )
    run("experiment", source=tmp_path, target=tmp_path / "out")
    results = Output(spark, f"{tmp_path}/out/results").read_document()

    assert results["eda_summary"]["n_rows"] == 80
    assert len(results["cv_summary"]) == 9 + 1


@pytest.mark.parametrize(
    ("job", "written"),
    [
        (["audit"], "shard_conflicts"),
        (["load"], "cohort_cases"),
        (["train", "--per-site"], "site_models"),
        (["upsert"], "cohort_cases"),
        (["profile"], "profile_summary"),
        (["regress"], "coefficients"),
        (["regress", "--per-site"], "site_coefficients"),
        (["holdout"], "holdout_metrics"),
        (["cross-validate"], "cv_summary"),
        (["report"], "study_results"),
        (["stream", "cohort"], "live_cohort"),
        (["stream", "metrics", "--files-per-batch", "1"], "live_metrics"),
    ],
)
def test_each_job_writes_its_output(spark, odd_tables, tmp_path, job, written):
    run(*job, source=odd_tables, target=tmp_path)
    assert Output(spark, f"{tmp_path}/{written}").exists()
