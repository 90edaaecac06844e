"""Command-line interface with one subcommand per job, each taking an input and an output folder."""

import argparse
import json
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortspark.domain import ALLOWED_LABELS, BINARY_ATTRIBUTES
from cohortspark.operators import merge
from cohortspark.plans import build
from cohortspark.plans.crossval import run_cross_validation
from cohortspark.plans.dropout import run_dropout_study
from cohortspark.plans.experiment import run_experiment
from cohortspark.plans.holdout import run_holdout_study
from cohortspark.plans.inputs import (
    load_saved_models,
    load_specs,
    run_with_label_validation,
)
from cohortspark.plans.intake import score_submissions
from cohortspark.plans.logged import write_study_documents
from cohortspark.plans.profile import run_profile
from cohortspark.plans.regression import (
    cohort_coefficients,
    score_per_site,
    site_coefficients,
    store_site_models,
)
from cohortspark.plans.training import train_clinical_models
from cohortspark.runtime import build_session
from cohortspark.sources.exports import read_export_lines
from cohortspark.sources.files import HadoopFileSystem
from cohortspark.sources.outputs import Output, write_tables
from cohortspark.sources.shards import read_release, stream_release
from cohortspark.sources.tables import read_table, stream_table, table_path
from cohortspark.streaming import jobs
from cohortspark.streaming.sinks import Sinks

SHOWN_ROWS = 50


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check a release of shard files: counts per file, conflicting lines and overlap of the attributes."""
    release = read_release(spark, options.input)
    tables = {
        "shard_validation": merge.validate_files(
            release.rows, release.manifest_table(), ALLOWED_LABELS
        ),
        "shard_conflicts": merge.find_conflicts(release.lines(), BINARY_ATTRIBUTES),
        "shard_coverage": merge.compute_attribute_coverage(release.lines()),
    }
    write_tables(spark, options.output, tables)
    _show_output(spark, options, "shard_validation")


def _run_build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a release of shard files into the wide cohort table, stored as sorted CSV."""
    cohort = build.build_cohort(read_release(spark, options.input), options.output)
    _show(build.build_report(cohort))


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load wide CSV exports into one typed cohort table that keeps every column and holds each case once."""
    if HadoopFileSystem(spark, options.input).exists(
        table_path(options.input, "export_lines")
    ):
        lines = read_table(spark, options.input, "export_lines")
    else:
        lines = read_export_lines(spark, f"{options.input}/*.csv")
    build.load_exports(lines, options.output).printSchema()


def _run_upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a release into the output's copy of the cohort, which starts as the input's cohort."""
    table = Output(spark, f"{options.output}/{build.STORED_CASES}")
    if not table.exists():
        table.write_parquet(build.load_cohort(spark, options.input, options.output))
    merged = build.upsert_release(
        read_release(spark, options.input), table, options.output
    )
    _show(merged.groupBy("action").count())


def _run_profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Profile the cohort: missing values and death rates by marker."""
    summary = run_profile(
        build.load_cohort(spark, options.input, options.output), options.output
    )
    print(json.dumps(summary, indent=2))


def _run_regression(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit the class-balanced logistic regression and store its odds ratios."""
    name, fit = (
        ("site_coefficients", site_coefficients)
        if options.per_site
        else ("coefficients", cohort_coefficients)
    )
    write_tables(
        spark,
        options.output,
        {name: run_with_label_validation(spark, options.input, options.output, fit)},
    )
    _show_output(spark, options, name)


def _run_training(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit and store a regression, boosted trees and a network on the numbers and markers, for later scoring."""
    job = store_site_models if options.per_site else train_clinical_models
    run_with_label_validation(
        spark, options.input, options.output, partial(job, output_folder=options.output)
    )


def _run_holdout(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the baseline network with its four improvements on held-out cases."""
    run_with_label_validation(
        spark,
        options.input,
        options.output,
        partial(run_holdout_study, output_folder=options.output),
    )
    _show_output(spark, options, "model_comparison")


def _run_cross_validation(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare all model configurations by repeated stratified cross-validation."""
    study = partial(
        run_cross_validation,
        specs=load_specs(spark, options.input),
        output_folder=options.output,
    )
    run_with_label_validation(spark, options.input, options.output, study)
    _show_output(spark, options, "cv_leaderboard")


def _run_experiment(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run profile, hold-out study and cross-validation, and write one results document."""
    run_experiment(spark, options.input, options.output)
    _show_output(spark, options, "cv_leaderboard")
    _show_output(spark, options, "model_comparison")


def _run_dropout(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare a plain network with dropout networks, and write one results document."""
    _show(run_dropout_study(spark, options.input, options.output))


def _run_scoring(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the new cases with saved models."""
    intake = read_table(spark, options.input, "intake_cases")
    if options.site_models:
        scores = score_per_site(
            intake, Output(spark, options.site_models).read_parquet()
        )
    else:
        scores = score_submissions(
            intake, load_saved_models(spark, options.input, options.models)
        )
    write_tables(spark, options.output, {"intake_scores": scores})


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn the scores that studies logged into one results document per study."""
    holdout_scores, fold_scores = (
        read_table(spark, options.input, name)
        for name in ("holdout_scores", "fold_scores")
    )
    write_study_documents(
        holdout_scores, fold_scores, Output(spark, f"{options.output}/study_results")
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current as files arrive. A rerun on the same output folder resumes."""
    sinks = Sinks(options.output, options.interval)

    def read_stream(name: str) -> DataFrame:
        return stream_table(spark, options.input, name, options.files_per_batch)

    match options.table:
        case "cohort":
            job = jobs.maintain_cohort(
                stream_release(spark, options.input, options.files_per_batch), sinks
            )
        case "scores":
            models = load_saved_models(spark, options.input, options.models)
            job = jobs.score_intake(read_stream("intake_cases"), models, sinks)
        case "metrics":
            job = jobs.maintain_metrics(read_stream("holdout_scores"), sinks)
        case _:
            job = jobs.track_missingness(read_stream("intake_cases"), sinks)
    job.result()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `run` to its handler."""
    parser = argparse.ArgumentParser(
        prog="cohortspark", description="Cohort studies on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    runners = {
        "audit": _run_audit,
        "build": _run_build,
        "load": _run_load,
        "upsert": _run_upsert,
        "profile": _run_profile,
        "regress": _run_regression,
        "train": _run_training,
        "holdout": _run_holdout,
        "cross-validate": _run_cross_validation,
        "experiment": _run_experiment,
        "dropout": _run_dropout,
        "score": _run_scoring,
        "report": _run_report,
        "stream": _run_stream,
    }
    commands = {}
    for name, run in runners.items():
        commands[name] = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        commands[name].add_argument(
            "--input", required=True, help="folder of input tables or shard files"
        )
        commands[name].add_argument(
            "--output", required=True, help="folder for results; a rerun replaces them"
        )
        commands[name].set_defaults(run=run)
    for name in ("score", "stream"):
        commands[name].add_argument(
            "--models", help="a study's output of models, in place of the input's"
        )
    for name in ("regress", "train"):
        commands[name].add_argument(
            "--per-site", action="store_true", help="fit one regression for every site"
        )
    commands["score"].add_argument(
        "--site-models",
        help="the output of 'train --per-site', in place of other models",
    )
    commands["stream"].add_argument(
        "table", choices=["cohort", "scores", "metrics", "missingness"]
    )
    commands["stream"].add_argument(
        "--interval", help="keep running, with a batch every e.g. '1 minute'"
    )
    commands["stream"].add_argument(
        "--files-per-batch", type=int, help="the most new files that a batch reads"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cohortspark").setLevel(logging.INFO)
    options.run(build_session(), options)


def _show(df: DataFrame) -> None:
    df.orderBy(*df.columns[:2]).show(SHOWN_ROWS, truncate=False)


def _show_output(spark: SparkSession, options: argparse.Namespace, name: str) -> None:
    _show(Output(spark, f"{options.output}/{name}").read_parquet())
