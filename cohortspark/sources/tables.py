"""The input tables of a data folder, each stored as `<name>.parquet` and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

_CASE_FEATURES = (
    "msi_status int, kras_status string, ras_status string, nras_status string, braf_status string, "
    "age_years double, node_count int, site_id bigint"
)

MODEL_PARAMETERS = (
    "numeric_inputs array<struct<name: string, fill: double, mean: double, sd: double>>, "
    "category_inputs array<struct<name: string, fill: string, category: string>>, "
    "layers array<struct<weights: array<array<double>>, bias: array<double>>>"
)

SCHEMAS = {
    "shard_manifest": "file_name string, attribute string, file_rank int, null_values array<string>",
    "shard_rows": (
        "file_name string, line_no bigint, case_id string, slide_id string, label string, remark string, "
        "received_at timestamp"
    ),
    "export_lines": "file_name string, line_no bigint, line_text string",
    "cohort_cases": f"case_id string, died_within_5_years int, {_CASE_FEATURES}",
    "intake_cases": f"intake_id bigint, case_id string, {_CASE_FEATURES}, sampled_at timestamp, received_at timestamp",
    "model_specs": (
        "model string, model_rank int, learner string, use_class_weight boolean, class_weight_in_model boolean, "
        "tune_threshold boolean, use_interactions boolean"
    ),
    "saved_models": f"model_name string, {MODEL_PARAMETERS}",
    "holdout_scores": (
        "study_id bigint, model string, split string, case_id string, label int, score double, scored_at timestamp"
    ),
    "fold_scores": (
        "study_id bigint, model string, repeat_no int, fold_no int, split string, case_id string, label int, "
        "score double"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one of the tables in `SCHEMAS` as a stream that picks up each new file."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files over a week older than the newest one, but late-arriving files must be processed.
    reader = reader.option("maxFileAge", "36500d")
    # A plain path must be a folder, whereas a glob matches a single file as well.
    return reader.parquet(table_path(folder, f"{{{name}}}"))
