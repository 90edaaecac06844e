"""Ingestion queries that build the wide cohort table from shard files and CSV exports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructField

from cohortspark.domain import (
    ALLOWED_LABELS,
    ATTRIBUTES,
    BINARY_ATTRIBUTES,
    KEY_COLUMN,
    OUTCOME,
    WIDE_COLUMNS,
)
from cohortspark.functions.csv_text import VALUE_TYPES, split_fields, unquote
from cohortspark.functions.values import NULL_TOKENS
from cohortspark.operators import merge
from cohortspark.operators.ranking import with_row_numbers
from cohortspark.plans import build
from cohortspark.runtime import materialize, new_work_folder
from cohortspark.sources.exports import SPARK_TYPES, ParsedExports
from cohortspark.sources.outputs import Output
from cohortspark.sources.shards import read_release
from cohortspark.sources.tables import read_table


def _cast_attribute_sql(value_expr: str, attribute: str) -> str:
    if attribute in BINARY_ATTRIBUTES:
        return f"CASE WHEN {value_expr} IN ('0', '0.0') THEN 0 WHEN {value_expr} IN ('1', '1.0') THEN 1 END"
    return value_expr


_LINES_CTE = """
lines AS (
    SELECT DISTINCT attribute, file_rank, file_name, line_no,
        CASE WHEN NOT list_contains(null_values, case_id) THEN case_id END AS case_id,
        CASE WHEN NOT list_contains(null_values, label) THEN label END AS value
    FROM shard_rows JOIN shard_manifest USING (file_name)),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY attribute, case_id) AS n_lines FROM lines WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY attribute, case_id ORDER BY file_rank, line_no) = 1)"""

WIDE_TABLE_SQL = f"""
WITH {_LINES_CTE}
SELECT case_id,
    {", ".join(f"max({_cast_attribute_sql('value', name)}) FILTER (attribute = '{name}') AS {name}" for name in ATTRIBUTES)}
FROM winners GROUP BY case_id"""


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each attribute's shard files in manifest order, keeping only key and value."""
    return merge.append_files(read_release(spark, folder).lines())


MANIFEST_SCAN_SQL = f"""
WITH {_LINES_CTE}
SELECT attribute, row_number() OVER (PARTITION BY attribute ORDER BY file_rank, line_no) - 1 AS row_no, case_id, value
FROM lines"""


def select_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Select the key and value from the outcome shards, renaming the value column to the attribute name."""
    return merge.attribute_table(
        read_release(spark, folder).lines().distinct(), OUTCOME
    )


SELECT_RENAME_SQL = f"WITH {_LINES_CTE} SELECT case_id, value AS {OUTCOME} FROM lines WHERE attribute = '{OUTCOME}'"


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Union the stored cohort and the merged release by column name, without deduplicating cases."""
    dfs_by_source = {
        "stored": read_table(spark, folder, "cohort_cases").select(*WIDE_COLUMNS),
        "release": build.merge_release(read_release(spark, folder)),
    }
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("source", lit(name)) for name, df in dfs_by_source.items()),
    )


UNION_ALL_SQL = f"""
SELECT {", ".join(WIDE_COLUMNS)}, 'stored' AS source FROM cohort_cases
UNION ALL SELECT *, 'release' FROM ({WIDE_TABLE_SQL})"""


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate shard lines by attribute and case, keeping the first by file rank and line number."""
    return merge.deduplicate_lines(read_release(spark, folder).lines())


DEDUP_KEEP_FIRST_SQL = f"WITH {_LINES_CTE} SELECT attribute, case_id, file_name, line_no, value, n_lines FROM winners"


def outer_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join the six deduplicated attributes on the case key, preserving raw label values."""
    deduped_df = materialize(
        dedup_keep_first(spark, folder).select("attribute", KEY_COLUMN, "value")
    )
    return merge.outer_merge(
        [merge.attribute_table(deduped_df, name) for name in ATTRIBUTES], KEY_COLUMN
    )


OUTER_MERGE_SQL = f"""
WITH {_LINES_CTE}
SELECT case_id, {", ".join(f"max(value) FILTER (attribute = '{name}') AS {name}" for name in ATTRIBUTES)}
FROM winners GROUP BY case_id"""


def shard_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a release against its manifest and the allowed labels before it is merged."""
    release = read_release(spark, folder)
    return merge.validate_files(release.rows, release.manifest_table(), ALLOWED_LABELS)


SHARD_VALIDATION_SQL = f"""
WITH {_LINES_CTE},
delivered AS (SELECT file_name, count(*) AS n_delivered, count(DISTINCT line_no) AS n FROM shard_rows GROUP BY ALL),
checked AS (
    SELECT shard_manifest.file_name,
        count(line_no) - count(case_id) AS missing_keys,
        count(line_no) - count(value) AS missing_labels,
        count(*) FILTER (CASE WHEN lines.attribute IN {BINARY_ATTRIBUTES} THEN value NOT IN ('0', '1', '0.0', '1.0')
                              WHEN lines.attribute = 'braf_status' THEN value NOT IN ('M', 'WT', 'FAIL')
                              ELSE value NOT IN ('M', 'WT') END) AS bad_labels,
        count(case_id) - count(DISTINCT case_id) AS repeated_keys
    FROM shard_manifest LEFT JOIN lines USING (file_name) GROUP BY ALL)
SELECT file_name, checked.file_name IS NOT NULL AS listed, coalesce(n_delivered, 0) AS n_delivered,
    coalesce(n, 0) AS n_lines, missing_keys, missing_labels, bad_labels, repeated_keys
FROM delivered FULL JOIN checked USING (file_name)"""


def shard_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List cases with conflicting shard values to show what keep-first deduplication discards."""
    return merge.find_conflicts(read_release(spark, folder).lines(), BINARY_ATTRIBUTES)


SHARD_CONFLICTS_SQL = f"""
WITH {_LINES_CTE},
compared AS (
    SELECT *,
        CASE WHEN attribute IN {BINARY_ATTRIBUTES} AND value IN ('0.0', '1.0') THEN value[1] ELSE value END AS own,
        first_value(own) OVER (PARTITION BY attribute, case_id ORDER BY file_rank, line_no) AS kept_value
    FROM lines WHERE case_id IS NOT NULL)
SELECT attribute, case_id, kept_value, count(*) AS n_lines,
    count(*) FILTER (own IS DISTINCT FROM kept_value) AS n_differing, count(DISTINCT file_name) AS n_files
FROM compared GROUP BY ALL HAVING n_differing > 0"""


def outer_merge_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report join key overlap across the six attributes."""
    return merge.compute_attribute_coverage(read_release(spark, folder).lines())


OUTER_MERGE_COVERAGE_SQL = f"""
WITH {_LINES_CTE}
SELECT attributes, n_attributes, count(*) AS n_cases
FROM (SELECT string_agg(attribute, ',' ORDER BY attribute) AS attributes, count(*)::INT AS n_attributes
      FROM winners GROUP BY case_id)
GROUP BY ALL"""


def build_cohort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the release and report the result's shape, first cases, null counts and outcome distribution."""
    return build.build_report(build.merge_release(read_release(spark, folder)))


BUILD_COHORT_REPORT_SQL = f"""
WITH wide AS ({WIDE_TABLE_SQL})
SELECT 'shape' AS section, 'n_rows' AS item, count(*) AS n FROM wide
UNION ALL SELECT 'shape', 'n_cols', 7
{" ".join(f"UNION ALL SELECT 'nulls', '{name}', count(*) - count({name}) FROM wide" for name in WIDE_COLUMNS)}
UNION ALL SELECT 'outcome', coalesce({OUTCOME}::VARCHAR, 'null'), count(*) FROM wide GROUP BY {OUTCOME}
UNION ALL SELECT 'head', case_id, row_number() OVER (ORDER BY case_id) - 1 AS n FROM wide QUALIFY n < 3"""


def load_or_build(spark: SparkSession, folder: str) -> DataFrame:
    """Load or build the cohort twice in a new store, and return the second result with a `builds` count."""
    store_path = new_work_folder(spark, "cohort")
    results = [
        build.load_or_build(spark, store_path, lambda: read_release(spark, folder))
        for _ in range(2)
    ]
    return results[-1].cohort.withColumn(
        "builds", lit(sum(result.built for result in results))
    )


LOAD_OR_BUILD_SQL = f"SELECT *, 1 AS builds FROM ({WIDE_TABLE_SQL})"


def cohort_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the release into a stored copy of the cohort, marking each case as inserted, updated or unchanged."""
    store_path = new_work_folder(spark, "upsert")
    target = Output(spark, f"{store_path}/{build.STORED_CASES}")
    target.write_parquet(read_table(spark, folder, "cohort_cases"))
    return build.upsert_release(read_release(spark, folder), target, store_path).select(
        *WIDE_COLUMNS, "action"
    )


def _upserted_sql(attribute: str) -> str:
    return f"CASE WHEN list_contains(delivered, '{attribute}') THEN new.{attribute} ELSE old.{attribute} END"


COHORT_UPSERT_SQL = f"""
WITH {_LINES_CTE},
new AS (FROM ({WIDE_TABLE_SQL}) JOIN (SELECT case_id, list(attribute) AS delivered FROM winners GROUP BY ALL)
        USING (case_id))
SELECT case_id, {", ".join(f"{_upserted_sql(name)} AS {name}" for name in ATTRIBUTES)},
    CASE WHEN old.case_id IS NULL THEN 'inserted'
         WHEN {" OR ".join(f"{_upserted_sql(name)} IS DISTINCT FROM old.{name}" for name in ATTRIBUTES)} THEN 'updated'
         ELSE 'unchanged' END AS action
FROM cohort_cases AS old FULL JOIN new USING (case_id)"""


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Assign row numbers to the cohort in key order, comparing keys as strings by Unicode code point."""
    cohort_df = read_table(spark, folder, "cohort_cases").select(*WIDE_COLUMNS)
    return with_row_numbers(cohort_df, [], col(KEY_COLUMN), "row_no").select(
        "row_no", *WIDE_COLUMNS
    )


SORT_BY_KEY_SQL = f"""
SELECT row_number() OVER (ORDER BY {KEY_COLUMN}) - 1 AS row_no, {", ".join(WIDE_COLUMNS)} FROM cohort_cases"""


def head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's first three cases in key order."""
    return (
        read_table(spark, folder, "cohort_cases")
        .select(*WIDE_COLUMNS)
        .orderBy(KEY_COLUMN)
        .limit(3)
    )


HEAD_SQL = (
    f"SELECT {', '.join(WIDE_COLUMNS)} FROM cohort_cases ORDER BY {KEY_COLUMN} LIMIT 3"
)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cohort as CSV with a header, and read back the raw record for each case."""
    output = Output(spark, new_work_folder(spark, "csv"))
    output.write_csv(read_table(spark, folder, "cohort_cases").select(*WIDE_COLUMNS))
    records_df = output.read_csv_records().select(
        split_fields(col("record"))[0].alias(KEY_COLUMN), "record"
    )
    return records_df.withColumn(KEY_COLUMN, unquote(col(KEY_COLUMN)))


CSV_SINK_SQL = f"""
SELECT case_id, array_to_string(list_transform(
    [{", ".join(f"coalesce({name}::VARCHAR, '')" for name in WIDE_COLUMNS)}],
    lambda text: CASE WHEN regexp_matches(text, '[,"\\r\\n]') THEN '"' || replace(text, '"', '""') || '"' ELSE text END
), ',') AS record
FROM cohort_cases"""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'
_EXPORTS_CTE = f"""
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda text: CASE WHEN text[1] = '"' THEN replace(text[2:-2], '""', '"') ELSE text END) END AS fields
    FROM export_lines),
headers AS (
    SELECT file_name, line_no AS header_no, fields AS header FROM parsed
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)),
data AS (
    SELECT file_name, line_no, header, coalesce(len(fields) > len(header), true) AS malformed,
        list_transform(fields, lambda text: CASE WHEN text NOT IN {NULL_TOKENS} THEN text END) AS present
    FROM parsed JOIN headers USING (file_name) WHERE line_no > header_no AND line_text <> '')"""


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse CSV exports into typed cohort rows, converting null tokens to nulls and flagging malformed lines."""
    return build.scan_exports(
        read_table(spark, folder, "export_lines"), new_work_folder(spark, "exports")
    )


def _export_field_sql(name: str) -> str:
    return _cast_attribute_sql(
        f"(CASE WHEN NOT malformed THEN present[list_position(header, '{name}')] END)",
        name,
    )


CSV_SCAN_SQL = f"""
WITH {_EXPORTS_CTE}
SELECT file_name, line_no, malformed, {", ".join(f"{_export_field_sql(name)} AS {name}" for name in WIDE_COLUMNS)}
FROM data"""


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each CSV export from all of its lines."""
    return ParsedExports(read_table(spark, folder, "export_lines")).column_types()


CSV_INFER_TYPES_SQL = f"""
WITH {_EXPORTS_CTE},
names AS (SELECT file_name, unnest(range(len(header)))::INT AS column_no, unnest(header) AS column_name FROM headers),
cells AS (
    SELECT names.*, line_no, present[column_no + 1] AS value
    FROM names LEFT JOIN (FROM data WHERE NOT malformed) USING (file_name))
SELECT file_name, column_no, column_name,
    CASE WHEN count(value) = 0 THEN 'empty'
         WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]{{1,18}}')) THEN 'integer'
         WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'decimal'
         ELSE 'text' END AS inferred_type,
    count(value) AS n_values, count(line_no) - count(value) AS n_missing
FROM cells GROUP BY ALL"""


def load_wide_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load all columns of the CSV exports into one cohort table, and unpivot it to one row per case and column."""
    cohort_df = build.load_exports(
        read_table(spark, folder, "export_lines"), new_work_folder(spark, "exports")
    )

    def build_value_struct(field: StructField) -> Column:
        header = field.metadata["header"]
        value_type = field.metadata["value_type"]
        value_columns = (
            (col(field.name) if value_type == name else lit(None))
            .cast(SPARK_TYPES[name])
            .alias(f"{name}_value")
            for name in ("integer", "decimal", "text")
        )
        return struct(
            lit(header).alias("column_name"),
            lit(value_type).alias("column_type"),
            *value_columns,
        )

    return cohort_df.select(
        KEY_COLUMN,
        inline(array(*map(build_value_struct, cohort_df.drop(KEY_COLUMN).schema))),
    )


LOAD_WIDE_CSV_SQL = f"""
WITH {_EXPORTS_CTE},
kinds AS (
    SELECT column_name,
        CASE WHEN column_name IN {BINARY_ATTRIBUTES} THEN 'integer' WHEN column_name IN {ATTRIBUTES} THEN 'text'
             ELSE arg_max(inferred_type, list_position({list(VALUE_TYPES)}, inferred_type)) END AS column_type
    FROM ({CSV_INFER_TYPES_SQL}) WHERE column_name <> '{KEY_COLUMN}' GROUP BY column_name),
winners AS (
    SELECT header, present, present[list_position(header, '{KEY_COLUMN}')] AS {KEY_COLUMN} FROM data
    WHERE NOT malformed AND header IS NOT NULL AND {KEY_COLUMN} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMN} ORDER BY file_name, line_no) = 1)
SELECT {KEY_COLUMN}, column_name, column_type,
    CASE WHEN column_name IN {BINARY_ATTRIBUTES} THEN {_cast_attribute_sql("field", OUTCOME)}
         WHEN column_type = 'integer' THEN field::BIGINT END AS integer_value,
    CASE WHEN column_type = 'decimal' THEN field::DOUBLE END AS decimal_value,
    CASE WHEN column_type = 'text' THEN field END AS text_value
FROM (SELECT *, present[list_position(header, column_name)] AS field FROM winners, kinds)"""
