"""Filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, regardless of column names or nulls. Every stage processes texts without
truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.llm.exact_dedup import drop_exact_duplicates
from cohortspark.llm.mixing import mix_sources
from cohortspark.llm.quality_rules import drop_low_quality
from cohortspark.llm.queries import (
    MAX_BIT_DISTANCE,
    MIX_CONFIG,
    SHINGLE_WORDS,
    pack_with_checksums,
    read_documents,
)
from cohortspark.llm.simhash import drop_near_duplicates
from cohortspark.runtime import materialize_columnar


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly markup. Null and empty texts count as too short."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text counts as empty; null ids rank lowest."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per connected component of SimHash near-duplicates. Null ids sort last."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times with its original id.

    A null source is treated as a distinct source. Texts without words are dropped.
    """
    return mix_sources(docs, MIX_CONFIG)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the pieces with their ids. Empty text yields one end token."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize_columnar(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
