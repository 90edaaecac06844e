"""Corpus operators with production settings, each taking a SparkSession and a table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    sort_array,
)

from cohortspark.llm.exact_dedup import find_exact_duplicates
from cohortspark.llm.frames import text_or_empty
from cohortspark.llm.line_dedup import drop_repeated_blocks
from cohortspark.llm.lm_scoring import score_documents
from cohortspark.llm.mixing import MixConfig, plan_mix
from cohortspark.llm.packing import pack_sequences, explode_pieces
from cohortspark.llm.quality_classifier import fit_classifier, with_quality_score
from cohortspark.llm.quality_rules import with_quality_metrics
from cohortspark.llm.sharding import assign_shards
from cohortspark.llm.simhash import find_near_duplicates
from cohortspark.llm.token_counts import with_token_counts
from cohortspark.sources.tables import table_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIX_CONFIG = MixConfig(weights=(1, 2, 3), share=1.0, max_epochs=3)
NUM_SHARDS = 16


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the `documents` table, which has at least `doc_id`, `text` and `source`."""
    return spark.read.parquet(table_path(sf_dir, "documents"))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents with the production settings and return one row per piece, with its `ids` and their CRC-32."""
    pieces_df = explode_pieces(
        pack_sequences(docs, PACKING_TOKENIZER, SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts_df = with_token_counts(
        read_documents(spark, sf_dir).select("doc_id", "text"), COUNTING_TOKENIZER
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_checksums(read_documents(spark, sf_dir)).drop("ids")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in earlier documents, returning the remaining text and the removed blocks' positions."""
    return drop_repeated_blocks(read_documents(spark, sf_dir).select("doc_id", "text"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled good, holding out a third of the labels from training."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    is_held_out = _fold_id(3).eqNullSafe(1)
    model = fit_classifier(
        docs,
        spark.read.parquet(table_path(sf_dir, "labels")).filter(~is_held_out),
        "quality",
    )
    return with_quality_score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the lowest id in its near-duplicate component."""
    components_df = find_near_duplicates(
        read_documents(spark, sf_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document, with its source's size and target."""
    plan_df = plan_mix(read_documents(spark, sf_dir), MIX_CONFIG)
    grouped_docs = plan_df.groupBy(
        col("id").alias("doc_id"), "content", "size", "source_size", "target"
    )
    sampled_words = expr("sum(IF(shard IS NULL, 0, rows * size)) AS taken")
    return grouped_docs.agg(
        sampled_words, sort_array(collect_list("shard")).alias("shards")
    ).drop("content")


def quality_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's length, symbol and repetition metrics, and whether it passes the quality rules."""
    return with_quality_metrics(
        read_documents(spark, sf_dir).select("doc_id", "text")
    ).drop("text")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under unigram and trigram models trained with a 10% holdout."""
    return score_documents(
        read_documents(spark, sf_dir), training=_fold_id(10) != 0, order=3
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and position (`slot`), balancing shards by bytes and co-locating identical texts."""
    checksum = crc32(text_or_empty("text").cast("binary")).alias("text_crc32")
    assigned_df = assign_shards(
        read_documents(spark, sf_dir), NUM_SHARDS, group_col="text", carry=[checksum]
    )
    shard_exprs = [
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
    ]
    return assigned_df.selectExpr(
        "doc_id", "size", "text_crc32", *shard_exprs, "virtual_slot", "map_version"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the highest-id document with identical text, which deduplication retains."""
    return find_exact_duplicates(
        read_documents(spark, sf_dir),
        carry=[sha2(text_or_empty("text"), 256).alias("text_sha256")],
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""
