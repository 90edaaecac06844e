"""Exact deduplication with an extendible hash index (Fagin et al. 1979), using only DataFrame operations.

A text's key is its 64-bit hash. A directory maps key prefixes to buckets, so each bucket covers a key range. Texts
whose key occurs once are unique and need no shuffle. The rest are partitioned by bucket, where texts that share a
key form a collision chain and are compared byte for byte. Splitting a bucket cannot reduce the skew from a hot key,
so its chain is divided into overflow pages that are partitioned independently.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    expr,
    least,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cohortspark.llm.frames import (
    column,
    get_shuffle_partitions,
    split_by_bitmap_filter,
    text_or_empty,
)
from cohortspark.runtime import materialize_columnar, new_work_folder
from cohortspark.sources.files import HadoopFileSystem

BUCKET_ROWS = 50_000
MIN_BUCKET_ROWS = 32
MAX_DEPTH = 20


def grow_directory(row_counts: Sequence[int], capacity: int) -> list[int]:
    """Return the local depth of each slot's bucket, given the row count per key prefix.

    The number of prefixes must be a power of two. Starting from one bucket, the directory doubles while any bucket
    exceeds `capacity`. Only those buckets split; each of the others is then shared by twice as many slots.
    """
    cumulative, depths = [0, *accumulate(row_counts)], [0]
    while len(depths) < len(row_counts):
        width = len(row_counts) // len(depths)
        over_capacity = [
            cumulative[i + width] - cumulative[i] > capacity
            for i in range(0, len(row_counts), width)
        ]
        if not any(over_capacity):
            break
        depths = [
            depth + needs_split
            for depth, needs_split in zip(depths, over_capacity)
            for _ in range(2)
        ]
    return depths


@dataclass(frozen=True)
class HashIndex:
    """A corpus's hash index on shared storage: a `directory` of 2 ** `depth` slots, and `buckets` sorted by key."""

    spark: SparkSession
    folder: str
    depth: int
    capacity: int
    key_bits: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        folder: str | None = None,
        bucket_rows: int = BUCKET_ROWS,
        key_bits: int = 64,
    ) -> Self:
        """Build an index of the texts in a new `folder`. The size parameters affect only partitioning, not results.

        A bucket or page holds about `bucket_rows` rows: fewer if tasks would otherwise be idle, and more if there
        would be over 2 ** `MAX_DEPTH` buckets or pages.
        """
        spark = docs.sparkSession
        keys = docs.groupBy(
            _hash_key(text_or_empty(text_col), key_bits).alias("key")
        ).agg(count("*").alias("copies"))
        keys = materialize_columnar(keys)
        num_rows = keys.agg(F.sum("copies")).first()[0] or 0
        parallel_capacity = max(
            MIN_BUCKET_ROWS, num_rows // (4 * get_shuffle_partitions(docs))
        )
        capacity = max(
            min(bucket_rows, parallel_capacity), math.ceil(num_rows / 2**MAX_DEPTH)
        )

        prefix_bits = min(MAX_DEPTH, (num_rows // capacity).bit_length() + 2)
        counts = dict(
            keys.groupBy(_key_prefix(prefix_bits))
            .agg(F.sum(least("copies", lit(capacity))))
            .collect()
        )
        depths = grow_directory(
            [counts.get(prefix, 0) for prefix in range(2**prefix_bits)], capacity
        )
        index = cls(
            spark,
            folder or new_work_folder(spark, "hash-index"),
            max(depths),
            capacity,
            key_bits,
        )
        index._write(depths, keys)
        return index

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index previously written by `build`."""
        return cls(
            spark,
            folder,
            **json.loads(HadoopFileSystem(spark, folder).read(f"{folder}/index.json")),
        )

    @property
    def directory(self) -> DataFrame:
        """One row per `slot`, with its `bucket` (identified by its first slot) and the bucket's `local_depth`."""
        return self.spark.read.csv(
            f"{self.folder}/directory.csv", "slot long, bucket int, local_depth int"
        )

    @property
    def buckets(self) -> DataFrame:
        """One row per `key`, with its `bucket` and row count (`copies`)."""
        return self.spark.read.schema("bucket int, key long, copies long").parquet(
            f"{self.folder}/buckets"
        )

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add a `bucket` column by looking up each row's `key` in the directory."""
        slots = broadcast(self.directory.select("slot", "bucket"))
        return (
            df.withColumn("slot", _key_prefix(self.depth))
            .join(slots, "slot", "left")
            .drop("slot")
        )

    def overflowing(self) -> DataFrame:
        """Return the keys over bucket capacity (fewer than 2 ** `MAX_DEPTH`), each with its number of `pages`."""
        pages = ceil(col("copies") / self.capacity).alias("pages")
        return self.buckets.filter(col("copies") > self.capacity).select("key", pages)

    def _write(self, depths: Sequence[int], keys: DataFrame) -> None:
        fs = HadoopFileSystem(self.spark, self.folder)
        lines = (
            f"{slot},{slot - slot % 2 ** (self.depth - depth)},{depth}\n"
            for slot, depth in enumerate(depths)
        )
        fs.create(f"{self.folder}/directory.csv", "".join(lines).encode())
        self.with_bucket(keys).repartition("bucket").sortWithinPartitions(
            "key"
        ).write.parquet(f"{self.folder}/buckets")
        metadata = {
            "depth": self.depth,
            "capacity": self.capacity,
            "key_bits": self.key_bits,
        }
        fs.create(f"{self.folder}/index.json", json.dumps(metadata).encode())


def find_exact_duplicates(
    docs: DataFrame,
    *,
    carry: Sequence[Column] = (),
    index: HashIndex | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group rows by identical text, and return each row's id, `keep_id`, `group_size` and `kept` flag.

    The row with the largest id in each group is kept. The named expressions in `carry` are appended as extra
    columns. Pass `index` to reuse an index built on the same rows.

    Null and empty texts are treated as equal, and texts are compared in full regardless of length. Null ids rank
    lowest. Fully duplicated rows are each counted and returned, but exactly one row per group is `kept`. Other
    columns are ignored, and empty input gives an empty result.
    """
    marked = _mark_duplicates(
        docs, struct(column(id_col), *carry), index, id_col, text_col
    )
    doc_id, *extra_cols = (
        col("row")[name].alias(name) for name in marked.schema["row"].dataType.names
    )
    return marked.select(doc_id, "keep_id", "group_size", "kept", *extra_cols)


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    index: HashIndex | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, preserving all input columns regardless of their names."""
    return (
        _mark_duplicates(docs, struct("*"), index, id_col, text_col, kept_only=True)
        .filter("kept")
        .select("row.*")
    )


def _mark_duplicates(
    docs: DataFrame,
    row: Column,
    index: HashIndex | None,
    id_col: str,
    text_col: str,
    kept_only: bool = False,
) -> DataFrame:
    index = index or HashIndex.build(docs, text_col)
    key = _hash_key(text_or_empty(text_col), index.key_bits)
    candidates, unique_docs = split_by_bitmap_filter(
        docs, key, index.buckets.filter("copies > 1")
    )
    cols = [row.alias("row"), column(id_col).alias("id")]
    chains = _group_within_pages(
        candidates.select(
            *cols, key.alias("key"), text_or_empty(text_col).alias("text")
        ),
        index,
    )
    groups = _merge_overflow_pages(
        materialize_columnar(chains.filter("leads") if kept_only else chains)
    )
    singletons = unique_docs.select(*cols).selectExpr(
        "row", "id AS keep_id", "1L AS group_size", "true AS kept"
    )
    return singletons.unionByName(
        groups.selectExpr(
            "row", "keep_id", "group_size", "leads AND id <=> keep_id AS kept"
        )
    )


def _group_within_pages(texts: DataFrame, index: HashIndex) -> DataFrame:
    """Group identical texts within each page.

    `link` is a text's position in its key's collision chain, and `leads` flags one representative row per group.
    """
    bucketed = index.with_bucket(texts).join(
        broadcast(index.overflowing()), "key", "left"
    )
    paged = bucketed.withColumn(
        "page", expr("coalesce(pmod(xxhash64(id), pages), 0)")
    ).repartition("bucket", "page")
    by_key = Window.partitionBy("bucket", "page", "key")
    by_text = Window.partitionBy("bucket", "page", "key", "text")
    rank_window = by_text.orderBy(desc_nulls_last("id"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = paged.select(
        "*",
        (row_number().over(rank_window) == 1).alias("leads"),
        F.max("id").over(group_window).alias("keep_id"),
        count("*").over(group_window).alias("group_size"),
    ).withColumn("link", dense_rank().over(by_key.orderBy("text")))
    return ranked.withColumn(
        "text", expr("IF(leads AND pages IS NOT NULL, text, NULL)")
    )


def _merge_overflow_pages(chains: DataFrame) -> DataFrame:
    """Merge duplicate groups across overflow pages by comparing one representative text per `page` and `link`."""
    join_keys = ["key", "page", "link"]
    window = Window.partitionBy("key", "text")
    merged = chains.filter("text IS NOT NULL").select(
        *join_keys,
        F.max("keep_id").over(window).alias("keep_id"),
        F.sum("group_size").over(window).alias("group_size"),
    )
    overflow_rows = (
        chains.filter("pages IS NOT NULL")
        .drop("keep_id", "group_size")
        .join(merged, join_keys)
    )
    return chains.filter("pages IS NULL").unionByName(overflow_rows)


def _hash_key(text: Column, bits: int) -> Column:
    return shiftleft(xxhash64(text), 64 - bits)


def _key_prefix(bits: int) -> Column:
    return shiftrightunsigned("key", 64 - bits) if bits else lit(0).cast("long")
