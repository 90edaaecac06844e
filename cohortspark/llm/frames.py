"""DataFrame helpers for avoiding large shuffles and mitigating data skew. None of them use Python UDFs."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from cohortspark.runtime import estimate_size_bytes, parallelism, new_work_folder

SMALL_BYTES_PER_CORE = 4 * 2**20
BITMAP_FILTER_WORDS = 2**19


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame so that it uses every core, preserving row order within each partition."""
    num_partitions = parallelism(df.sparkSession)
    if estimate_size_bytes(df) > num_partitions * SMALL_BYTES_PER_CORE:
        return df
    numbered = df.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("number")
    )
    return (
        numbered.repartition(num_partitions, "number")
        .sortWithinPartitions("number")
        .select("row.*")
    )


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Write large rows to a bucketed table on shared storage so that grouping or joining by `key` needs no shuffle.

    Each task writes one file per bucket it has rows for. The catalog entry is dropped as soon as the table is opened.
    """
    spark = df.sparkSession
    table_name = f"cohortspark_{uuid.uuid4().hex}"
    num_buckets = min(
        get_shuffle_partitions(df),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=new_work_folder(spark, "buckets")
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def split_by_bitmap_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into the rows whose 64-bit hash `key` may be in `keys_df.key` and the rest.

    The keys are broadcast as a bitmap of at most `BITMAP_FILTER_WORDS` longs. The false positive rate grows with
    the number of keys, so callers must follow up with an exact check on the first DataFrame.
    """
    word_index = pmod(shiftright("key", 6), lit(BITMAP_FILTER_WORDS)).alias("word")
    bitmap = keys_df.groupBy(word_index).agg(
        expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
    )
    keyed = df.select(struct("*").alias("row"), key.alias("key")).select(
        "*", word_index
    )
    joined = keyed.join(broadcast(bitmap), "word", "left")
    is_candidate = expr("getbit(bits, int(key & 63)) <=> 1")
    return joined.filter(is_candidate).select("row.*"), joined.filter(
        ~is_candidate
    ).select("row.*")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggs: Mapping[str, tuple[Callable[..., Column], Column | str]],
) -> DataFrame:
    """Add per-group aggregates to each row. The grouping `key` must not contain nulls.

    `aggs` maps each output column to a (function, value) pair, where the function is `F.min`, `F.max` or `F.sum`.
    Groups are salted on `salt_by`, so a task merges at most one partial aggregate per shuffle partition for a group.
    """
    salted = _with_salt(df, salt_by)
    partials = salted.groupBy(key, "_salt").agg(
        *(func(value).alias(name) for name, (func, value) in aggs.items())
    )
    merged = partials.withColumns(
        {
            name: func(name).over(Window.partitionBy(key))
            for name, (func, _) in aggs.items()
        }
    )
    return salted.join(merged, [key, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner join on a skewed `key`, salting `df` on `salt_by` and replicating matching `lookup_df` rows per salt."""
    salted = _with_salt(df, salt_by)
    salts = salted.groupBy(key).agg(collect_set("_salt").alias("_salt"))
    replicated = lookup_df.join(salts, key).withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df))).cast("int")
    )
