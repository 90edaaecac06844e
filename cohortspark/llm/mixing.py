"""Mix sources to target weights with a multivariate-hypergeometric splitting tree, using only DataFrame operations.

Each source's documents are concatenated in a seeded order and repeated over epochs until the source's target is
reached. That stream is split into blocks of equal word count. A binary tree over the output shards then splits the
sources' block quotas: every node samples an exact number of blocks without replacement for its left child. Each
shard takes its own range of each source's permuted blocks and shuffles their documents.

A block is a range of its source's seeded order, so a document's shards can be looked up from its hash and the block
bounds. Its text is therefore shuffled only once, directly to those shards.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    expr,
    get,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cohortspark.llm.frames import column, get_shuffle_partitions, text_or_empty
from cohortspark.operators.lookup import join_null_safe
from cohortspark.runtime import materialize_columnar

WORD = r"[^\x20\x09-\x0D]+"
SHARD_WORDS = 2**22
MIN_SHARDS = 16
MAX_SHARDS = 2**16

# Broadcast threshold for the block bounds. Large enough for `MAX_SHARDS` shards and about twenty sources.
MAX_ROUTE_BYTES = 256 * 2**20
_ROUTE_BYTES = 48


@dataclass(frozen=True)
class MixConfig:
    """Source weights, output size and sharding for a data mix.

    `weights` maps sources to weights; the key None is the null source, and omitted sources have weight 0.
    A sequence is instead assigned cyclically to the sources in code point order, nulls last. The mix has `share`
    times the corpus's word count, and no source is read more than `max_epochs` times; any shortfall is
    redistributed to the other sources by weight. If `shards` is unset, each shard holds about `SHARD_WORDS` words.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    shards: int | None = None
    blocks_per_shard: int = 64
    seed: int = 42

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in [*weights, self.share]
        ):
            raise ValueError(
                "Give at least one weight. Weights and the share must be finite and not negative."
            )
        if (
            min(
                self.max_epochs,
                self.blocks_per_shard,
                1 if self.shards is None else self.shards,
            )
            < 1
        ):
            raise ValueError("Epochs, shards and blocks per shard must be at least 1.")

    def weight_of(self, source: Column, source_index: Column) -> Column:
        """Look up a source's weight by name, or by zero-based `source_index` if `weights` is a sequence."""
        if not isinstance(self.weights, Mapping):
            return get(
                lit([float(weight) for weight in self.weights]),
                source_index % len(self.weights),
            )
        named_weights = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)), lit(list(named_weights.values()))
        ).cast("map<string, double>")
        return when(source.isNull(), float(self.weights.get(None, 0))).otherwise(
            zeroifnull(weight_map[source])
        )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return one row per sampled occurrence of a document, and one with a null `shard` per unsampled document.

    The columns are `id`, `content` (a hash of text and source), `rows`, `size` in words, `source`, `source_size`,
    the source's `target`, `epoch`, `shard`, and `order` (the sort key within a shard). Documents are never split, so
    a source misses its target by at most half a document. The plan is deterministic regardless of input partitioning.

    A null source is treated as its own source. Texts without words are never sampled. Rows with the same id, text
    and source are grouped into one document, counted in `rows` and sampled together; null ids are grouped like any
    other. Other columns are ignored, and empty input returns an empty plan.
    """
    plan, _ = _build_mix_plan(docs, config, id_col, text_col, source_col)
    return plan.withColumn("order", _order()).drop("draw", "block")


def _build_mix_plan(
    docs: DataFrame, config: MixConfig, id_col: str, text_col: str, source_col: str
) -> tuple[DataFrame, int]:
    """Return the mix plan, with `draw` and `block` columns instead of `order`, and the number of shards."""
    doc_metrics = docs.select(
        *_identity_columns(id_col, text_col, source_col),
        column(source_col).cast("string").alias("source"),
        regexp_count(text_or_empty(text_col), lit(WORD)).cast("long").alias("size"),
    )
    documents = materialize_columnar(
        doc_metrics.groupBy(*doc_metrics.columns).agg(count("*").alias("rows"))
    )
    sources = materialize_columnar(compute_source_targets(documents, config))
    target_words = sources.agg(F.sum(ceil("target"))).first()[0] or 0
    shards = config.shards or min(
        MAX_SHARDS, max(MIN_SHARDS, target_words // SHARD_WORDS)
    )
    block_words = max(1, math.ceil(target_words / (shards * config.blocks_per_shard)))

    quotas = sources.select(
        "source_no", ceil(col("target") / block_words).alias("blocks")
    ).filter("blocks > 0")
    block_shards = _assign_blocks_to_shards(
        quotas, split_quotas(quotas, shards, config.seed), config.seed
    )
    # A document is included in an epoch if its midpoint falls before the target.
    n_epochs_sql = (
        "IF(size = 0, 0, int(ceil((target - start - words / 2) / source_size)))"
    )
    occurrences = (
        _with_sampling_offsets(documents, sources, config.seed).withColumn(
            "epoch",
            explode_outer(
                expr(f"IF({n_epochs_sql} > 0, sequence(0, {n_epochs_sql} - 1), NULL)")
            ),
        )
        # Unsampled documents match no block. Salt their join keys to avoid skew.
        .withColumn(
            "block",
            expr(
                f"coalesce((epoch * source_size + start) DIV {block_words}, -1 - (draw >>> 1))"
            ),
        )
    )
    plan = occurrences.join(block_shards, ["source_no", "block"], "left")
    columns = [
        "id",
        "content",
        "rows",
        "size",
        "source",
        "source_size",
        "target",
        "epoch",
        "shard",
    ]
    return plan.select(*columns, "draw", "block"), shards


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    *,
    shard_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row of `docs` as many times as `plan_mix` samples it, with one shuffled partition per shard.

    All input columns are preserved regardless of their names. `shard_col` adds or replaces a column with the shard id.
    """
    plan, shards = _build_mix_plan(docs, config, id_col, text_col, source_col)
    keyed_rows = docs.filter(text_or_empty(text_col).rlike(WORD)).select(
        struct("*").alias("row"),
        column(source_col).cast("string").alias("source"),
        _draw(config.seed, *_identity_columns(id_col, text_col, source_col)).alias(
            "draw"
        ),
    )
    mixed = _route_to_shards(keyed_rows, plan.filter("shard IS NOT NULL"), shards)
    if shard_col:
        mixed = mixed.withColumn(
            "row", col("row").withField(f"`{shard_col}`", col("shard"))
        )
    return (
        mixed.repartitionById(shards, "shard")
        .sortWithinPartitions(_order())
        .select("row.*")
    )


def _route_to_shards(keyed_rows: DataFrame, plan: DataFrame, shards: int) -> DataFrame:
    """Replicate each row for every `epoch` and `shard` that the plan assigns to its `source` and `draw`.

    The `draw` hashes are bucketed by range (`cell`), so each row scans only a few shards' worth of blocks. With so
    many sources that the bounds exceed `MAX_ROUTE_BYTES`, this falls back to an equivalent join against the plan.
    """
    bucket = shiftright("draw", 64 - max(1, shards.bit_length() - 3)).alias("cell")
    bounds = plan.groupBy("source", bucket, "epoch", "block", "shard").agg(
        expr("struct(min(draw) AS low, max(draw) AS high, epoch, shard) AS route")
    )
    route_lookup = materialize_columnar(
        bounds.groupBy("source", "cell").agg(collect_list("route").alias("routes"))
    )
    lookup_bytes = route_lookup.selectExpr(
        f"sum({_ROUTE_BYTES}L * (size(routes) + 1) + zeroifnull(octet_length(source)))"
    ).first()[0]
    if (lookup_bytes or 0) > MAX_ROUTE_BYTES:
        assignments = plan.select("source", "draw", "epoch", "shard").distinct()
        return join_null_safe(keyed_rows, assignments, ["source", "draw"], "inner")
    joined = join_null_safe(
        keyed_rows.select("*", bucket),
        broadcast(route_lookup),
        ["source", "cell"],
        "inner",
    )
    return joined.selectExpr(
        "row",
        "draw",
        "inline(filter(routes, route -> route.low <= draw AND draw <= route.high))",
    )


def compute_source_targets(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each `source` with its `source_no`, and its `source_size` and `target` in words.

    Sources are exhausted in ascending order of words per unit of weight. For each source, assuming all earlier ones
    are exhausted gives a candidate rate of words per unit of weight for the rest. The actual rate is the maximum.
    """
    source_sizes = documents.groupBy("source").agg(
        expr("sum(rows * size) AS source_size")
    )
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weighted = (
        source_sizes.withColumn("source_no", source_index)
        .withColumn("weight", config.weight_of(col("source"), col("source_no")))
        .withColumn(
            "supply", expr(f"IF(weight > 0, {config.max_epochs} * source_size, 0)")
        )
    )
    global_window = Window.partitionBy()
    exhaustion_order = struct(try_divide("supply", "weight"), "source_no")
    allocated_words = F.sum("supply").over(Window.orderBy(exhaustion_order)) - col(
        "supply"
    )
    remaining_words = (
        F.sum("source_size").over(global_window) * float(config.share) - allocated_words
    )
    rates = weighted.withColumn(
        "rate",
        try_divide(
            remaining_words,
            F.sum("weight").over(Window.orderBy(exhaustion_order.desc())),
        ),
    )
    target = least(
        col("supply").cast("double"), F.max("rate").over(global_window) * col("weight")
    )
    return rates.select("source", "source_no", "source_size", target.alias("target"))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each source's quota across shards: a `shard` gets `blocks` permuted blocks, starting at offset `first`.

    The tree node for shards [`low`, `high`) explodes into one row per block and samples its left child's share
    without replacement. The sampled counts per source follow a multivariate hypergeometric distribution. A node's
    row count depends on the number of shards and sources, not on the corpus size.
    """
    nodes = quotas.selectExpr(
        "0 AS low", f"{shards} AS high", "source_no", "0L AS first", "blocks"
    )
    node_window = Window.partitionBy("low").orderBy(
        xxhash64(lit(seed), "low", "high", "source_no", "ticket")
    )
    n_blocks = count("*").over(
        node_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    goes_left = row_number().over(node_window) * expr(
        "bigint(high - low)"
    ) <= n_blocks * expr("middle - low")
    children_sql = """inline(array(
        struct(low, middle AS high, source_no, first, drawn AS blocks),
        struct(middle AS low, high, source_no, first + drawn AS first, blocks - drawn AS blocks)))"""
    for _ in range((shards - 1).bit_length()):
        nodes = (
            nodes.selectExpr(
                "*",
                "shiftright(low + high, 1) AS middle",
                "explode(sequence(1, blocks)) AS ticket",
            )
            .withColumn("goes_left", goes_left)
            .groupBy("low", "middle", "high", "source_no", "first", "blocks")
            .agg(count_if("goes_left").alias("drawn"))
            .selectExpr(children_sql)
            .filter("blocks > 0")
        )
    return nodes.selectExpr("low AS shard", "source_no", "first", "blocks")


def _assign_blocks_to_shards(
    quotas: DataFrame, shard_quotas: DataFrame, seed: int
) -> DataFrame:
    """Assign each `block` of each source to a `shard` using a seeded permutation."""
    rank = row_number().over(
        Window.partitionBy("source_no").orderBy(
            xxhash64(lit(seed), "source_no", "block")
        )
    )
    permuted = quotas.selectExpr(
        "source_no", "explode(sequence(0, blocks - 1)) AS block"
    ).withColumn("turn", rank)
    shard_ranks = shard_quotas.selectExpr(
        "source_no", "shard", "explode(sequence(first + 1, first + blocks)) AS turn"
    )
    return permuted.join(shard_ranks, ["source_no", "turn"]).drop("turn")


def _with_sampling_offsets(
    documents: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add the source's columns, a seeded hash `draw`, and `start`, the source's total words at lower hashes.

    The cumulative sum is partitioned by hash range, so each task processes only a small part of a source. Documents
    whose hashes collide are treated as one with their combined `words`, so placement depends only on `draw`.
    """
    range_bits = (4 * get_shuffle_partitions(documents)).bit_length()
    hashed = documents.withColumn("draw", _draw(seed, col("id"), col("content")))
    bucketed = hashed.withColumns(
        {"range": shiftright("draw", 64 - range_bits), "words": expr("rows * size")}
    )
    range_totals = bucketed.groupBy("source", "range").agg(
        F.sum("words").alias("words")
    )
    range_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("range")
    ) - col("words")
    ranges = join_null_safe(
        range_totals.select("source", "range", range_offset.alias("earlier")),
        sources,
        ["source"],
        "inner",
    )
    range_window = Window.partitionBy("source", "range").orderBy("draw")
    running_words, tied_words = (
        F.sum("words").over(frame)
        for frame in (range_window, range_window.rangeBetween(0, 0))
    )
    joined = join_null_safe(bucketed, ranges, ["source", "range"], "inner")
    return joined.withColumns(
        {"start": col("earlier") + running_words - tied_words, "words": tied_words}
    )


def _draw(seed: int, own_id: Column, content: Column) -> Column:
    return xxhash64(lit(seed), own_id, content)


def _order() -> Column:
    return xxhash64("draw", "epoch")


def _identity_columns(
    id_col: str, text_col: str, source_col: str
) -> tuple[Column, Column]:
    source = column(source_col).cast("string")
    return column(id_col).alias("id"), xxhash64(text_or_empty(text_col), source).alias(
        "content"
    )
