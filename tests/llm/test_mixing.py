import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import rand, shiftleft

from cohortspark.llm import mixing, queries
from cohortspark.llm.mixing import MixConfig, mix_sources, plan_mix, split_quotas
from cohortspark.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_conflicting_columns,
    counted,
    documents,
    split_words,
)


def brute_force_targets(
    sizes: dict, weights: dict | None = None, share: float = 1
) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    active_weights = dict(
        weights or {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    targets, budget = dict.fromkeys(sizes, 0), Fraction(share) * sum(sizes.values())
    while active_weights:
        targets |= {
            source: budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped_sources = [
            source for source in active_weights if targets[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            break
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del active_weights[source]
    return {source: float(target) for source, target in targets.items()}


def assert_near_targets(rows: list[tuple], mixed_counts: Counter, **settings) -> None:
    sizes = Counter()
    max_doc_words = defaultdict(int)
    sampled_words = Counter()
    for (_, text, source), n_copies in Counter(rows).items():
        sizes[source] += n_copies * len(split_words(text))
        max_doc_words[source] = max(
            max_doc_words[source], n_copies * len(split_words(text))
        )
    for row, count in mixed_counts.items():
        sampled_words[row[2]] += count * len(split_words(row[1]))
        assert count <= 3 * rows.count(row)
    for source, target in brute_force_targets(sizes, **settings).items():
        assert abs(sampled_words[source] - target) <= max_doc_words[source] / 2


def test_quota_split_is_exact_and_matches_sampling_without_replacement(spark):
    quotas = {0: 6_000, 1: 3_000, 2: 999, 3: 1}
    quotas_df = create_local_dataframe(
        spark, quotas.items(), "source_no int, blocks long"
    )
    allocations = split_quotas(quotas_df, 200, seed=1).toPandas().sort_values("shard")

    assert allocations.groupby("shard").blocks.sum().to_dict() == dict.fromkeys(
        range(200), 50
    )
    for source, group in allocations.groupby("source_no"):
        assert [*group["first"], quotas[source]] == [0, *group.blocks.cumsum()]
    assert allocations[allocations.source_no == 0].blocks.var() == pytest.approx(
        50 * 0.6 * 0.4, rel=0.3
    )


def test_mix_meets_targets_on_edge_cases(odd_docs):
    mixed_df = mix_sources(odd_docs, MixConfig((1, 2, 3), shards=3))
    assert_near_targets(EDGE_CASE_ROWS, counted(mixed_df, "doc_id", "text", "source"))
    assert_preserves_conflicting_columns(mixed_df, odd_docs)


@pytest.mark.parametrize("share", [0.5, 10])
def test_named_weights_produce_balanced_shuffled_shards(spark, share):
    sources = ["hot"] * 6 + ["cold", "unwanted", None]
    rows = [
        (i, "w " * (1 + i % 7), "tiny" if i < 20 else sources[i % 9])
        for i in range(3_000)
    ]
    weights = {"hot": 2, "cold": 1, "tiny": 5, None: 1}
    config = MixConfig(weights | {"absent": 9}, share, shards=5)
    mixed_rows = mix_sources(
        documents(spark, rows), config, shard_col="shard"
    ).collect()
    assert_near_targets(
        rows,
        Counter(tuple(row)[:3] for row in mixed_rows),
        weights=weights,
        share=share,
    )

    shards = [[row for row in mixed_rows if row.shard == shard] for shard in range(5)]
    word_counts = [sum(len(row.text) // 2 for row in shard) for shard in shards]
    assert max(word_counts) < 1.15 * min(word_counts)
    for shard in shards:
        assert (
            np.mean(
                [prev.source != curr.source for prev, curr in zip(shard, shard[1:])]
            )
            > 0.3
        )


@pytest.mark.parametrize(
    ("route_bytes", "draw_bits"), [(mixing.MAX_ROUTE_BYTES, 64), (2**20, 6), (0, 6)]
)
def test_mix_matches_plan_for_both_routing_strategies_despite_collisions(
    spark, monkeypatch, route_bytes, draw_bits
):
    original_draw = mixing._draw
    monkeypatch.setattr(mixing, "MAX_ROUTE_BYTES", route_bytes)
    monkeypatch.setattr(
        mixing, "_draw", lambda *args: shiftleft(original_draw(*args), 64 - draw_bits)
    )
    rows = [
        (doc_id, "w " * (doc_id % 9), ["hot", "hot", "hot", "cold", None][doc_id % 5])
        for doc_id in range(600)
    ]
    docs = documents(spark, rows)
    config = MixConfig((1, 2, 3), shards=2, blocks_per_shard=16)
    expected = counted(plan_mix(docs, config).where("shard IS NOT NULL"), "id", "shard")
    assert (
        counted(mix_sources(docs, config, shard_col="shard"), "doc_id", "shard")
        == expected
        != Counter()
    )


def test_texts_are_shuffled_once(spark):
    docs = spark.range(100).selectExpr(
        "id AS doc_id", "repeat('w ', 1 + id % 5) AS text", "string(id % 3) AS source"
    )
    plan = (
        mix_sources(docs, MixConfig((1, 2), shards=2))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert "Python" not in plan


def test_mix_plan_depends_on_seed_but_not_partitioning(spark):
    docs = documents(
        spark,
        [(doc_id, "w " * (doc_id % 9), f"s{doc_id % 4}") for doc_id in range(300)],
    )
    baseline, repartitioned, reseeded = (
        counted(
            plan_mix(df, MixConfig((1, 2, 3), shards=2, seed=seed)),
            "id",
            "epoch",
            "shard",
        )
        for df, seed in [
            (docs, 1),
            (docs.orderBy(rand(0)).repartition(5), 1),
            (docs, 2),
        ]
    )
    assert baseline == repartitioned != reseeded


def test_handles_empty_input_and_blank_texts(spark, no_docs):
    assert mix_sources(no_docs, MixConfig((1,), shards=1)).collect() == []
    plan_df = plan_mix(
        documents(spark, [(1, None), (2, " ")]), MixConfig((1,), shards=2)
    )
    assert counted(plan_df, "id", "target", "shard") == Counter(
        [(1, 0.0, None), (2, 0.0, None)]
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": {"a": -1}}, {"weights": (1,), "shards": 0}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)


def test_query_reports_every_document(spark, tables, texts):
    result = (
        queries.source_mix(spark, tables)
        .join(queries.read_documents(spark, tables), "doc_id")
        .toPandas()
    )
    sizes = result.groupby("source")["size"].sum().to_dict()

    assert sorted(zip(result.doc_id, result["size"])) == sorted(
        (key, len(split_words(texts[key]))) for key in texts
    )
    assert (result.source_size == result.source.map(sizes)).all()
    np.testing.assert_allclose(
        result.target, result.source.map(brute_force_targets(sizes))
    )
    rows = list(zip(result.doc_id, result.text, result.source))
    assert_near_targets(rows, Counter(dict(zip(rows, result.taken // result["size"]))))
