"""Tests for neural networks, boosted trees and training data partitioning on small synthetic datasets."""

import pickle
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from cohortspark.models import blocks, training
from cohortspark.models.blocks import Block
from cohortspark.models.descent import GradientDescent, Propagation
from cohortspark.models.encoding import Features
from cohortspark.models.inputs import FeatureMatrix
from cohortspark.models.learner import balance_classes, aggregate_examples
from cohortspark.models.network import Network, EarlyStopping
from cohortspark.models.resumable import fit_resumably
from cohortspark.models.saved import saved_models_table, score_with_saved_models
from cohortspark.models.training import TrainingSets
from cohortspark.models.trees import BoostedTrees
from cohortspark.runtime import create_local_dataframe
from tests import brute_force
from tests.support import collect_sorted_rows

FEATURES = Features(categorical=("a", "b"))
FAST_DESCENT = GradientDescent(hidden=(8,), batch_size=20, learning_rate=0.02)


@pytest.fixture
def xor(spark):
    """Return case counts labelled a XOR b with 10% label noise, so neither feature is predictive alone."""
    rows = [
        (0, a, b, label, 450 if label == a ^ b else 50)
        for a in (0, 1)
        for b in (0, 1)
        for label in (0, 1)
    ]
    return create_local_dataframe(
        spark, rows, "fit long, a int, b int, label int, n long"
    )


@pytest.fixture
def examples(xor):
    return aggregate_examples(
        xor, FEATURES, cases=col("n"), val_cases=expr("n DIV 50 + a")
    )


@pytest.fixture
def summed_as_a_tree(monkeypatch):
    monkeypatch.setattr(blocks, "MAX_PARTIAL_SUMS", 2)


def collect_partitioned_blocks(
    network: Network, examples, num_blocks: int
) -> list[Block]:
    training_sets = TrainingSets.prepare(examples, FEATURES)
    return [
        pickle.loads(row.payload)
        for row in network.deal(
            training_sets, {0: num_blocks}, training_sets.encoders([0])
        ).table.collect()
    ]


def assert_learned_xor(fitted, xor):
    for row in fitted.score(xor).collect():
        assert row.score == pytest.approx(0.9 if row.a ^ row.b else 0.1, abs=0.05)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    descent = GradientDescent(hidden=(5, 4), batch_l2=0.3, hidden_l2=0.02)
    parameters = descent.initial_parameters(3, rng).astype(float)
    x = rng.normal(size=(6, 3))
    loss_weights = rng.random((2, 6, 1))
    masks = [(rng.random((6, units)) > 0.3) / 0.7 for units in descent.hidden]

    def compute_loss(flat_params):
        (w1, b1), (w2, b2), (w3, b3) = descent.layers(flat_params, 3)
        logits = (
            np.maximum((np.maximum(x @ w1 + b1, 0) * masks[0]) @ w2 + b2, 0) * masks[1]
        ) @ w3 + b3
        hidden_sq_norm = (w1**2).sum() + (w2**2).sum()
        penalty = 0.3 / 2 * (hidden_sq_norm + (w3**2).sum()) / 6 + 0.02 * hidden_sq_norm
        return (
            loss_weights[0] * np.logaddexp(0, logits)
            + loss_weights[1] * np.logaddexp(0, -logits)
        ).sum() + penalty

    grad = np.empty_like(parameters)
    propagation = Propagation(descent.matrices(parameters, 3), len(x))
    propagation.gradient(
        descent.matrices(grad, 3),
        np.column_stack([x, np.ones(len(x))]),
        loss_weights,
        masks,
    )
    numerical_grad = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    np.testing.assert_allclose(
        grad + 2 * descent.penalty_rates(3, 6) * parameters, numerical_grad, atol=1e-6
    )


@pytest.mark.parametrize("dropout", [(), (0.5,)])
def test_epoch_assigns_each_case_to_one_batch_of_configured_size(dropout):
    case_counts = np.array([700, 0, 301, 1, 250])
    x = FeatureMatrix(np.zeros((3, 0)), np.arange(3)[:, None], np.zeros(3, int))
    block = Block(
        0,
        x,
        np.array([0, 0, 1, 2, 2]),
        np.array([0, 1, 1, 0, 1]),
        np.full(5, 2.0),
        case_counts,
        0 * case_counts,
    )
    row_indices, loss_weights, last_batch_size = GradientDescent(
        batch_size=10, dropout=dropout
    ).batches(block, np.random.default_rng(0))
    weights = loss_weights[..., 0] * np.array([10] * 125 + [2])[:, None, None]

    assert (len(row_indices), last_batch_size) == (126, 2)
    np.testing.assert_allclose(loss_weights.sum(axis=(1, 2, 3)), 2.0, rtol=1e-6)
    weight_totals = [
        np.bincount(row_indices.ravel(), weights[:, label].ravel()) for label in (0, 1)
    ]
    np.testing.assert_allclose(
        weight_totals, block.by_class(2.0 * case_counts), rtol=1e-6
    )


def test_partitioning_distributes_all_cases_evenly(examples):
    partitioned_blocks = collect_partitioned_blocks(Network(), examples, 7)
    sizes = [block.cases.sum() for block in partitioned_blocks]

    assert sorted(block.number for block in partitioned_blocks) == list(range(7))
    assert (sum(sizes), sum(block.val_cases.sum() for block in partitioned_blocks)) == (
        2_000,
        44,
    )
    assert max(sizes) - min(sizes) <= 8


def test_partition_count_is_a_multiple_of_core_count(examples, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCKS_PER_TASK", 3)
    monkeypatch.setattr(blocks, "parallelism", lambda spark: 3)
    training_sets = TrainingSets.prepare(examples, FEATURES)
    blocks_df = (
        Network().deal(training_sets, {0: 12}, training_sets.encoders([0])).table
    )
    assert dict(
        blocks_df.groupBy(spark_partition_id()).count().collect()
    ) == dict.fromkeys(range(6), 2)


@pytest.mark.parametrize("block_cases", [8_192, 250])
def test_network_learns_xor(xor, examples, summed_as_a_tree, block_cases):
    network = Network(
        FAST_DESCENT, max_epochs=40, epochs_per_pass=10, block_cases=block_cases
    )
    assert_learned_xor(network.fit(examples, FEATURES), xor)


@pytest.mark.parametrize(
    "descent",
    [
        replace(FAST_DESCENT, batch_l2=0.01),
        replace(FAST_DESCENT, hidden=(8, 4), dropout=(0.2, 0.1)),
    ],
)
def test_single_and_batched_fits_produce_same_weights(examples, descent):
    network = Network(
        descent,
        12,
        EarlyStopping("holdout_accuracy", patience=4),
        epochs_per_pass=3,
        block_cases=250,
    )
    multi_fit_df = examples.withColumn("fit", expr("explode(sequence(0L, 24L))"))
    multi_fit_df = multi_fit_df.withColumn(
        "cases", expr("cases + (fit - 7) * (1 + 3 * a)")
    )
    assert network.fit(multi_fit_df, FEATURES).models[7].to_record()["layers"] == (
        network.fit(examples, FEATURES).model.to_record()["layers"]
    )


def test_validation_cases_and_row_order_do_not_change_weights(xor, examples):
    network = Network(FAST_DESCENT, max_epochs=5)
    altered_df = (
        examples.withColumn("val_cases", expr("1000L * label"))
        .orderBy(desc("b"))
        .repartition(3)
    )
    assert collect_sorted_rows(
        network.fit(examples, FEATURES).score(xor)
    ) == collect_sorted_rows(network.fit(altered_df, FEATURES).score(xor))


def test_task_retries_do_not_change_weights(xor, examples, summed_as_a_tree):
    class FlakyNetwork(Network):
        def summarise_all(self, states, blocks):
            yield from super().summarise_all(states, blocks)
            if blocks[0].number % 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("This task is lost on purpose.")

    settings = {
        "descent": replace(FAST_DESCENT, dropout=(0.2,)),
        "max_epochs": 4,
        "epochs_per_pass": 2,
        "block_cases": 300,
    }
    baseline_df, retried_df = (
        network_cls(**settings).fit(examples, FEATURES).score(xor)
        for network_cls in (Network, FlakyNetwork)
    )
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(baseline_df)


@pytest.mark.parametrize("epochs_per_pass", [1, 3, 25])
def test_early_stopping_restores_best_weights(xor, examples, epochs_per_pass):
    fitted = Network(
        FAST_DESCENT, 200, EarlyStopping("val_loss", patience=4), epochs_per_pass
    ).fit(examples, FEATURES)
    val_losses = [
        entry["loss"] for entry in fitted.model.history if entry["split"] == "val"
    ]
    val_pdf = fitted.score(examples).toPandas()
    val_pdf = val_pdf.loc[val_pdf.index.repeat(val_pdf.val_cases)]

    assert fitted.model.iterations == len(val_losses) == np.argmin(val_losses) + 1 + 4
    assert brute_force.log_loss(val_pdf.label, val_pdf.score) == pytest.approx(
        min(val_losses), abs=1e-6
    )


@pytest.mark.parametrize("count", [1, 9])
def test_inner_holdout_is_stratified_per_fit_regardless_of_block_count(spark, count):
    df = create_local_dataframe(
        spark,
        [(0, 0, 0, 100), (1, 0, 0, 30), (1, 0, 1, 71)],
        "a int, b int, label int, n long",
    )
    examples = aggregate_examples(df, FEATURES, cases=col("n"), val_cases=lit(9))
    partitioned_blocks = collect_partitioned_blocks(
        Network(stopping=EarlyStopping("holdout_accuracy", patience=1)), examples, count
    )

    assert sum(
        block.by_class(block.val_cases).sum(axis=1) for block in partitioned_blocks
    ).tolist() == [20, 11]
    assert sum(
        block.by_class(block.cases).sum(axis=1) for block in partitioned_blocks
    ).tolist() == [110, 60]


def test_early_stopping_keeps_latest_weights_when_accuracy_is_constant(xor):
    imbalanced_df = aggregate_examples(
        xor, FEATURES, cases=expr("IF(label = 1, n DIV 25, 450)")
    )
    stopping_rules = (
        EarlyStopping("holdout_accuracy", patience=4, keep_best=keep_best)
        for keep_best in (True, False)
    )
    best_model, last_model = (
        Network(FAST_DESCENT, 200, rule).fit(imbalanced_df, FEATURES).model
        for rule in stopping_rules
    )

    assert (
        len(
            {
                entry["accuracy"]
                for entry in best_model.history
                if entry["split"] == "val"
            }
        )
        == 1
    )
    assert (
        best_model.iterations == 5
        and best_model.to_record()["layers"] == last_model.to_record()["layers"]
    )


def test_class_balancing_upweights_minority_class_and_is_idempotent(xor):
    imbalanced_df = aggregate_examples(
        xor, FEATURES, cases=expr("IF(label = 1, n DIV 25, n)")
    )
    network = Network(replace(FAST_DESCENT, batch_size=200), max_epochs=100)

    assert (
        network.fit(imbalanced_df, FEATURES).score(xor).where("score > 0.5").isEmpty()
    )
    assert (
        network.fit(balance_classes(imbalanced_df), FEATURES)
        .score(xor)
        .where("(score > 0.5) != (a != b)")
        .isEmpty()
    )
    class_totals_df = (
        balance_classes(balance_classes(imbalanced_df))
        .groupBy("label")
        .agg(expr("sum(cases * weight)"))
    )
    assert dict(class_totals_df.collect()) == pytest.approx({0: 520, 1: 520})


def test_resume_skips_partial_checkpoint_and_rejects_changed_settings_or_data(
    xor, examples, tmp_path
):
    network = Network(
        replace(FAST_DESCENT, dropout=(0.2,)),
        8,
        EarlyStopping("val_loss", 20),
        epochs_per_pass=2,
        block_cases=300,
    )
    assert (
        fit_resumably(network, examples, FEATURES, str(tmp_path), stop_after=4).fitted
        is None
    )
    # Simulate a checkpoint truncated by an interrupted write.
    Path(tmp_path, "v000003").mkdir()
    Path(tmp_path, "v000003", "document.json").write_text('{"identity": "Netw')

    resumed = fit_resumably(network, examples, FEATURES, str(tmp_path))
    assert resumed.first_epoch == 5
    assert collect_sorted_rows(resumed.fitted.score(xor)) == collect_sorted_rows(
        network.fit(examples, FEATURES).score(xor)
    )
    for other_network, other_examples in [
        (replace(network, seed=1), examples),
        (network, examples.where("a = 0")),
    ]:
        with pytest.raises(ValueError, match="other settings or other cases"):
            fit_resumably(other_network, other_examples, FEATURES, str(tmp_path))


@pytest.mark.parametrize(
    "learner", [Network(FAST_DESCENT, max_epochs=3), BoostedTrees(trees=3)]
)
def test_saved_model_scores_match_fitted_model(spark, xor, examples, learner):
    fitted = learner.fit(examples, FEATURES)
    scored_df = score_with_saved_models(
        xor, saved_models_table(spark, {"net": fitted.model})
    )
    assert collect_sorted_rows(scored_df.drop("model_name")) == collect_sorted_rows(
        fitted.score(xor)
    )


def test_single_stump_takes_newton_step_from_prior(spark):
    counts = [(0, "a", 0, 30), (0, "a", 1, 10), (0, "b", 0, 30), (0, "b", 1, 30)]
    df = create_local_dataframe(spark, counts, "fit long, x string, label int, n long")
    features = Features(("x",))
    stump = BoostedTrees(trees=1, depth=1, learning_rate=0.5)
    fitted = stump.fit(aggregate_examples(df, features, cases=col("n")), features)
    logits = {
        row.x: np.log(row.score / (1 - row.score)) for row in fitted.score(df).collect()
    }
    for x, rate in [("a", 0.25), ("b", 0.5)]:
        assert logits[x] == pytest.approx(np.log(0.4 / 0.6) + 0.5 * (rate - 0.4) / 0.24)


def test_boosted_trees_learn_xor(xor, examples):
    # Break the XOR symmetry, since greedy trees need a first split with positive gain.
    skewed_df = examples.withColumn("cases", expr("cases * (1 + a * b)"))
    assert_learned_xor(
        BoostedTrees(trees=12, depth=2, learning_rate=0.3).fit(skewed_df, FEATURES), xor
    )


def test_boosting_is_independent_of_block_count(spark, monkeypatch):
    df = spark.range(120_000).selectExpr(
        "0L AS fit", "rand(1) AS x", "randn(2) AS y", "id % 5 AS c"
    )
    df = df.selectExpr(
        "*", "int(rand(3) < IF(x > 0.5 AND c != 2, 0.8, IF(y > 1, 0.6, 0.1))) AS label"
    )
    features = Features(("c",), ("x", "y"))
    booster = BoostedTrees(trees=4, learning_rate=0.5)
    single_block_fit = booster.fit(aggregate_examples(df, features), features)
    monkeypatch.setattr(training, "MAX_BLOCK_SIZE", 1_000)
    multi_block_fit = booster.fit(aggregate_examples(df, features), features)
    scored_pdf = multi_block_fit.score(df).toPandas()

    assert (
        multi_block_fit.model.to_record()["trees"]
        == single_block_fit.model.to_record()["trees"]
    )
    assert brute_force.auc(scored_pdf.label, scored_pdf.score) > 0.84


def test_boosted_trees_split_numeric_features_and_handle_constant_features(spark):
    df = spark.range(400).selectExpr(
        "0L AS fit",
        "id / 400 AS x",
        "'same' AS c",
        "int(id BETWEEN 100 AND 299) AS label",
    )
    numeric = Features(numeric=("x",))
    constant = Features(("c",))
    scored_pdf = (
        BoostedTrees(trees=50)
        .fit(aggregate_examples(df, numeric), numeric)
        .score(df)
        .toPandas()
    )

    assert ((scored_pdf.score > 0.5) == scored_pdf.label).mean() > 0.96
    assert set(
        BoostedTrees()
        .fit(aggregate_examples(df, constant), constant)
        .score(df)
        .toPandas()
        .score
    ) == {0.5}
