"""Gradient-boosted trees with log loss (Friedman 2001), built from histograms aggregated across blocks.

Boosting scans the data once per level of every tree, so numeric features are binned first: each value is rounded up
to an exact quantile, and the examples are re-aggregated. These quantiles are the only candidate split thresholds.
The resulting row count scales with the combinations of bins and categories, not with the cohort size.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cohortspark.functions.values import finite_or_null
from cohortspark.models.blocks import Block, Sums
from cohortspark.models.encoding import Encoder, Features
from cohortspark.models.fitted import Model, Tree, find_leaf_indices, sigmoid
from cohortspark.models.learner import aggregate_examples
from cohortspark.models.training import SummingLearner, TrainingSets
from cohortspark.operators.lookup import join_lookup
from cohortspark.operators.splits import SEED
from cohortspark.operators.statistics import quantile_edges
from cohortspark.runtime import materialize

# Each case's histogram contribution is rounded to a multiple of this, so sums of up to 10^8 cases are exact in any order.
_QUANTISATION_STEP = 2.0**-26


class SplitCandidates(NamedTuple):
    """Candidate splits. Each assigns the histogram cells in [`low`, `high`) to the right child."""

    inputs: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class BoostingState(NamedTuple):
    """Training state: the prior log odds, the completed `trees`, and the splits chosen so far for the next tree."""

    candidates: SplitCandidates
    prior: float | None = None
    trees: tuple[Tree, ...] = ()
    splits: np.ndarray = np.zeros(0, int)
    finished: bool = False


@dataclass
class BinnedBlock:
    """A block with each row's histogram `cells`, one per column, and its cached logit from the first `applied` trees."""

    block: Block
    cells: np.ndarray
    cell_count: int
    logits: np.ndarray
    applied: int = 0


@dataclass(frozen=True)
class BoostedTrees(SummingLearner[BoostingState]):
    """Fits `trees` regression trees of `depth` levels to the residuals, with at most `bins` bins per numeric feature."""

    trees: int = 200
    depth: int = 3
    learning_rate: float = 0.05
    bins: int = 32
    seed: int = SEED

    def training_sets(self, examples: DataFrame, features: Features) -> TrainingSets:
        training_sets = TrainingSets.prepare(examples, features)
        if not features.numeric:
            return training_sets
        train_df = training_sets.examples.filter("cases > 0")
        edges_df = materialize(
            quantile_edges(train_df, features.numeric, self.bins, ["fit"], "cases")
        )
        fit_edges_df = edges_df.groupBy("fit").agg(
            expr(
                "map_from_entries(collect_list(struct(column_name, edges))) AS _edges"
            ),
            expr("max(observed) AS uses"),
        )
        binned_df = join_lookup(train_df, fit_edges_df, ["fit"]).withColumns(
            {name: finite_or_null(name) for name in features.numeric}
        )
        for name in features.numeric:
            binned_df = binned_df.withColumn(
                name,
                expr(f"get(filter(_edges['{name}'], _edge -> _edge >= `{name}`), 0)"),
            )
        aggregated_df = aggregate_examples(
            binned_df, features, col("fit"), col("cases"), weight=col("weight")
        )
        statistics = training_sets.statistics.join(
            edges_df, ["fit", "column_name"], "left"
        )
        return replace(
            training_sets, examples=materialize(aggregated_df), statistics=statistics
        )

    def prepare(self, block: Block, encoder: Encoder) -> BinnedBlock:
        thresholds, offsets = _build_numeric_bins(encoder)
        bins = [
            offset + np.searchsorted(edges, column)
            for edges, offset, column in zip(thresholds, offsets, block.x.numbers.T)
        ]
        return BinnedBlock(
            block,
            np.vstack([block.x.places.T, *bins]),
            offsets[-1],
            np.zeros(len(block.x)),
        )

    def start(self, encoder: Encoder) -> BoostingState:
        thresholds, offsets = _build_numeric_bins(encoder)
        splits = [
            (feature_idx, 0.5, feature_idx, feature_idx + 1)
            for feature_idx in range(len(thresholds), len(encoder.groups))
        ]
        for feature_idx, edges in enumerate(thresholds):
            splits += [
                (feature_idx, edge, cell, offsets[feature_idx + 1])
                for cell, edge in enumerate(edges, offsets[feature_idx] + 1)
            ]
        # A seeded permutation breaks ties between equally good splits deterministically.
        inputs, thresholds, low, high = (
            np.random.default_rng(self.seed).permutation(np.reshape(splits, (-1, 4))).T
        )
        return BoostingState(
            SplitCandidates(
                inputs.astype(int), thresholds, low.astype(int), high.astype(int)
            )
        )

    def summarise(self, state: BoostingState, binned: BinnedBlock) -> Sums:
        """Sum weights, residuals and Hessians per node at the current tree's deepest level, in total and per cell."""
        block = binned.block
        for tree in state.trees[binned.applied :]:
            binned.logits += tree.apply(block.x)
        binned.applied = len(state.trees)
        prob = sigmoid(binned.logits + (state.prior or 0.0))[block.row]
        case_stats = block.weight * np.stack(
            [np.ones_like(prob), block.label - prob, prob * (1 - prob)]
        )
        row_stats = [
            np.bincount(block.row, stat)
            for stat in np.rint(case_stats / _QUANTISATION_STEP)
            * _QUANTISATION_STEP
            * block.cases
        ]

        num_nodes = len(state.splits) + 1
        node_indices = find_leaf_indices(
            block.x,
            state.candidates.inputs[state.splits],
            state.candidates.cuts[state.splits],
        )
        cell_indices = (binned.cells + node_indices * binned.cell_count).ravel()
        num_cells = num_nodes * binned.cell_count
        histograms = [
            np.bincount(cell_indices, np.tile(stat, len(binned.cells)), num_cells)
            for stat in row_stats
        ]
        return {
            "totals": np.array(
                [np.bincount(node_indices, stat, num_nodes) for stat in row_stats]
            ),
            "histograms": np.reshape(
                histograms, (len(row_stats), num_nodes, binned.cell_count)
            ),
        }

    def advance(self, state: BoostingState, sums: Sums) -> BoostingState:
        candidates = state.candidates
        if state.prior is None:
            weight, residual, _ = sums["totals"][:, 0]
            prior = float(np.log((weight / 2 + residual) / (weight / 2 - residual)))
            return state._replace(
                prior=prior,
                finished=not (len(candidates.cuts) and self.trees and self.depth),
            )

        prefix_sums = np.cumulative_sum(
            sums["histograms"], axis=2, include_initial=True
        )
        right_sums = (
            prefix_sums[..., candidates.high] - prefix_sums[..., candidates.low]
        )
        child_sums = np.stack(
            [sums["totals"][..., None] - right_sums, right_sums], axis=-1
        )
        weight, residual, _ = child_sums
        best_splits = (
            np.where(
                weight > 0, residual**2 / np.maximum(weight, _QUANTISATION_STEP), 0
            )
            .sum(axis=-1)
            .argmax(axis=1)
        )
        splits = np.concatenate([state.splits, best_splits])
        if len(splits) < 2**self.depth - 1:
            return state._replace(splits=splits)

        weight, residual, hessian = child_sums[
            :, np.arange(len(best_splits)), best_splits
        ].reshape(3, -1)
        leaf_values = np.where(
            weight > 0,
            self.learning_rate * residual / np.maximum(hessian, _QUANTISATION_STEP),
            0,
        )
        trees = (
            *state.trees,
            Tree(candidates.inputs[splits], candidates.cuts[splits], leaf_values),
        )
        return state._replace(
            trees=trees, splits=splits[:0], finished=len(trees) == self.trees
        )

    def model(self, state: BoostingState, encoder: Encoder) -> Model:
        prior_tree = Tree(np.zeros(0, int), np.zeros(0), np.array([state.prior]))
        return Model(
            encoder, trees=[prior_tree, *state.trees], iterations=len(state.trees)
        )


def _build_numeric_bins(encoder: Encoder) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each numeric feature's scaled split thresholds and histogram offset. Bins follow the indicator cells."""
    feature_edges = zip(encoder.numeric_inputs, encoder.edges)
    thresholds = [
        (np.array(edges[:-1]) - feature.mean) / feature.sd
        for feature, edges in feature_edges
    ]
    return thresholds, np.cumsum(
        [
            len(encoder.groups) + 1,
            *(len(scaled_edges) + 1 for scaled_edges in thresholds),
        ]
    )
