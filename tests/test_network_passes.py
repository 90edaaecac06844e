"""Tests for epoch scheduling across network training passes, using two synthetic blocks."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest

from cohortspark.models.blocks import Block
from cohortspark.models.descent import GradientDescent
from cohortspark.models.inputs import FeatureMatrix
from cohortspark.models.network import Network, NetworkState, EarlyStopping

X = FeatureMatrix(np.zeros((2, 0), np.float32), np.arange(2)[:, None], np.zeros(2, int))
BLOCKS = [
    Block(
        block_id,
        X,
        np.arange(4) // 2,
        np.arange(4) % 2,
        np.ones(4),
        case_counts,
        case_counts // 3,
    )
    for block_id, case_counts in enumerate(
        np.array([[40, 10, 15, 35], [38, 13, 14, 37]])
    )
]


def train(network: Network) -> tuple[NetworkState, list[int]]:
    """Train to completion and return the final state and the number of epochs run in each pass."""
    state = network.start(SimpleNamespace(groups=X.groups))
    epoch_counts = []
    while not state.finished:
        first, second = network.summarise_all([state, state], BLOCKS)
        state = network.advance(
            state, {name: first[name] + second[name] for name in first}
        )
        epoch_counts.append(len(first["trail"]))
    return state, epoch_counts


def test_early_stopping_on_plateau_runs_no_extra_epochs():
    state, epoch_counts = train(
        Network(stopping=EarlyStopping("train_loss", patience=21, min_gain=1.0))
    )
    assert state.epochs == sum(epoch_counts) == 22


@pytest.mark.parametrize("epochs_per_pass", [2, 3, 5])
def test_resuming_after_shortened_pass_matches_uninterrupted_training(epochs_per_pass):
    descent = GradientDescent(
        hidden=(4,), dropout=(0.2,), batch_size=10, learning_rate=0.02
    )
    num_resumed = 0
    for seed in range(20):
        network = Network(
            descent,
            58,
            EarlyStopping("val_loss", 9, keep_best=False),
            epochs_per_pass,
            seed=seed,
        )
        state, epoch_counts = train(network)
        baseline_state, _ = train(
            replace(network, max_epochs=state.epochs, stopping=None)
        )
        num_resumed += any(
            count < epochs_per_pass for count in list(filter(None, epoch_counts))[:-1]
        )

        np.testing.assert_array_equal(state.kept, baseline_state.kept)
        assert [
            entry | {"stale": 0} for entry in state.history
        ] == baseline_state.history
    assert num_resumed
