"""Tests for the memory allocation and other overhead of a training step."""

import tracemalloc

import numpy as np
import pytest

from cohortspark.models import descent
from cohortspark.models.blocks import Block
from cohortspark.models.descent import AdamState, GradientDescent, Propagation
from cohortspark.models.inputs import FeatureMatrix


def test_blas_warm_up_runs_once_across_epochs():
    x = FeatureMatrix(
        np.zeros((2, 0), np.float32), np.arange(2)[:, None], np.zeros(2, int)
    )
    case_counts = np.array([30, 20])
    block = Block(
        0, x, np.arange(2), np.arange(2), np.ones(2), case_counts, 0 * case_counts
    )
    network = GradientDescent()
    initial_state = AdamState(
        network.initial_parameters(2, np.random.default_rng(0))
        * np.float32([[1], [0], [0]]),
        0,
    )
    descent._warm_up_blas.cache_clear()
    (first,), (second,) = (
        network.run_epoch([initial_state], [block], [np.random.default_rng(1)])
        for _ in range(2)
    )

    assert descent._warm_up_blas.cache_info().misses == 1
    np.testing.assert_array_equal(first.values, second.values)


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_gradient_with_dropout_avoids_layer_sized_allocations():
    network = GradientDescent(hidden=(32, 16), dropout=(0.3, 0.2))
    parameters = np.tile(
        network.initial_parameters(18, np.random.default_rng(0)), (64, 1)
    )
    x = np.ones((64, 32, 19), np.float32)
    loss_weights = np.ones((2, 64, 32, 1), np.float32)
    masks = [np.ones((64, 32, units), np.float32) for units in network.hidden]
    propagation = Propagation(network.matrices(parameters, 18), 32)
    grads = network.matrices(np.empty_like(parameters), 18)
    assert (
        measure_peak_bytes(lambda: propagation.gradient(grads, x, loss_weights, masks))
        < masks[0].nbytes
    )


def test_dropout_masks_use_per_block_rng_and_reuse_buffers():
    masks = descent._generate_dropout_masks(
        list(map(np.random.default_rng, range(16))), (32, 32), 0.3
    )
    samples = np.stack(
        [
            np.random.default_rng(seed).random((40, 32, 32), np.float32)
            for seed in range(16)
        ],
        axis=1,
    )
    for sample, mask in zip(samples, masks):
        np.testing.assert_array_equal(mask, (sample >= 0.3) * np.float32(1 / 0.7))
    assert (
        measure_peak_bytes(lambda: [len(next(masks)) for _ in range(40)])
        < samples[0].nbytes
    )


def test_batching_duplicate_inputs_uses_under_32_bytes_per_case():
    x = FeatureMatrix(
        np.zeros((2, 0), np.float32), np.arange(2)[:, None], np.zeros(2, int)
    )
    case_counts = np.array([5_000, 3_000])
    block = Block(
        0, x, np.arange(2), np.arange(2), np.ones(2), case_counts, 0 * case_counts
    )
    rng = np.random.default_rng(0)
    assert (
        measure_peak_bytes(lambda: GradientDescent().batches(block, rng))
        < 4 * 8 * case_counts.sum()
    )


@pytest.mark.parametrize("drawn_before", [0, 1])
def test_layer_masks_share_rng_stream_without_generating_a_float_per_unit(drawn_before):
    class FloatCountingGenerator(np.random.Generator):
        floats = 0

        def random(self, *args, **kwargs):
            sample = super().random(*args, **kwargs)
            self.floats += np.size(sample)
            return sample

    counting_rng = FloatCountingGenerator(np.random.PCG64(5))
    reference_rng = np.random.default_rng(5)
    for rng in (counting_rng, reference_rng):
        rng.random(drawn_before, np.float32)
    layers = [
        (shape, rate, descent._generate_dropout_masks([counting_rng], shape, rate))
        for shape, rate in [((9, 99), 0.3), ((3, 1), 0.7)]
    ]
    for shape, rate, masks in layers * 3:
        for sample in reference_rng.random(
            (descent._MASKS_PER_DRAW, *shape), np.float32
        ):
            np.testing.assert_array_equal(next(masks)[0] > 0, sample >= rate)

    assert counting_rng.floats <= drawn_before + 2 * 3 * len(layers)
    assert counting_rng.random(dtype=np.float32) == reference_rng.random(
        dtype=np.float32
    )
